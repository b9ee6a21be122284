"""DataFrame operators reused across jobs: gates, aggregates, look-back rules,
prompt text, reply recovery and batch inference."""
