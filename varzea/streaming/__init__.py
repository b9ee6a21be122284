"""Structured Streaming versions of the monthly aggregates, pressure status,
sentinel alerts and reply recovery, with checkpointed state and upserted
output tables."""
