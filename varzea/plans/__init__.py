"""Jobs: the silver and gold layers, reports, look-back rules, prompts and
assessments, each a function returning a lazy DataFrame."""
