"""Text corpus preparation for LLM training: filter, deduplicate, mix, format and pack."""
