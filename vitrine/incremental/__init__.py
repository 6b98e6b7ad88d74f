"""Incremental updates of silver tables and marts from delta batches, without a full rebuild."""
