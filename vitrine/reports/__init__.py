"""Business reporting: dashboard metrics over the marts and ad hoc SQL over the gold layer."""
