"""Batch jobs that load the raw tables, rebuild the models, or run both as the daily refresh."""
