"""Data sources and sinks: source files, the warehouse, databases and change tables."""
