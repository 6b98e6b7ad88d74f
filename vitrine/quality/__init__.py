"""Data quality checks, declared rules, profiles and audits. They report without modifying data."""
