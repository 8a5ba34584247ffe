"""Data quality checks for raw loads, stored tables and incoming changes."""
