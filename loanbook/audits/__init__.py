"""Data quality checks for source rows that loads would drop, duplicate, null out or restate."""
