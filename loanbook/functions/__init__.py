"""Column expressions shared across jobs. All use only Spark's built-in functions."""
