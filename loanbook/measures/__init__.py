"""Report measures and their evaluation with arbitrary grouping attributes and filters."""
