"""Read, validate and normalize the eleven core-banking tables."""
