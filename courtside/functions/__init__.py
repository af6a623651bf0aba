"""Column expressions: JSON value typing, ranking arithmetic, date keys and text."""
