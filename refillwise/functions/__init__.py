"""Column expressions and exact evaluation metrics."""
