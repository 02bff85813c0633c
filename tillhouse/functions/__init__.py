"""Column expressions for text, numbers and dates."""
