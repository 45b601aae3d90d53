"""Column expressions for URLs, timestamps, JSON, nested values and CSV text."""
