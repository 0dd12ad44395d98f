"""Column expressions and reusable DataFrame helpers."""
