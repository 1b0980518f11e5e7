"""Column expressions over log fields, SQL text and replay outputs."""
