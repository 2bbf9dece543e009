"""Column expressions for the wire format, tokenization and window arithmetic. None of them triggers a shuffle."""
