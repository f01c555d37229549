"""Column expressions for grid geometry, time arithmetic and tokenization."""
