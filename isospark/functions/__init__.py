"""Column expressions: number parsing, keyed random draws, c(m), labels, bands."""
