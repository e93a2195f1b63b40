"""Column expressions: typed parsing and the three validation profiles."""
