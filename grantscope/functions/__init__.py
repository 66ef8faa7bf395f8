"""Column expressions: names, case-insensitive tests and exact decimal arithmetic."""
