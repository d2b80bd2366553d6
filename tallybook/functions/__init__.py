"""Column expressions for field parsing, character sets, order numbers and article names."""
