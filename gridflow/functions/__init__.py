"""Column expressions for parsing the raw text of readings."""
