"""Column expressions: strict parsing, CSV fields, date keys and time arithmetic."""
