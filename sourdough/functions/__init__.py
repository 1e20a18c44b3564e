"""Column expressions: labels, rounding, text and time parsing."""
