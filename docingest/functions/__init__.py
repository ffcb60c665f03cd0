"""Column -> Column expressions: names, text, parts and run metadata."""
