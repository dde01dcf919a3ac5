"""Column expressions for code lookups, unit conversions, strict parsing, dates and geometry."""
