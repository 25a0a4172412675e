"""Column expressions: revenue, strict text-to-type conversions, dates and folding."""
