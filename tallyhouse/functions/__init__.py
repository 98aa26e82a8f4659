"""Column expressions: value parsers, date arithmetic, rates and geometry."""
