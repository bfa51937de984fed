"""Column expressions: the fraud rules, the wire format, time and money arithmetic."""
