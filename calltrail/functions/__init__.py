"""Column expressions: statistics, time keys, field parsing and geometry."""
