"""Column expressions: exact arithmetic, finance measures, labels and field validation."""
