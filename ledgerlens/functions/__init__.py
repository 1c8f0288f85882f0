"""Column expressions: growth rules, ratios, labels and printed values."""
