"""Column expressions: cleaning rules, date arithmetic, measures and classifications."""
