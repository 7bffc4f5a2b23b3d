"""Column expressions and the round-number bin rules."""
