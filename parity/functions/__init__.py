"""Column expressions: the difference tests of the comparison rules and text rendering of values."""
