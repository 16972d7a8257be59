"""Column expressions: text cleaning, safe arithmetic, distribution functions."""
