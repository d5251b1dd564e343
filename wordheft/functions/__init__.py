"""Column expressions: tokenizers, weighting formulas and the stored text layouts."""
