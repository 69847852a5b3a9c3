"""Linear algebra for fitting models from the term-by-term statistics aggregated by Spark."""
