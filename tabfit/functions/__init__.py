"""Scalar and aggregate expressions, built as Spark SQL strings unless they require NumPy."""
