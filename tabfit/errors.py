"""Exceptions raised for invalid input or usage."""


class SchemaError(ValueError):
    """Raised when a table is missing required columns."""


class QuotingError(ValueError):
    """Raised when a CSV file's quoting makes its record boundaries ambiguous."""


class NotFittedError(RuntimeError):
    """Raised when an estimator is used before it has been fitted."""
