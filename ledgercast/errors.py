"""Exceptions caused by invalid input rather than by bugs in the code."""


class MissingColumnsError(ValueError):
    """A table or file is missing required columns."""


class DataQualityError(RuntimeError):
    """A data quality check found violations in strict mode."""


class UnusableModelsError(RuntimeError):
    """Saved models are incomplete, or their training features do not match the current ledger features."""
