"""Strict mode support: fail on data quality violations that a job would normally only report."""

from pyspark.sql import DataFrame

MAX_ERROR_EXAMPLES = 20


class DataQualityError(ValueError):
    """Raised when the input fails a data quality check that the caller chose to enforce."""


def raise_if_not_empty(violations: DataFrame, message: str) -> None:
    """Raise :class:`DataQualityError` with the first few rows as examples if ``violations`` is not empty."""
    examples = violations.take(MAX_ERROR_EXAMPLES)
    if examples:
        raise DataQualityError(
            f"{message}: " + "; ".join(str(row.asDict()) for row in examples)
        )
