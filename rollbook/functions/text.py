"""Normalization helpers for comparing user-entered text."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def normalize_text(column: str) -> Column:
    """Trim and lowercase a column."""
    return expr(f"lower(trim({column}))")


def normalize_columns(*columns: str) -> list[Column]:
    """Trim and lowercase each column, preserving its name."""
    return [expr(f"lower(trim({column})) AS {column}") for column in columns]


def lowercase_columns(*columns: str) -> list[Column]:
    """Lowercase each column without trimming, preserving its name."""
    return [expr(f"lower({column}) AS {column}") for column in columns]


def normalize_status(column: str) -> Column:
    """Convert a status column to its canonical form: trimmed and uppercase."""
    return expr(f"upper(trim({column}))")
