"""Helpers for generating per-column expressions.

Expressions are built as SQL strings, which take a single JVM call where the ``Column`` API would need
thousands for a wide table.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Escape and quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def struct_of(expressions: Iterable[str]) -> str:
    """Build a SQL struct from the expressions. Structs compare field by field, nulls first."""
    return f"struct({', '.join(expressions)})"


def let(name: str, value: str, body: str) -> str:
    """Build SQL that binds ``name`` to ``value`` within ``body``, so that the value is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def named_exprs(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns."""
    return [expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def with_exprs(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns using SQL expressions."""
    return rows.withColumns({name: expr(sql) for name, sql in expressions.items()})


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to the lowercase ``name`` until it matches no column in ``rows``, ignoring case."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def descending_sort_key(column: str, data_type: str) -> str:
    """Build a SQL sort key that reverses the order of an integer, date or timestamp column."""
    if data_type == "timestamp_ntz":
        return f"TIMESTAMP_NTZ '1970-01-01 00:00:00' - {column}"
    if data_type == "date":
        return f"-unix_date({column})"
    return f"~{column}"
