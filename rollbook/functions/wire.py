"""Serialization of values to the wire format sent to clients."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from rollbook.functions.sql import literal, quoted

ROW_IDENTIFIER_COLUMNS = {"table_name": "string", "row_key": "array<string>"}


def iso_timestamp(column: str, always_decimals: bool = False) -> str:
    """Build SQL that formats a timestamp as ``YYYY-MM-DDTHH:MM:SS.ffffff``.

    An all-zero fraction is omitted unless ``always_decimals`` is set. A cast is used because ``date_format`` applies
    the session time zone and would shift timestamps that fall in a daylight saving gap.
    """
    text = f"replace(CAST({column} AS string), ' ', 'T')"
    whole_seconds = f"concat({text}, '.000000')" if always_decimals else text
    return f"IF(contains({text}, '.'), rpad({text}, instr({text}, '.') + 6, '0'), {whole_seconds})"


def json_column_exprs(df: DataFrame) -> list[str]:
    """Build SQL that prepares each column for JSON: dates and timestamps become strings, others are unchanged."""
    exprs = []
    for name, data_type in df.dtypes:
        column = quoted(name)
        expr_by_type = {
            "timestamp_ntz": iso_timestamp(column),
            "date": f"CAST({column} AS string)",
        }
        exprs.append(f"{expr_by_type.get(data_type, column)} AS {column}")
    return exprs


def row_to_json(df: DataFrame) -> str:
    """Build SQL that serializes a row as a JSON object with explicit nulls."""
    return f"to_json(struct({', '.join(json_column_exprs(df))}), map('ignoreNullFields', 'false'))"


def format_as_text(name: str, data_type: str) -> str:
    """Build SQL that formats any column as a string, with six decimal places for timestamps and two for doubles."""
    column = quoted(name)
    if data_type == "timestamp_ntz":
        return iso_timestamp(column, always_decimals=True)
    if data_type == "double":
        return f"IF({column} IS NULL, NULL, format_string('%.2f', round({column}, 2)))"
    return f"CAST({column} AS string)"


def row_key(key_columns: Iterable[str]) -> str:
    """Build SQL for a row's key as a string array, so that keys from different tables can share a column."""
    key_exprs = ", ".join(f"CAST({quoted(name)} AS string)" for name in key_columns)
    return f"CAST(array({key_exprs}) AS array<string>)"


def row_identifier_exprs(table_name: str, key_columns: Iterable[str]) -> list[str]:
    """Build SQL for ``ROW_IDENTIFIER_COLUMNS``, which uniquely identify a row across all tables."""
    return [
        f"{literal(table_name)} AS table_name",
        f"{row_key(key_columns)} AS row_key",
    ]
