"""Helpers to write, read and compare small tables without Spark."""

import json
import math
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from rollbook.sources.catalog import (
    COLLEGE_TABLES,
    INPUT_TABLES,
    REQUESTS,
    SHEETS,
    STORED_TABLES,
)

PARAMETERS = (
    "department",
    "semester",
    "section",
    "subject",
    "day",
    "date",
    "month",
    "year",
    "sbrn",
    "since",
)
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    REQUESTS.columns["params"]: pa.struct(
        [
            (name, pa.int32() if name in ("month", "year") else pa.string())
            for name in PARAMETERS
        ]
    ),
    SHEETS.columns["attendance"]: pa.list_(
        pa.struct([("sbrn", pa.string()), ("present", pa.bool_())])
    ),
}
FILE_BACKED_TABLES = {table.name: table for table in STORED_TABLES + INPUT_TABLES}
BASE_TIMESTAMP = datetime(2024, 3, 1)


def write_table(path, name, rows):
    schema = pa.schema(
        [
            (column, ARROW_TYPES[dtype])
            for column, dtype in FILE_BACKED_TABLES[name].columns.items()
        ]
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_database(folder, **tables):
    """Write a database with the given rows and return its path. Omitted columns are null; omitted tables are empty."""
    for name in FILE_BACKED_TABLES:
        write_table(f"{folder}/{name}.parquet", name, tables.get(name, ()))
    return str(folder)


def read_database(folder):
    stored_tables = {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        for name in FILE_BACKED_TABLES
    }
    return {**{name: [] for name in COLLEGE_TABLES}, **stored_tables}


def request(number, route, table_name=None, body=None, **params):
    """Build a request log entry with ID ``number``, received that many minutes after ``BASE_TIMESTAMP``.

    The body is serialized to JSON unless it is a string or None.
    """
    return {
        "request_id": number,
        "received_at": BASE_TIMESTAMP + timedelta(minutes=number),
        "client_id": "desk",
        "route": route,
        "table_name": table_name,
        "params": params or None,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
    }


def run_sql(folder, sql):
    with duckdb.connect() as connection:
        for name in FILE_BACKED_TABLES:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def collect_rows(df):
    return df.toArrow().to_pylist()


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(
            sorted(
                (name, _normalize_value(field_value))
                for name, field_value in value.items()
            )
        )
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, float):
        return round(value, 9) if math.isfinite(value) else str(value)
    return value


def assert_same_rows(actual, expected):
    """Assert that a DataFrame or list of rows matches the expected rows, ignoring order."""
    actual_counts = Counter(
        map(
            _normalize_value,
            actual if isinstance(actual, list) else collect_rows(actual),
        )
    )
    expected_counts = Counter(map(_normalize_value, expected))
    missing, extra = (
        sorted(diff.elements(), key=repr)
        for diff in (expected_counts - actual_counts, actual_counts - expected_counts)
    )
    if missing or extra:
        raise AssertionError(
            f"{len(missing)} missing: {missing[:2]}\n{len(extra)} surplus: {extra[:2]}"
        )
