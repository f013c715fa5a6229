"""Change feeds: the rows of a table that are newer than a client's cursor."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from rollbook.functions.dates import timestamp_ntz_literal, parse_cursor
from rollbook.functions.sql import literal, quoted
from rollbook.sources.catalog import Table


def read_cursor(spark: SparkSession, since: str | None) -> Column | None:
    """Parse a cursor into a literal for Parquet predicate pushdown. Return None if ``since`` is None or empty."""
    if not since:
        return None
    utc_timestamp = (
        spark.sql("VALUES (0)")
        .select(parse_cursor(literal(since)).cast("string"))
        .first()[0]
    )
    if utc_timestamp is None:
        raise ValueError(
            f"unreadable cursor {since!r}: expected a day or a timestamp in ISO form"
        )
    return timestamp_ntz_literal(utc_timestamp)


def has_change_timestamp(table: Table) -> bool:
    """Return whether a table has a ``last_updated`` timestamp. Client-created tables store it as a string."""
    return table.columns.get("last_updated") in ("timestamp_ntz", "string")


def build_change_time_sql(table: Table) -> str:
    """Build SQL for a row's change timestamp, which is null if the table has none."""
    return f"try_cast({'last_updated' if has_change_timestamp(table) else 'NULL'} AS timestamp_ntz)"


def filter_changed_rows(
    df: DataFrame, table: Table, cursor: Column | None
) -> DataFrame:
    """Return rows changed strictly after ``cursor``, or all rows if there is no cursor or change timestamp."""
    if cursor is None or not has_change_timestamp(table):
        return df
    return df.filter(expr(build_change_time_sql(table)) > cursor)


def build_feed_sort_key_sql(table: Table) -> str:
    """Build SQL for a feed's sort key: the change timestamp, falling back to the first column."""
    return (
        build_change_time_sql(table)
        if has_change_timestamp(table)
        else quoted(next(iter(table.columns)))
    )


def sort_feed(df: DataFrame, table: Table) -> DataFrame:
    """Sort oldest first with nulls last. The key breaks ties, so rows that share a timestamp can span several tasks."""
    return df.orderBy(
        expr(build_feed_sort_key_sql(table)).asc_nulls_last(), *map(quoted, table.key)
    )


def summarize_feeds(
    feeds: Mapping[str, DataFrame], tables: Mapping[str, Table]
) -> DataFrame:
    """Return each feed's ``record_count`` and ``latest_sync``, the cursor for the client's next pull."""
    summaries = [
        df.selectExpr(
            f"{literal(name)} AS table_name",
            "count(*) AS record_count",
            f"max({build_change_time_sql(tables[name])}) AS latest_sync",
        )
        for name, df in feeds.items()
    ]
    return reduce(DataFrame.union, summaries)
