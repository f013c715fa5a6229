"""Reports on the rows that clients receive or miss when pulling incrementally by timestamp cursor."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    struct,
    to_date,
    when,
)

from rollbook.functions.dates import parse_cursor
from rollbook.functions.sql import named_exprs
from rollbook.operators.ordering import Ordering, RunningAggregate
from rollbook.plans.attendance import ATTENDANCE_PUSH, with_nightly_cursor
from rollbook.plans.feeds import build_change_time_sql, has_change_timestamp
from rollbook.sources.catalog import ATTENDANCE, COLLEGE_TABLES
from rollbook.sources.database import Database, open_database
from rollbook.sources.scratch import stage

# Sort tiers. A pull returns the rows that sort after it, so a pull without a cursor returns all rows
# and a pull with a cursor never returns rows with a null timestamp.
NO_CURSOR, UNSTAMPED, STAMPED = range(3)


def feed_cursor(spark: SparkSession, source: str) -> DataFrame:
    """Compute the number of rows each logged pull would return, and the client's next cursor.

    To avoid joining pulls to table rows, each table is counted per timestamp and the counts are unioned and sorted
    with the distinct cursors. A single running total then gives the row count for every cursor.
    """
    database = open_database(spark, source)
    has_timestamp = col("table_name").isin(
        [name for name, table in COLLEGE_TABLES.items() if has_change_timestamp(table)]
    )
    is_pull_all = col("route") == "pull_all"
    is_invalid_cursor = expr("params.since != '' AND at IS NULL")
    pulls = database.requests("pull", "pull_all").withColumn(
        "at", parse_cursor("params.since")
    )
    status = (
        when((is_pull_all | has_timestamp) & is_invalid_cursor, "invalid_since")
        .when(is_pull_all | col("table_name").isin(*COLLEGE_TABLES), "success")
        .otherwise("invalid_table")
    )
    tables = when(is_pull_all, lit(list(COLLEGE_TABLES))).otherwise(array("table_name"))
    table_pulls = pulls.select(
        "request_id", status.alias("status"), explode(tables).alias("table_name"), "at"
    )
    cursor = struct("table_name", when(has_timestamp, col("at")).alias("at"))
    table_pulls = table_pulls.select("request_id", "status", cursor.alias("cursor"))

    pull_counts = table_pulls.join(
        _count_rows_after_cursors(database, table_pulls.select("cursor.*").distinct()),
        "cursor",
        "left",
    )
    return pull_counts.groupBy("request_id", "status").agg(
        *named_exprs(
            record_count="IF(status = 'success', coalesce(sum(delivered), 0), NULL)",
            latest_sync="IF(status = 'success', max(newest), NULL)",
        )
    )


def _count_rows_after_cursors(database: Database, cursors: DataFrame) -> DataFrame:
    """Return the count (``delivered``) and latest timestamp (``newest``) of the rows after each ``cursor``.

    A cursor consists of a table name and a nullable timestamp.
    """
    change_times = [
        database.read(name).selectExpr(
            f"'{name}' AS table_name", f"{build_change_time_sql(table)} AS at"
        )
        for name, table in COLLEGE_TABLES.items()
    ]
    counts = (
        reduce(DataFrame.union, change_times)
        .groupBy("table_name", "at")
        .agg(count("*").alias("rows"))
    )
    timeline = stage(
        counts.selectExpr("*", f"IF(at IS NULL, {UNSTAMPED}, {STAMPED}) AS tier").union(
            cursors.selectExpr(
                "*", "0L AS rows", f"IF(at IS NULL, {NO_CURSOR}, {STAMPED}) AS tier"
            )
        )
    )
    ordering = Ordering.of(timeline, ["table_name"], ["tier", "at", "rows = 0"])
    totals = ordering.after(
        timeline,
        delivered=RunningAggregate("sum", "rows"),
        newest=RunningAggregate("max", "IF(rows > 0, at, NULL)"),
    )
    return totals.filter("rows = 0").selectExpr(
        "struct(table_name, at) AS cursor", "delivered", "newest"
    )


def cursor_missed_marks(spark: SparkSession, source: str) -> DataFrame:
    """Find late-arriving pushed marks that a nightly consumer would miss because its cursor has already passed them."""
    records = ATTENDANCE_PUSH.records(
        stage(ATTENDANCE_PUSH.read(open_database(spark, source).requests()))
    )
    marks = with_nightly_cursor(
        records.withColumn("received_on", to_date("received_at"))
    )
    missed = marks.filter(
        "cursor_at IS NOT NULL AND (last_updated > cursor_at) IS NOT TRUE"
    )
    return missed.select(
        "request_id", "position", *ATTENDANCE.key, "last_updated", "cursor_at"
    )
