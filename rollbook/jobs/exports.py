"""Jobs that export tables to clients as JSON Lines.

A release contains one ``<table>_feed`` directory per exported table, plus ``feed_summary`` with each table's row count
and next cursor. Reading a feed in filename order yields the oldest changes first. Omitting the cursor runs a full
export, and an invalid cursor fails the job before anything is written.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from rollbook.functions.sql import named_exprs, literal, quoted
from rollbook.functions.wire import iso_timestamp, row_to_json, row_key
from rollbook.operators.ordering import with_rank
from rollbook.operators.sizing import exceeds_size_limit, repartition_if_small
from rollbook.plans.feeds import (
    build_change_time_sql,
    filter_changed_rows,
    build_feed_sort_key_sql,
    summarize_feeds,
    sort_feed,
    has_change_timestamp,
    read_cursor,
)
from rollbook.sources.catalog import ATTENDANCE, FACULTY, STUDENTS, TIMETABLE, Table
from rollbook.sources.database import Database, Dataset, dataset_name, open_database
from rollbook.sources.releases import (
    ExportGzippedJson,
    ExportJson,
    Release,
    Write,
    publish,
)

FEED_SUMMARY = "feed_summary"
FEED_TOTALS = "feed_totals"
EXPORT_CHECK = "export_check"

# Columns exported to desktop clients. Server-internal ids, flags and locks are excluded.
STUDENT_FEED_COLUMNS = (
    *(
        "sbrn",
        "name",
        "semester",
        "section",
        "department",
        "session_year",
        "mobile_no",
        "father_name",
        "district",
    ),
    *(
        "photo",
        "dob",
        "address",
        "state",
        "pincode",
        "gender",
        "sr_no",
        "course",
        "batch",
        "admission_date",
    ),
    *(
        "year_semester",
        "academic_status",
        "last_updated",
        "version",
        "is_deleted",
        "deleted_at",
    ),
)
TIMETABLE_FEED_COLUMNS = tuple(
    name for name in TIMETABLE.columns if name not in ("id", "sync_pending")
)
ATTENDANCE_FEED_COLUMNS = tuple(ATTENDANCE.columns)


def feed_name(table: str) -> str:
    """Return the dataset name for a table's export."""
    return f"{table}_feed"


def _build_change_feeds(
    database: Database, cursors: Mapping[str, str | None]
) -> dict[str, DataFrame]:
    tables = database.synced_tables
    invalid_tables = sorted(set(cursors) - set(tables))
    if invalid_tables:
        raise ValueError(f"unknown or never-synced tables: {invalid_tables}")
    parsed_cursors = {
        since: read_cursor(database.spark, since) for since in set(cursors.values())
    }
    return {
        n: filter_changed_rows(
            database.read(dataset_name(n)), tables[n], parsed_cursors[since]
        )
        for n, since in cursors.items()
    }


def _build_feed_writes(
    database: Database, feeds: Mapping[str, DataFrame]
) -> dict[str, Write]:
    tables = database.tables
    writes = {
        feed_name(name): ExportJson(sort_feed(df, tables[name]))
        for name, df in feeds.items()
    }
    return {**writes, FEED_SUMMARY: summarize_feeds(feeds, tables).hint("rebalance")}


def export_changes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    table: str,
    since: str | None = None,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Export the rows of ``table`` changed after ``since``, or all rows if it has no change timestamp."""
    database = open_database(spark, source)
    changes_df = _build_change_feeds(database, {table: since})[table]
    if columns:
        changes_df = changes_df.selectExpr(*map(quoted, columns))
    publish(database, output, _build_feed_writes(database, {table: changes_df}))
    return changes_df


def student_changes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    since: str | None = None,
) -> DataFrame:
    """Export student records changed after ``since``, including soft deletes."""
    return export_changes(
        spark,
        source,
        output,
        table=STUDENTS.name,
        since=since,
        columns=STUDENT_FEED_COLUMNS,
    )


def faculty_changes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    since: str | None = None,
) -> DataFrame:
    """Export faculty records changed after ``since``, including soft deletes."""
    return export_changes(spark, source, output, table=FACULTY.name, since=since)


def timetable_changes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    since: str | None = None,
) -> DataFrame:
    """Export timetable slots changed after ``since``."""
    return export_changes(
        spark,
        source,
        output,
        table=TIMETABLE.name,
        since=since,
        columns=TIMETABLE_FEED_COLUMNS,
    )


def attendance_changes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    since: str | None = None,
) -> DataFrame:
    """Export attendance marks changed after ``since``, regardless of class date."""
    return export_changes(
        spark,
        source,
        output,
        table=ATTENDANCE.name,
        since=since,
        columns=ATTENDANCE_FEED_COLUMNS,
    )


def changes_since(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    cursors: Mapping[str, str | None],
) -> DataFrame:
    """Export each table in ``cursors`` incrementally from its own cursor, or in full if it has none.

    The result lists every exported row with its rank within its feed. Rows with the same timestamp share a rank.
    """
    database = open_database(spark, source)
    feeds = _build_change_feeds(database, cursors)
    publish(database, output, _build_feed_writes(database, feeds))

    def select_sort_keys(rows: DataFrame, table: Table) -> DataFrame:
        sort_key = build_feed_sort_key_sql(table)
        is_numeric = next(iter(table.columns.values())) in ("int", "double")
        numeric_key, text_key = (
            ("NULL", "NULL")
            if has_change_timestamp(table)
            else (sort_key if is_numeric else "NULL", sort_key)
        )
        sort_fields = f"{sort_key} IS NULL, {build_change_time_sql(table)}, CAST({numeric_key} AS double), CAST({text_key} AS string)"
        return _select_row_metadata(rows, table, f"struct({sort_fields}) AS position")

    exported_df = reduce(
        DataFrame.union,
        (select_sort_keys(df, database.tables[name]) for name, df in feeds.items()),
    )
    return with_rank(exported_df, "feed_rank", ["table_name"], "position").drop(
        "position"
    )


def all_table_changes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    since: str | None = None,
) -> DataFrame:
    """Export changes to all synced tables after a shared cursor, and return them as one feed of JSON records.

    ``feed_totals`` holds the table count and the cursor for the next export.
    """
    database = open_database(spark, source)
    tables = database.synced_tables
    feeds = _build_change_feeds(database, dict.fromkeys(tables, since))
    release = Release(database, output).write(_build_feed_writes(database, feeds))
    totals = release.database.read(FEED_SUMMARY).select(
        *named_exprs(
            tables="count(*)",
            record_count="sum(record_count)",
            latest_sync="max(latest_sync)",
        )
    )
    release.write({FEED_TOTALS: totals}).commit()
    record_dfs = [
        _select_row_metadata(df, tables[name], f"{row_to_json(df)} AS record")
        for name, df in feeds.items()
    ]
    return reduce(DataFrame.union, record_dfs)


def _select_row_metadata(rows: DataFrame, table: Table, extra_expr: str) -> DataFrame:
    return rows.selectExpr(
        f"{literal(table.name)} AS table_name",
        f"{row_key(table.key)} AS row_key",
        f"{build_change_time_sql(table)} AS last_updated",
        extra_expr,
    )


def export_json(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export every synced table that has data files for a desktop's initial sync, and return per-table statistics.

    The files are read back, and the release is committed only if row counts and checksums match the source tables.
    Output is gzipped if the tables are larger than ``spark.rollbook.plainExport.maxBytes``.
    """
    database = open_database(spark, source)
    tables = [
        t
        for t in database.synced_tables.values()
        if database.datasets[dataset_name(t.name)].paths
    ]
    source_dfs = {
        table.name: database.read(dataset_name(table.name)) for table in tables
    }
    release = Release(database, output)
    export_cls = (
        ExportGzippedJson
        if exceeds_size_limit(source_dfs.values(), "plainExport.maxBytes")
        else ExportJson
    )
    release.write(
        {
            feed_name(t.name): export_cls(
                repartition_if_small(source_dfs[t.name], *map(quoted, t.key))
            )
            for t in tables
        }
    )

    datasets = release.database.datasets
    actual_df = reduce(
        DataFrame.union,
        (
            _read_exported_json(database.spark, datasets[feed_name(t.name)], t)
            for t in tables
        ),
    )
    expected_df = reduce(
        DataFrame.union,
        (
            source_dfs[table.name].selectExpr(*_row_hash_exprs(table))
            for table in tables
        ),
    )
    # Summing the row hashes makes the checksum independent of row order.
    totals = {
        "records": "count(*)",
        "checksum": "sum(CAST(fingerprint AS decimal(19, 0)))",
    }
    counts = {
        "null_values": "sum(null_values)",
        "fractional_stamps": "sum(fractional_stamps)",
    }
    actual_stats = actual_df.groupBy("table_name").agg(
        *named_exprs(**totals, **counts, latest_sync=iso_timestamp("max(changed_at)"))
    )
    expected_stats = expected_df.groupBy("table_name").agg(
        *named_exprs(**{f"stored_{name}": sql for name, sql in totals.items()})
    )
    table_names_df = database.spark.range(1).select(
        explode(lit(list(source_dfs))).alias("table_name")
    )
    comparison_df = (
        table_names_df.join(actual_stats, "table_name", "left")
        .join(expected_stats, "table_name", "left")
        .fillna(0)
    )

    validation_df = release.write({EXPORT_CHECK: comparison_df}).database.read(
        EXPORT_CHECK
    )
    mismatches = validation_df.filter(
        "records != stored_records OR checksum != stored_checksum"
    ).collect()
    if mismatches:
        raise RuntimeError(
            f"exports that do not read back as their tables: {[row.table_name for row in mismatches]}"
        )
    release.commit()
    return validation_df.select("table_name", "records", *counts, "latest_sync")


def _row_hash_exprs(table: Table) -> list[str]:
    """Build SQL for the table name and a hash of each row's typed values."""
    hash_inputs = ", ".join(
        f"{quoted(c)} IS NULL, CAST({quoted(c)} AS {t})"
        for c, t in table.columns.items()
    )
    return [
        f"{literal(table.name)} AS table_name",
        f"xxhash64({hash_inputs}) AS fingerprint",
    ]


def _read_exported_json(spark: SparkSession, files: Dataset, table: Table) -> DataFrame:
    """Compute per-row validation metrics for a JSON export. Timestamps are read as strings to check their format."""
    timestamp_columns = [
        name
        for name, data_type in table.columns.items()
        if data_type == "timestamp_ntz"
    ]
    df = Dataset(
        {**table.columns, **dict.fromkeys(timestamp_columns, "string")},
        files.paths,
        files.format,
    ).read(spark)
    null_count = " + ".join(f"int({quoted(name)} IS NULL)" for name in table.columns)
    fractional_count = (
        " + ".join(
            f"int(contains({quoted(name)}, '.') IS TRUE)" for name in timestamp_columns
        )
        or "0"
    )
    return df.selectExpr(
        *_row_hash_exprs(table),
        f"{null_count} AS null_values",
        f"{fractional_count} AS fractional_stamps",
        f"{build_change_time_sql(table)} AS changed_at",
    )
