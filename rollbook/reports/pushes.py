"""Reports on the contents and outcomes of client pushes."""

import json
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx, to_date

from rollbook.functions.dates import seconds_between
from rollbook.functions.json_values import parse_json_object_array
from rollbook.functions.sql import named_exprs, literal
from rollbook.operators.merge import ARRIVAL_ORDER, without
from rollbook.operators.sizing import repartition_if_small
from rollbook.plans.attendance import ATTENDANCE_PUSH, build_attendance_write_log
from rollbook.plans.audit import REQUEST_COLUMNS
from rollbook.plans.faculty import FACULTY_PUSH
from rollbook.plans.generic import read_generic_pushes
from rollbook.plans.pushes import PushRoute, validate_pushes, get_record_field
from rollbook.plans.results import NUMERIC_FIELDS, RESULT_PUSHES
from rollbook.plans.students import STUDENT_PUSH, find_stale_records, with_stale_counts
from rollbook.plans.timetable import TIMETABLE_PUSH
from rollbook.sources.catalog import ATTENDANCE, COLLEGE_TABLES, REQUESTS, STUDENTS
from rollbook.sources.database import open_database
from rollbook.sources.scratch import stage

LAG_QUANTILES = {"lag_p50": 0.5, "lag_p90": 0.9, "lag_p99": 0.99}
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def _parse_raw_records(
    pushes: DataFrame, fields: Collection[str] | None = None
) -> DataFrame:
    """Explode bodies that are JSON object arrays into one row per ``record``, including those a merge would reject."""
    return pushes.selectExpr(
        *REQUEST_COLUMNS,
        f"posexplode({parse_json_object_array('body', fields)}) AS (position, record)",
    )


def _get_cleaned_records(route: PushRoute, pushes: DataFrame) -> DataFrame:
    return route.records(pushes).drop("received_at", "client_id", *route.ignores)


def normalize_students(spark: SparkSession, source: str) -> DataFrame:
    """Normalize pushed student records for merging: drop those without a key, repair versions and apply defaults."""
    return _get_cleaned_records(
        STUDENT_PUSH, STUDENT_PUSH.read(open_database(spark, source).requests())
    )


def normalize_timetable(spark: SparkSession, source: str) -> DataFrame:
    """Normalize pushed slots for merging: default ``last_updated`` to ``received_at`` and ``version`` to 1."""
    return _get_cleaned_records(
        TIMETABLE_PUSH, TIMETABLE_PUSH.read(open_database(spark, source).requests())
    )


def clean_results(spark: SparkSession, source: str) -> DataFrame:
    """Parse every pushed mark and total, flagging values that the result merges would silently convert to null."""
    pushes = (
        open_database(spark, source)
        .requests("push")
        .filter(col("table_name").isin(*NUMERIC_FIELDS))
    )

    def build_field_sql(name: str) -> str:
        return f"struct('{name}' AS field_name, {get_record_field(name).text} AS text, {get_record_field(name).typed('double')} AS value)"

    when_clauses = " ".join(
        f"WHEN '{t}' THEN array({', '.join(map(build_field_sql, names))})"
        for t, names in NUMERIC_FIELDS.items()
    )
    records = _parse_raw_records(
        pushes, [name for names in NUMERIC_FIELDS.values() for name in names]
    )
    values = records.selectExpr(
        "request_id", "position", f"inline(CASE table_name {when_clauses} END)"
    )
    state_sql = "CASE WHEN text IS NULL THEN 'missing' WHEN value IS NULL THEN 'unparseable' ELSE 'ok' END"
    return values.selectExpr(
        "request_id", "position", "field_name", f"{state_sql} AS state", "value"
    )


def conform_columns(spark: SparkSession, source: str) -> DataFrame:
    """Validate each generic push against its table's built-in schema and list the columns it would write."""
    return read_generic_pushes(open_database(spark, source).requests()).selectExpr(
        "request_id",
        "table_name",
        "status",
        "push_columns",
        "IF(status = 'accepted', rows_processed, NULL) AS record_count",
    )


def batch_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return the status and submitted record count of each faculty, timetable, attendance and result push."""
    requests = open_database(spark, source).requests()
    pushes = validate_pushes(
        requests, ATTENDANCE_PUSH, FACULTY_PUSH, TIMETABLE_PUSH, *RESULT_PUSHES.values()
    )
    return pushes.select("request_id", "table_name", "status", "rows_processed")


def student_batch_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return the status of each student push and its count of stale records (older than the server's version)."""
    database = open_database(spark, source)
    pushes = stage(STUDENT_PUSH.read(database.requests()))
    summary = with_stale_counts(
        pushes, find_stale_records(pushes, database.read(STUDENTS.name))
    )
    return summary.select("request_id", "status", "rows_processed", "rows_stale")


def drop_stale_students(spark: SparkSession, source: str) -> DataFrame:
    """Return the cleaned student records to merge, excluding those with a lower version than the server's."""
    database = open_database(spark, source)
    pushes = stage(STUDENT_PUSH.read(database.requests()))
    return without(
        _get_cleaned_records(STUDENT_PUSH, pushes),
        find_stale_records(pushes, database.read(STUDENTS.name)),
        ARRIVAL_ORDER,
    )


def attendance_push_effects(spark: SparkSession, source: str) -> DataFrame:
    """Count each attendance push's records by merge outcome. The push receipt only counts submitted records."""
    database = open_database(spark, source).sized_for(REQUESTS.name, ATTENDANCE.name)
    records = ATTENDANCE_PUSH.records(stage(ATTENDANCE_PUSH.read(database.requests())))
    write_log = build_attendance_write_log(
        database.read(ATTENDANCE.name), records
    ).with_previous("attended", "last_updated")
    outcome_counts = named_exprs(
        inserted="count_if(inserts)",
        corrected="count_if(applies AND attended != previous_attended)",
        restamped="count_if(applies AND attended = previous_attended)",
        frozen="count_if(NOT applies AND previous_last_updated IS NULL)",
        ignored="count_if(NOT applies AND previous_last_updated IS NOT NULL)",
    )
    return (
        write_log.rows.filter("request_id IS NOT NULL")
        .groupBy("request_id", "client_id")
        .agg(*outcome_counts)
    )


def schema_drift(spark: SparkSession, source: str) -> DataFrame:
    """Profile pushed fields to find those that the server drops and those that are often absent or null."""
    pushes = open_database(spark, source).requests("push", "push_generic")
    records = _parse_raw_records(
        repartition_if_small(
            pushes.filter(col("table_name").isin(*COLLEGE_TABLES)), "request_id"
        )
    )
    # Append a null sentinel entry to each record so that records per table are counted in the same pass.
    entries_sql = (
        "inline(array_append(map_entries(record.text), NULL)) AS (field_name, value)"
    )
    field_values = records.selectExpr(
        "table_name", "client_id", "received_at", entries_sql
    )
    per_client = field_values.groupBy("table_name", "field_name", "client_id").agg(
        *named_exprs(
            present="count(*)",
            null_count="count_if(value IS NULL)",
            first_seen="min(received_at)",
        )
    )
    aggregates = named_exprs(
        present="sum(present)",
        null_count="sum(null_count)",
        client_count="count(client_id)",
        first_seen="min(first_seen)",
    )
    field_stats = stage(per_client.groupBy("table_name", "field_name").agg(*aggregates))
    record_counts = field_stats.filter("field_name IS NULL").selectExpr(
        "table_name", "present AS records"
    )
    columns_json = literal(
        json.dumps(
            {name: list(table.columns) for name, table in COLLEGE_TABLES.items()}
        )
    )
    field_profiles = field_stats.filter("field_name IS NOT NULL").join(
        record_counts, "table_name"
    )
    return field_profiles.selectExpr(
        "table_name",
        "field_name",
        f"array_contains(from_json({columns_json}, 'map<string,array<string>>')[table_name], field_name) AS is_column",
        "present",
        "null_count",
        "records - present AS absent",
        "client_count",
        "first_seen",
    )


def approx_sync_lag(spark: SparkSession, source: str) -> DataFrame:
    """Estimate quantiles of desktop sync lag in seconds, per table and day.

    ``ahead`` counts records with negative lag, which indicates client clock skew.
    """
    pushes = (
        open_database(spark, source)
        .requests("push", "push_generic")
        .filter("table_name IS NOT NULL")
    )
    records = _parse_raw_records(
        repartition_if_small(pushes, "request_id"), ["last_updated"]
    )
    timestamps = records.select(
        "table_name",
        "received_at",
        *named_exprs(at=get_record_field("last_updated").typed("timestamp_ntz")),
    )
    lags = timestamps.withColumn("lag", seconds_between("at", "received_at"))
    daily_stats = lags.groupBy(
        "table_name", to_date("received_at").alias("received_on")
    ).agg(
        *named_exprs(records="count(lag)", ahead="count_if(lag < 0)"),
        percentile_approx("lag", list(LAG_QUANTILES.values()), QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantile_exprs = [
        f"quantiles[{i}] AS {name}" for i, name in enumerate(LAG_QUANTILES)
    ]
    return daily_stats.filter("records > 0").selectExpr(
        "table_name", "received_on", "records", "ahead", *quantile_exprs
    )
