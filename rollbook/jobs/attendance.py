"""Jobs that merge roll-call sheets into attendance and maintain a desktop client's attendance replica."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, to_date, xxhash64

from rollbook.functions.dates import day
from rollbook.functions.sql import (
    descending_sort_key,
    named_exprs,
    struct_of,
    with_exprs,
)
from rollbook.functions.text import normalize_text
from rollbook.operators.merge import split_affected_rows, upsert
from rollbook.operators.sizing import repartition_if_small
from rollbook.plans.attendance import (
    ATTENDANCE_PUSH,
    MIXED_ARRIVAL_ORDER,
    LATEST_TIMESTAMP_WINS,
    union_pushed_and_sheet_marks,
    open_week_partitions,
)
from rollbook.plans.audit import QUARANTINED_SHEETS, build_audit_logs
from rollbook.plans.replica import Replica
from rollbook.plans.schemas import WorkingCopy
from rollbook.plans.sheets import (
    SHEET_ARRIVAL_ORDER,
    with_sheet_status,
    deduplicate_sheets,
    build_sheet_audit_logs,
    extract_sheet_marks,
    stage_sheets,
)
from rollbook.sources.catalog import ATTENDANCE, REQUESTS, SHEETS
from rollbook.sources.database import (
    DENSE_COMPRESSION,
    Database,
    open_database,
    resume_database,
)
from rollbook.sources.releases import Replace, publish
from rollbook.sources.scratch import stage

REPLICA = "attendance_replica"
MISSED_MARKS = "missed_marks"


def _load_validated_sheets(database: Database) -> DataFrame:
    return with_sheet_status(deduplicate_sheets(database.read(SHEETS.name)), database)


def mark_attendance(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate sheets against the calendar and timetable, and upsert marks from accepted sheets into attendance.

    A later sheet overrides an earlier one; within a sheet, the first entry for each student is kept.
    """
    database = open_database(spark, source).sized_for(SHEETS.name)
    sheets = stage_sheets(_load_validated_sheets(database))
    marks = extract_sheet_marks(sheets)
    partitions = open_week_partitions(database, marks)
    writes = partitions.writes(
        upsert(
            partitions.rows,
            marks,
            ATTENDANCE.key,
            LATEST_TIMESTAMP_WINS,
            SHEET_ARRIVAL_ORDER,
        )
    )
    return publish(database, output, {**writes, **build_sheet_audit_logs(sheets)}).read(
        ATTENDANCE.name
    )


def consolidate_attendance(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge app sheets and desktop pushes in arrival order, and return every mark with its ``origin``.

    The table is partitioned by the week of the class date, so daily and monthly reports can prune unrelated files.
    ``origin`` applies to this run only and is not added to the table schema.
    """
    database = open_database(spark, source).sized_for(REQUESTS.name, SHEETS.name)
    pushes = stage(ATTENDANCE_PUSH.read(database.requests()))
    sheets = stage_sheets(_load_validated_sheets(database))
    marks = union_pushed_and_sheet_marks(
        ATTENDANCE_PUSH.records(pushes), extract_sheet_marks(sheets)
    )
    marks = with_exprs(marks, origin="IF(from_sheet = 1, 'sheet', 'push')")
    partitions = open_week_partitions(database, marks, origin="string")
    merged = upsert(
        with_exprs(partitions.rows, origin="'stored'"),
        marks,
        ATTENDANCE.key,
        LATEST_TIMESTAMP_WINS,
        MIXED_ARRIVAL_ORDER,
    )
    logs = {
        QUARANTINED_SHEETS: build_sheet_audit_logs(sheets)[QUARANTINED_SHEETS],
        **build_audit_logs(pushes),
    }
    dataset = publish(database, output, {**partitions.writes(merged), **logs}).datasets[
        ATTENDANCE.name
    ]

    # Partitions that were not rewritten may contain stale origin values from an earlier run.
    unchanged = partitions.segments.untouched
    rewritten = replace(
        dataset, paths=sorted(set(dataset.paths) - set(unchanged.paths))
    )
    working_copy = WorkingCopy.of(
        database.with_datasets({ATTENDANCE.name: rewritten}),
        ATTENDANCE.name,
        origin="string",
    )
    unchanged_df = unchanged.read(database.spark).selectExpr(
        *ATTENDANCE.columns, "'stored'"
    )
    return working_copy.rows.select(*ATTENDANCE.columns, "origin").union(unchanged_df)


def collapse_attendance_variants(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Deduplicate marks by normalized key, so that case-insensitive reports do not double-count them.

    Values come from the latest record. The result, but not the table, includes ``copies`` (the record count) and
    ``disagree`` (whether ``attended`` values conflict). For marks without duplicates, only the key hash is shuffled.
    """
    database = open_database(spark, source).sized_for(ATTENDANCE.name)
    text_keys = ("subject_id", "semester", "section")
    audit_columns = {"copies": "bigint", "disagree": "boolean"}
    partitions = open_week_partitions(
        database, database.read(ATTENDANCE.name), **audit_columns
    )
    values = struct_of(
        name
        for name in partitions.rows.columns
        if name not in (*ATTENDANCE.key, *audit_columns)
    )
    marks = partitions.rows.withColumnsRenamed(
        {name: f"exact_{name}" for name in text_keys}
    )
    marks = repartition_if_small(marks, "class_date").withColumns(
        {name: normalize_text(f"exact_{name}") for name in text_keys}
    )
    marks = marks.withColumn("_mark", xxhash64(*ATTENDANCE.key))
    duplicates_df, unique_df = split_affected_rows(
        marks, stage(marks.groupBy("_mark").count().filter("count > 1")), ["_mark"]
    )
    latest_first = [
        "last_updated IS NULL",
        descending_sort_key("last_updated", "timestamp_ntz"),
    ]
    sort_key = struct_of([*latest_first, *(f"exact_{name}" for name in text_keys)])
    agg_exprs = named_exprs(
        newest=f"min_by({values}, {sort_key})",
        copies="count(*)",
        disagree="min(attended) != max(attended)",
    )
    unique_exprs = named_exprs(
        newest=values, copies="1L", disagree="IF(attended IS NULL, NULL, false)"
    )
    deduped_df = (
        duplicates_df.groupBy(*ATTENDANCE.key)
        .agg(*agg_exprs)
        .union(unique_df.select(*ATTENDANCE.key, *unique_exprs))
    )
    published = publish(
        database, output, partitions.writes(deduped_df.select("*", "newest.*"))
    )
    return WorkingCopy.of(published, ATTENDANCE.name, **audit_columns).rows.select(
        *ATTENDANCE.columns, *audit_columns
    )


def poll_attendance_replica(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    through: str | None = None,
) -> DataFrame:
    """Maintain an attendance replica by polling nightly from a saved cursor, and report where it lags the server.

    Processes the days not yet polled, up to ``through``. The cursor is committed in the same release as the replica, so
    it never advances past the stored rows. ``missed_marks`` holds the server rows that are missing from the replica.
    """
    database = resume_database(spark, source, output, "poll_attendance_replica")
    database = database.sized_for(
        REQUESTS.name, REPLICA if database.progress else ATTENDANCE.name
    )
    checkpoint = database.progress
    requests = database.requests()
    received_date = to_date("received_at")
    if checkpoint:
        replica = Replica(
            database.read(REPLICA), database.read(MISSED_MARKS), checkpoint["cursor"]
        )
    else:
        replica = Replica.copy_of(database.read(ATTENDANCE.name))

    last_date = lit(checkpoint.get("day")).cast("date")
    last_request_id = lit(checkpoint.get("request_id"))
    was_polled = (received_date <= last_date) & (col("request_id") <= last_request_id)
    if through is not None:
        requests = requests.filter(received_date <= greatest(day(through), last_date))
    pushes = stage(ATTENDANCE_PUSH.read(requests.filter(~was_polled.eqNullSafe(True))))
    high_watermark = pushes.select(
        greatest(F.max(received_date), last_date).cast("string").alias("day"),
        greatest(F.max("request_id"), last_request_id).alias("request_id"),
    ).first()

    updated_replica = replica.after_nightly_polls(ATTENDANCE_PUSH.records(pushes))
    writes = {
        REPLICA: Replace(updated_replica.marks, DENSE_COMPRESSION),
        MISSED_MARKS: updated_replica.missed,
    }
    return publish(
        database,
        output,
        writes,
        cursor=updated_replica.cursor,
        **high_watermark.asDict(),
    ).read(REPLICA)
