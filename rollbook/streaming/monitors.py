"""Streams that maintain running statistics. Input may arrive out of order, and late data is never dropped."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from rollbook.functions.dates import parse_date
from rollbook.functions.sql import descending_sort_key, named_exprs, with_exprs
from rollbook.functions.text import normalize_columns
from rollbook.operators.merge import first_per_key, split_affected_rows, without
from rollbook.sources.catalog import REQUESTS, SHEETS
from rollbook.sources.database import Database, resume_database
from rollbook.sources.scratch import stage
from rollbook.sources.segments import (
    BY_CLASS_WEEK,
    ReplaceSegments,
    Segments,
    build_hash_partition_expr,
)
from rollbook.streaming.runner import (
    BatchResult,
    get_state_dataset,
    read_stream,
    run_stream,
)

ROLL_CALLS = "roll_calls"
DAILY_TURNOUT = "daily_turnout"
CLIENT_SESSIONS = "client_sessions"
REPEATED_PUSHES = "repeated_pushes"

SESSION_GAP_MINUTES = 30
BY_END_DATE = "to_date(ended_at)"
SESSION_COUNTS = {
    "requests": "count(*)",
    "pushes": "count_if(startswith(route, 'push'))",
    "pulls": "count_if(route IN ('pull', 'pull_all'))",
    "body_bytes": "coalesce(sum(bytes), 0)",
}


def stream_daily_turnout(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: float | None = None,
) -> DataFrame:
    """Incrementally aggregate turnout by department and class date. A resubmitted sheet replaces the earlier one."""
    database = resume_database(spark, source, output, "stream_daily_turnout")
    lesson_columns = ["department", "semester", "section", "subject"]
    sheet_counts = _aggregate_sheet_counts(
        read_stream(database, SHEETS.name, files_per_batch), lesson_columns
    )
    latest_first = [descending_sort_key("submitted_at", "timestamp_ntz"), "sheet_id"]

    def process_batch(current_db: Database, batch: DataFrame) -> BatchResult:
        staged_batch = stage(batch, current_db.spark)
        roll_call_segments = Segments.touched_by(
            staged_batch,
            get_state_dataset(current_db, ROLL_CALLS, staged_batch),
            BY_CLASS_WEEK,
        )
        stored_roll_calls = roll_call_segments.reopened.read(current_db.spark)
        latest_roll_calls = first_per_key(
            stored_roll_calls.unionByName(staged_batch),
            [*lesson_columns, "class_date"],
            latest_first,
        )
        turnout = latest_roll_calls.groupBy("department", "class_date").agg(
            *named_exprs(
                roll_calls="count(*)", marks="sum(marks)", present="sum(present)"
            )
        )
        turnout_segments = Segments.touched_by(
            staged_batch,
            get_state_dataset(current_db, DAILY_TURNOUT, turnout),
            BY_CLASS_WEEK,
        )
        return BatchResult(
            {
                ROLL_CALLS: ReplaceSegments(latest_roll_calls, roll_call_segments),
                DAILY_TURNOUT: ReplaceSegments(turnout, turnout_segments),
            }
        )

    return run_stream(database, output, sheet_counts, process_batch, poll_seconds).read(
        DAILY_TURNOUT
    )


def _aggregate_sheet_counts(sheets: DataFrame, lesson_columns: list[str]) -> DataFrame:
    """Count total and present marks for each sheet with a valid date, using the first valid entry per student."""
    indexed_entries = "transform(attendance, (entry, i) -> struct(entry.sbrn AS sbrn, i, entry.present AS present))"
    valid_entries = f"sort_array(filter({indexed_entries}, entry -> entry.sbrn IS NOT NULL AND entry.present IS NOT NULL))"
    first_entries = (
        "filter(entries, (entry, i) -> NOT entry.sbrn <=> get(entries, i - 1).sbrn)"
    )
    dated_sheets = sheets.withColumn("class_date", parse_date("date")).filter(
        "class_date IS NOT NULL"
    )
    count_exprs = named_exprs(
        marks="size(firsts)", present="size(filter(firsts, entry -> entry.present))"
    )
    deduplicated = with_exprs(
        with_exprs(dated_sheets, entries=valid_entries), firsts=first_entries
    )
    return deduplicated.select(
        *normalize_columns(*lesson_columns),
        "class_date",
        "sheet_id",
        "submitted_at",
        *count_exprs,
    )


def stream_client_sessions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: float | None = None,
    gap_minutes: int = SESSION_GAP_MINUTES,
) -> DataFrame:
    """Sessionize each client's sync requests. Inactivity longer than ``gap_minutes`` starts a new session.

    Spark's session windows would need a watermark, which drops late requests. Here a late request is merged with
    the adjacent sessions instead.
    """
    database = resume_database(spark, source, output, "stream_client_sessions")
    request_log = read_stream(database, REQUESTS.name, files_per_batch).filter(
        "client_id IS NOT NULL"
    )
    requests = request_log.selectExpr(
        "client_id", "received_at", "route", "octet_length(body) AS bytes"
    )
    # Requests in one gap-sized time bucket always share a session, so pre-aggregating leaves few rows even for hot keys.
    minute_of_day = "60 * hour(received_at) + minute(received_at)"
    time_bucket = named_exprs(
        day="to_date(received_at)", slot=f"({minute_of_day}) DIV {gap_minutes}"
    )
    agg_exprs = named_exprs(
        started_at="min(received_at)", ended_at="max(received_at)", **SESSION_COUNTS
    )

    def process_batch(current_db: Database, batch: DataFrame) -> BatchResult:
        partial_sessions = stage(
            batch.groupBy("client_id", *time_bucket)
            .agg(*agg_exprs)
            .drop("day", "slot"),
            current_db.spark,
        )
        sessions = get_state_dataset(current_db, CLIENT_SESSIONS, partial_sessions)
        merge_candidates = _filter_mergeable_sessions(
            sessions.read(current_db.spark), partial_sessions, gap_minutes
        ).union(partial_sessions)
        segments = Segments.touched_by(merge_candidates, sessions, BY_END_DATE)
        affected, unaffected = split_affected_rows(
            segments.reopened.read(current_db.spark), partial_sessions, ["client_id"]
        )
        updated_sessions = unaffected.union(
            _merge_partial_sessions(affected.union(partial_sessions), gap_minutes)
        )
        return BatchResult(
            {CLIENT_SESSIONS: ReplaceSegments(updated_sessions, segments)}
        )

    return run_stream(database, output, requests, process_batch, poll_seconds).read(
        CLIENT_SESSIONS
    )


def _filter_mergeable_sessions(
    sessions: DataFrame, partial_sessions: DataFrame, gap_minutes: int
) -> DataFrame:
    """Return sessions within ``gap_minutes`` of the batch's time range. Literal bounds enable data skipping."""
    gap = f"INTERVAL {gap_minutes} MINUTES"
    bounds = partial_sessions.selectExpr(
        f"string(min(started_at) - {gap})", f"string(max(ended_at) + {gap})"
    ).first()
    earliest, latest = (lit(bound).cast("timestamp_ntz") for bound in bounds)
    return sessions.filter(
        (col("ended_at") >= earliest) & (col("started_at") <= latest)
    )


def _merge_partial_sessions(partial_sessions: DataFrame, gap_minutes: int) -> DataFrame:
    client_window = Window.partitionBy("client_id").orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        client_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_start_flags = partial_sessions.withColumn(
        "opens",
        col("started_at") > max_previous_end + expr(f"INTERVAL {gap_minutes} MINUTES"),
    )
    with_session_ids = with_start_flags.withColumn(
        "session", count_if("opens").over(client_window)
    )
    agg_exprs = named_exprs(
        started_at="min(started_at)",
        ended_at="max(ended_at)",
        **{n: f"sum({n})" for n in SESSION_COUNTS},
    )
    return (
        with_session_ids.groupBy("client_id", "session").agg(*agg_exprs).drop("session")
    )


def stream_repeated_pushes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: float | None = None,
) -> DataFrame:
    """Maintain a table of duplicate push payloads and the bytes wasted by resending them.

    Payloads are counted by SHA-256 digest in a disk-backed state store with no eviction, so request bodies are never
    shuffled or stored.
    """
    database = resume_database(spark, source, output, "stream_repeated_pushes")
    pushes = read_stream(database, REQUESTS.name, files_per_batch).filter(
        "route LIKE 'push%' AND body IS NOT NULL"
    )
    payload_key = "struct(client_id, route, table_name, sha2(body, 256) AS digest, octet_length(body) AS bytes)"
    payload_counts = pushes.groupBy(*named_exprs(payload=payload_key)).agg(
        *named_exprs(
            first_request_id="min(request_id)",
            last_request_id="max(request_id)",
            copies="count(*)",
        )
    )
    partition_expr = build_hash_partition_expr(spark, "payload")

    def process_batch(current_db: Database, batch: DataFrame) -> BatchResult:
        updated = stage(batch, current_db.spark)
        segments = Segments.touched_by(
            updated,
            get_state_dataset(current_db, REPEATED_PUSHES, updated),
            partition_expr,
        )
        unchanged = without(
            segments.reopened.read(current_db.spark),
            updated.select("payload"),
            ["payload"],
        )
        return BatchResult(
            {REPEATED_PUSHES: ReplaceSegments(unchanged.union(updated), segments)}
        )

    duplicates = run_stream(
        database,
        output,
        payload_counts.filter("copies > 1"),
        process_batch,
        poll_seconds,
    ).read(REPEATED_PUSHES)
    return duplicates.selectExpr(
        "first_request_id",
        "last_request_id",
        "payload.client_id",
        "payload.route",
        "payload.table_name",
        "copies",
        "payload.bytes * (copies - 1) AS wasted_bytes",
    )
