"""Streaming upserts into the college tables. Each table serves as the state, so no watermark drops late rows."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.merge import upsert
from rollbook.plans.attendance import (
    ATTENDANCE_PUSH,
    LATEST_TIMESTAMP_WINS,
    open_week_partitions,
)
from rollbook.plans.audit import (
    QUARANTINED_REQUESTS,
    build_audit_logs,
    get_quarantined_requests,
)
from rollbook.plans.schemas import WorkingCopy
from rollbook.plans.sheets import (
    SHEET_ARRIVAL_ORDER,
    with_sheet_status,
    build_sheet_audit_logs,
    extract_sheet_marks,
    stage_sheets,
    get_unprocessed_sheets,
)
from rollbook.plans.students import (
    IS_STUDENT_WRITE,
    read_student_requests,
    replay_student_writes,
)
from rollbook.sources.catalog import ATTENDANCE, REQUESTS, SHEETS, STUDENTS
from rollbook.sources.database import Database, resume_database
from rollbook.sources.releases import Append, to_append_writes
from rollbook.sources.scratch import stage
from rollbook.sources.segments import build_hash_partition_expr
from rollbook.streaming.runner import (
    BatchResult,
    validate_log_order,
    read_stream,
    run_stream,
    stage_batch,
)

# Sheets with equal timestamps can arrive in different batches. Ties go to a mark with no sheet, then to the lower ID.
NEWEST_SHEET_WINS = replace(
    LATEST_TIMESTAMP_WINS,
    guards={
        **LATEST_TIMESTAMP_WINS.guards,
        "sheet_id": "struct(sheet_id IS NULL, ~sheet_id)",
    },
)


def merge_attendance_pushes(
    database: Database, week_partitions: WorkingCopy, pushes: DataFrame
) -> BatchResult:
    """Build the batch result that merges validated attendance pushes into the affected ``week_partitions``."""
    table_writes = week_partitions.writes(
        ATTENDANCE_PUSH.merge(week_partitions.rows, pushes)
    )
    return BatchResult(
        {**table_writes, **to_append_writes(build_audit_logs(pushes))},
        validate_log_order(database, pushes),
    )


def stream_upsert_attendance(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: float | None = None,
) -> DataFrame:
    """Upsert attendance as desktop pushes arrive, using the same rules as ``sync_attendance``."""
    database = resume_database(spark, source, output, "stream_upsert_attendance")
    requests = read_stream(database, REQUESTS.name, files_per_batch).filter(
        ATTENDANCE_PUSH.condition
    )

    def process_batch(current_db: Database, batch: DataFrame) -> BatchResult:
        current_db, pushes = stage_batch(current_db, ATTENDANCE_PUSH.read(batch))
        return merge_attendance_pushes(
            current_db,
            open_week_partitions(current_db, ATTENDANCE_PUSH.records(pushes)),
            pushes,
        )

    return run_stream(database, output, requests, process_batch, poll_seconds).read(
        ATTENDANCE.name
    )


def stream_upsert_students(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: float | None = None,
) -> DataFrame:
    """Apply versioned pushes, generic edits and deletes to students, using the same rules as ``replay_students``."""
    database = resume_database(spark, source, output, "stream_upsert_students")
    requests = read_stream(database, REQUESTS.name, files_per_batch).filter(
        IS_STUDENT_WRITE
    )

    def process_batch(current_db: Database, batch: DataFrame) -> BatchResult:
        staged_batch = stage(batch, current_db.spark)
        progress = validate_log_order(current_db, staged_batch)
        writes, pushes = read_student_requests(
            WorkingCopy.of(current_db, STUDENTS.name), staged_batch
        )
        students = WorkingCopy.of_segments(
            current_db,
            STUDENTS.name,
            build_hash_partition_expr(spark, *STUDENTS.key),
            writes.keys,
        )
        table_writes = students.writes(
            replay_student_writes(students.rows, *writes).table
        )
        return BatchResult(
            {
                **table_writes,
                QUARANTINED_REQUESTS: Append(get_quarantined_requests(pushes)),
            },
            progress,
        )

    return run_stream(database, output, requests, process_batch, poll_seconds).read(
        STUDENTS.name
    )


def stream_mark_attendance(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: float | None = None,
) -> DataFrame:
    """Validate and merge sheets using the ``mark_attendance`` rules, allowing out-of-order and duplicate delivery.

    The table's files also record which sheet last set each mark, in a ``sheet_id`` column that only this stream reads.
    """
    database = resume_database(spark, source, output, "stream_mark_attendance")
    sheets = read_stream(database, SHEETS.name, files_per_batch)

    def process_batch(current_db: Database, batch: DataFrame) -> BatchResult:
        current_db, staged_batch = stage_batch(current_db, batch)
        validated_sheets = stage_sheets(
            with_sheet_status(
                get_unprocessed_sheets(current_db, staged_batch), current_db
            )
        )
        marks = extract_sheet_marks(validated_sheets)
        week_partitions = open_week_partitions(current_db, marks, sheet_id="bigint")
        table_writes = week_partitions.writes(
            upsert(
                week_partitions.rows,
                marks,
                ATTENDANCE.key,
                NEWEST_SHEET_WINS,
                SHEET_ARRIVAL_ORDER,
            )
        )
        return BatchResult(
            {
                **table_writes,
                **to_append_writes(build_sheet_audit_logs(validated_sheets)),
            }
        )

    return run_stream(database, output, sheets, process_batch, poll_seconds).read(
        ATTENDANCE.name
    )
