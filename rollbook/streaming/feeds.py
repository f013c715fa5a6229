"""Streams that publish change feeds for downstream consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rollbook.operators.merge import upsert
from rollbook.plans.attendance import (
    ATTENDANCE_PUSH,
    MARK_CHANGE_COLUMNS,
    get_mark_changes,
    open_week_partitions,
)
from rollbook.plans.audit import (
    EVENTS,
    SHEET_RECEIPTS,
    build_table_update_events,
    union_validated_requests,
)
from rollbook.plans.generic import read_generic_pushes
from rollbook.plans.pushes import validate_pushes
from rollbook.plans.sheets import (
    with_sheet_status,
    sheet_receipts,
    build_sheet_update_events,
    get_unprocessed_sheets,
)
from rollbook.plans.students import (
    HIGHEST_VERSION_WINS,
    STUDENT_PUSH,
    find_stale_records,
    with_stale_counts,
)
from rollbook.plans.timetable import TIMETABLE_PUSH
from rollbook.sources.catalog import REQUESTS, SHEETS, STUDENTS
from rollbook.sources.database import Database, Dataset, resume_database
from rollbook.sources.files import Folder
from rollbook.sources.releases import Append, Write
from rollbook.sources.scratch import new_scratch_location, stage, stage_all
from rollbook.sources.segments import ReplaceSegments, build_hash_partition_expr
from rollbook.streaming.runner import (
    BatchResult,
    create_checkpointed_writer,
    validate_log_order,
    read_stream,
    run_stream,
    stage_batch,
)
from rollbook.streaming.tables import merge_attendance_pushes
from rollbook.streaming.versions import reopen_versions, get_versions_dataset_name

CHANGE_OUTBOX = "attendance_change_outbox"
CHANGE_LOG_FOLDER = "attendance_change_log"
CONSUMER_FOLDER = "consumer"
DATA_FILE_PREFIX = "part-"


def log_attendance_changes(
    spark: SparkSession,
    source: str,
    output: str,
    files_per_batch: int | None = None,
    poll_seconds: float | None = None,
) -> Database:
    """Upsert attendance and append every record that inserts or updates a mark to a change log under ``output``.

    Uses a transactional outbox: a batch's changes are committed with its release before being moved into the log
    folder. The log therefore never exposes uncommitted changes, and each committed change appears under one file name.
    """
    database = resume_database(spark, source, output, "log_attendance_changes")
    requests = read_stream(database, REQUESTS.name, files_per_batch).filter(
        ATTENDANCE_PUSH.condition
    )

    def process_batch(current_db: Database, batch: DataFrame) -> BatchResult:
        current_db, pushes = stage_batch(current_db, ATTENDANCE_PUSH.read(batch))
        records = ATTENDANCE_PUSH.records(pushes)
        week_partitions = open_week_partitions(current_db, records)
        result = merge_attendance_pushes(current_db, week_partitions, pushes)
        return BatchResult(
            {
                **result.writes,
                CHANGE_OUTBOX: get_mark_changes(week_partitions.rows, records),
            },
            result.progress,
        )

    def flush_outbox(current_db: Database) -> None:
        for outbox_path in current_db.datasets[CHANGE_OUTBOX].paths:
            Folder(spark, f"{output}/{CHANGE_LOG_FOLDER}").move_in(
                Folder(spark, outbox_path), DATA_FILE_PREFIX
            )

    return run_stream(
        database,
        output,
        requests,
        process_batch,
        poll_seconds,
        after_commit=flush_outbox,
    )


def start_attendance_change_consumer(
    spark: SparkSession,
    producer_path: str,
    consumer_path: str,
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Start streaming the change log under ``producer_path`` to ``consumer_path`` with exactly-once delivery."""
    log_glob = f"{producer_path}/{CHANGE_LOG_FOLDER}/{DATA_FILE_PREFIX}*"
    changes = spark.readStream.schema(Dataset(MARK_CHANGE_COLUMNS).schema).parquet(
        log_glob
    )
    return create_checkpointed_writer(changes, consumer_path, poll_seconds).start(
        consumer_path, "parquet"
    )


def stream_changes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: float | None = None,
) -> DataFrame:
    """Deliver every attendance change exactly once to the ``consumer`` folder under ``output``.

    The consumer reads the change log, so it also receives late-arriving marks that a timestamp cursor would miss.
    The producer and consumer have separate checkpoints and resume independently.
    """
    producer_path = Folder(spark, output or new_scratch_location(spark, "output")).uri
    consumer_path = f"{producer_path}/{CONSUMER_FOLDER}"
    consumer_query = (
        None
        if poll_seconds is None
        else start_attendance_change_consumer(
            spark, producer_path, consumer_path, poll_seconds
        )
    )
    try:
        log_attendance_changes(
            spark, source, producer_path, files_per_batch, poll_seconds
        )
    finally:
        if consumer_query:
            consumer_query.stop()
    start_attendance_change_consumer(
        spark, producer_path, consumer_path
    ).awaitTermination()
    return Dataset(MARK_CHANGE_COLUMNS, [consumer_path]).read(spark)


def stream_table_updates(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: float | None = None,
) -> DataFrame:
    """Append a ``table_updated`` event for every applied push and saved sheet, so clients know when to pull.

    A student push containing only stale records emits no event. The stream tracks student versions to detect this.
    """
    database = resume_database(spark, source, output, "stream_table_updates")
    routes = (ATTENDANCE_PUSH, TIMETABLE_PUSH, STUDENT_PUSH)
    push_filter = " OR ".join(
        ["route = 'push_generic'", *(f"({route.condition})" for route in routes)]
    )
    requests = read_stream(database, REQUESTS.name, files_per_batch).filter(push_filter)
    sheets = read_stream(database, SHEETS.name, files_per_batch).drop("attendance")

    def process_batch(current_db: Database, batch: DataFrame) -> BatchResult:
        staged_batch = stage(batch, current_db.spark)
        pushes = staged_batch.filter("request_id IS NOT NULL").select(*requests.columns)
        sheet_headers = staged_batch.filter("sheet_id IS NOT NULL").select(
            *sheets.columns
        )
        other_pushes, student_pushes, validated_sheets = stage_all(
            union_validated_requests(
                validate_pushes(pushes, ATTENDANCE_PUSH, TIMETABLE_PUSH),
                read_generic_pushes(pushes),
            ),
            STUDENT_PUSH.read(pushes),
            with_sheet_status(
                get_unprocessed_sheets(current_db, sheet_headers), current_db
            ),
        )
        student_pushes, version_writes = _track_student_versions(
            current_db, student_pushes
        )
        events = build_table_update_events(
            union_validated_requests(other_pushes, student_pushes)
        ).union(build_sheet_update_events(validated_sheets))
        log_writes = {
            EVENTS: Append(events.hint("rebalance")),
            SHEET_RECEIPTS: Append(sheet_receipts(validated_sheets)),
        }
        return BatchResult(
            {**log_writes, **version_writes}, validate_log_order(current_db, pushes)
        )

    combined_stream = requests.unionByName(sheets, allowMissingColumns=True)
    return run_stream(
        database, output, combined_stream, process_batch, poll_seconds
    ).read(EVENTS)


def _track_student_versions(
    database: Database, pushes: DataFrame
) -> tuple[DataFrame, dict[str, Write]]:
    """Return the student pushes with stale record counts, and the write (if any) that updates the stored versions."""
    records = STUDENT_PUSH.records(pushes)
    if records.isEmpty():
        return pushes, {}
    segments = reopen_versions(
        database,
        STUDENTS,
        build_hash_partition_expr(database.spark, *STUDENTS.key),
        records,
    )
    versions = segments.reopened.read(database.spark)
    version_write = ReplaceSegments(
        upsert(versions, records, STUDENTS.key, HIGHEST_VERSION_WINS), segments
    )
    return with_stale_counts(pushes, find_stale_records(pushes, versions)), {
        get_versions_dataset_name(STUDENTS): version_write
    }
