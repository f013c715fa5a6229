"""Stream that reports hard deletes, which cursor-based feeds do not expose."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.wire import ROW_IDENTIFIER_COLUMNS, row_identifier_exprs
from rollbook.operators.history import DeleteRequests, build_row_history
from rollbook.operators.ordering import RunningAggregate, aggregate_as_of
from rollbook.plans.schemas import WorkingCopy
from rollbook.plans.students import (
    DELETION_SCOPE,
    HIGHEST_VERSION_WINS,
    IS_STUDENT_WRITE,
    read_student_requests,
)
from rollbook.plans.timetable import TIMETABLE_PUSH, get_class_resets, slot_states
from rollbook.session import run_concurrently
from rollbook.sources.catalog import REQUESTS, STUDENTS, TIMETABLE
from rollbook.sources.database import Database, resume_database
from rollbook.sources.scratch import stage
from rollbook.sources.segments import (
    ReplaceSegments,
    Segments,
    build_hash_partition_expr,
)
from rollbook.streaming.runner import (
    BatchResult,
    get_state_dataset,
    validate_log_order,
    read_stream,
    run_stream,
)
from rollbook.streaming.versions import reopen_versions, get_versions_dataset_name

REMOVALS = "removals"


def stream_deletions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: float | None = None,
) -> DataFrame:
    """Maintain a tombstone table of the students and timetable slots hard-deleted by delete and reset requests.

    Each tombstone holds the row's key and last ``version``; ``reinserted_by`` is set when a request reinserts that key.
    The stream stores only the keys and versions of both tables, and each batch rewrites only the affected segments.
    """
    database = resume_database(spark, source, output, "stream_deletions")
    request_filter = f"{IS_STUDENT_WRITE} OR route = 'reset_timetable' OR ({TIMETABLE_PUSH.condition})"
    requests = read_stream(database, REQUESTS.name, files_per_batch).filter(
        request_filter
    )

    def process_batch(current_db: Database, batch: DataFrame) -> BatchResult:
        staged_batch = stage(batch, current_db.spark)
        progress = validate_log_order(current_db, staged_batch)
        writes = {}
        histories = []
        replay_fns = {STUDENTS.name: _replay_students, TIMETABLE.name: _replay_slots}
        replay_results = run_concurrently(
            current_db.spark,
            {
                name: partial(fn, current_db, staged_batch)
                for name, fn in replay_fns.items()
            },
        )
        for table in (STUDENTS, TIMETABLE):
            segments, history = replay_results[table.name]
            current_versions = history.filter("valid_to IS NULL").select(
                *segments.reopened.columns
            )
            writes[get_versions_dataset_name(table)] = ReplaceSegments(
                current_versions, segments
            )
            histories.append(
                history.selectExpr(
                    *row_identifier_exprs(table.name, table.key),
                    "version",
                    "request_id",
                    "valid_to",
                )
            )
        return BatchResult(
            {
                **writes,
                REMOVALS: _update_removals(
                    current_db, staged_batch, histories[0].union(histories[1])
                ),
            },
            progress,
        )

    return run_stream(database, output, requests, process_batch, poll_seconds).read(
        REMOVALS
    )


def _replay_students(
    database: Database, requests: DataFrame
) -> tuple[Segments, DataFrame]:
    writes, _ = read_student_requests(WorkingCopy.of(database, STUDENTS.name), requests)
    segments = reopen_versions(
        database,
        STUDENTS,
        build_hash_partition_expr(database.spark, *STUDENTS.key),
        writes.keys,
    )
    stored = segments.reopened.read(database.spark)
    deletes = DeleteRequests(writes.deletes, DELETION_SCOPE)
    return segments, stage(
        build_row_history(
            stored,
            STUDENTS.key,
            HIGHEST_VERSION_WINS,
            writes.records,
            writes.edits,
            deletes,
        )
    )


def _replay_slots(
    database: Database, requests: DataFrame
) -> tuple[Segments, DataFrame]:
    records = TIMETABLE_PUSH.records(stage(TIMETABLE_PUSH.read(requests)))
    resets = get_class_resets(requests)
    affected_classes = records.select("department", "semester").union(
        resets.drop("request_id")
    )
    partition_expr = build_hash_partition_expr(
        database.spark, "lower(department)", "lower(semester)"
    )
    segments = reopen_versions(database, TIMETABLE, partition_expr, affected_classes)
    return segments, stage(
        slot_states(segments.reopened.read(database.spark), records, resets=resets)
    )


def _update_removals(
    database: Database, requests: DataFrame, history: DataFrame
) -> ReplaceSegments:
    """Add tombstones for deleted rows, and fill each null ``reinserted_by`` with the next request to write that key."""
    id_columns = list(ROW_IDENTIFIER_COLUMNS)
    delete_requests = requests.filter("route IN ('delete_student', 'reset_timetable')")
    deleted_rows = history.join(
        delete_requests.selectExpr(
            "request_id AS valid_to", "received_at AS removed_at"
        ),
        "valid_to",
    )
    new_removals = deleted_rows.selectExpr(
        "valid_to AS request_id",
        *id_columns,
        "removed_at",
        "version",
        "bigint(NULL) AS reinserted_by",
    )
    written_rows = history.filter("request_id IS NOT NULL")
    affected_keys = written_rows.select(*id_columns).union(
        new_removals.select(*id_columns)
    )
    partition_expr = build_hash_partition_expr(database.spark, *id_columns)
    segments = Segments.touched_by(
        affected_keys,
        get_state_dataset(database, REMOVALS, new_removals),
        partition_expr,
    )

    removals = segments.reopened.read(database.spark).union(new_removals)
    not_reinserted = removals.filter("reinserted_by IS NULL").drop("reinserted_by")
    next_write = {"reinserted_by": RunningAggregate("min", "request_id")}
    updated_removals = aggregate_as_of(
        not_reinserted,
        written_rows,
        id_columns,
        "request_id",
        "request_id",
        next_write,
        forward=True,
    )
    return ReplaceSegments(
        removals.filter("reinserted_by IS NOT NULL").unionByName(updated_removals),
        segments,
    )
