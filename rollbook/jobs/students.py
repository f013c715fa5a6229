"""Jobs that write the students table or its history."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.sql import named_exprs
from rollbook.operators.merge import ARRIVAL_ORDER, without
from rollbook.operators.ordering import Ordering, RunningAggregate
from rollbook.operators.replay import WriteLog, union_writes
from rollbook.plans.audit import (
    QUARANTINED_REQUESTS,
    build_audit_logs,
    get_quarantined_requests,
)
from rollbook.plans.generic import read_generic_pushes
from rollbook.plans.schemas import WorkingCopy
from rollbook.plans.students import (
    STUDENT_PUSH,
    get_student_deletes,
    read_student_requests,
    replay_student_writes,
    find_stale_records,
    with_stale_counts,
)
from rollbook.sources.catalog import STUDENTS
from rollbook.sources.database import open_database
from rollbook.sources.releases import publish
from rollbook.sources.scratch import stage

HISTORY = "student_history"
HISTORY_COLUMNS = (
    "name",
    "department",
    "semester",
    "section",
    "academic_status",
    "version",
    "is_deleted",
)


def sync_students(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert pushed students by highest version, then highest status priority, preserving locked statuses.

    Receipt counts exclude stale records, and a push containing only stale records emits no notification.
    """
    database = open_database(spark, source)
    students = WorkingCopy.of(database, STUDENTS.name)
    pushes = stage(STUDENT_PUSH.read(database.requests()))
    merged_df = students.restore(STUDENT_PUSH.merge(students.rows, pushes))
    logs = build_audit_logs(
        stage(with_stale_counts(pushes, find_stale_records(pushes, students.rows))),
        notify=True,
    )
    return publish(database, output, {STUDENTS.name: merged_df, **logs}).read(
        STUDENTS.name
    )


def sync_generic_students(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Apply partial student edits regardless of version or lock; a struck-off status persists until reactivation."""
    database = open_database(spark, source)
    students = WorkingCopy.of(database, STUDENTS.name)
    pushes = stage(
        read_generic_pushes(
            database.requests().filter("table_name = 'students'"), database.tables
        )
    )
    updated_df = students.restore(
        replay_student_writes(students.rows, None, students.edits(pushes)).table
    )
    return publish(
        database,
        output,
        {STUDENTS.name: updated_df, **build_audit_logs(pushes, notify=True)},
    ).read(STUDENTS.name)


def replay_students(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rebuild the students table by replaying versioned pushes, generic edits and hard deletes in arrival order."""
    database = open_database(spark, source)
    students = WorkingCopy.of(database, STUDENTS.name)
    student_writes, pushes = read_student_requests(students, database.requests())
    table_writes = students.writes(
        replay_student_writes(students.rows, *student_writes).table
    )
    return publish(
        database,
        output,
        {**table_writes, QUARANTINED_REQUESTS: get_quarantined_requests(pushes)},
    ).read(STUDENTS.name)


def delete_students(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Hard-delete the requested students and report each ``sbrn`` as deleted, kept or not found.

    Unmatched keys are published as ``students_not_found``. Deletes do not cascade to attendance or results.
    """
    database = open_database(spark, source)
    students = database.read(STUDENTS.name)
    agg_exprs = named_exprs(request_id="min(request_id)", requests="count(*)")
    deletes = get_student_deletes(database.requests()).groupBy("sbrn").agg(*agg_exprs)
    remaining_df = without(students, deletes, STUDENTS.key)
    unmatched_df = without(deletes, students, STUDENTS.key)
    publish(
        database,
        output,
        {STUDENTS.name: remaining_df, "students_not_found": unmatched_df},
    )
    return (
        students.selectExpr("sbrn", "true AS stored")
        .join(deletes, "sbrn", "full")
        .selectExpr(
            "sbrn",
            "CASE WHEN requests IS NULL THEN 'kept' WHEN stored THEN 'deleted' ELSE 'not_found' END AS outcome",
            "request_id",
            "coalesce(requests, 0) AS requests",
        )
    )


def student_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 student history from versioned pushes, with a validity interval for each revision."""
    database = open_database(spark, source)
    required_columns = ["sbrn", *HISTORY_COLUMNS, "status_priority", "status_locked"]
    pushes = STUDENT_PUSH.read(database.requests())
    records = stage(
        STUDENT_PUSH.records(pushes).select(
            *ARRIVAL_ORDER, "received_at", *required_columns
        )
    )
    ordering = Ordering.of(records, STUDENTS.key, ARRIVAL_ORDER)
    writes = union_writes(
        database.read(STUDENTS.name).select(*required_columns), records, None
    )
    revisions = WriteLog.judge(writes, ordering, STUDENT_PUSH.rule).revisions(
        "academic_status"
    )
    revisions = ordering.before(revisions, earlier=RunningAggregate("sum", "1"))
    revisions = ordering.after(
        revisions,
        following=RunningAggregate("min", "struct(request_id, position, received_at)"),
    )
    history = revisions.selectExpr(
        "sbrn",
        "CAST(1 + coalesce(earlier, 0) AS int) AS revision",
        "request_id",
        "received_at AS valid_from",
        "following.received_at AS valid_to",
        *HISTORY_COLUMNS,
    )
    return publish(database, output, {HISTORY: history}).read(HISTORY)
