"""Jobs that upsert a single route's pushes into its target table.

Each job publishes the table, one receipt per push, and the rejected pushes with their rejection reasons. A single
invalid record causes the entire push to be rejected.
"""

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans.attendance import ATTENDANCE_PUSH, open_week_partitions
from rollbook.plans.audit import build_audit_logs
from rollbook.plans.faculty import FACULTY_PUSH
from rollbook.plans.pushes import PushRoute
from rollbook.plans.results import RESULT_PUSHES
from rollbook.plans.schemas import WorkingCopy
from rollbook.sources.catalog import REQUESTS, RESULT_SUBJECTS, RESULTS_SEMESTER
from rollbook.sources.database import open_database
from rollbook.sources.releases import publish
from rollbook.sources.scratch import stage


def _run_sync(
    spark: SparkSession, source: str, output: str | None, route: PushRoute
) -> DataFrame:
    database = open_database(spark, source).sized_for(REQUESTS.name)
    table_name = route.table.name
    pushes = stage(route.read(database.requests()))
    table = (
        open_week_partitions(database, route.records(pushes))
        if route is ATTENDANCE_PUSH
        else WorkingCopy.of(database, table_name)
    )
    table_writes = table.writes(route.merge(table.rows, pushes))
    return publish(
        database, output, {**table_writes, **build_audit_logs(pushes, route.notifies)}
    ).read(table_name)


def sync_faculty(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert pushed faculty records, keeping the highest version and breaking ties by latest arrival."""
    return _run_sync(spark, source, output, FACULTY_PUSH)


def sync_attendance(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert attendance from desktop clients: a strictly newer timestamp wins, and late data is never dropped."""
    return _run_sync(spark, source, output, ATTENDANCE_PUSH)


def sync_result_subjects(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert pushed exam attempts (last write wins), converting non-numeric marks to null."""
    return _run_sync(spark, source, output, RESULT_PUSHES[RESULT_SUBJECTS.name])


def sync_results_semester(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert pushed semester totals (last write wins), preserving each row's id and creation time."""
    return _run_sync(spark, source, output, RESULT_PUSHES[RESULTS_SEMESTER.name])
