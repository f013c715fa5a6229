"""Scheduled jobs, configured with the current academic year's cursor, dates and keys."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.academic_year import LAST_EXPORT_CURSOR, SNAPSHOT_AT
from rollbook.jobs import exports, generic, legacy
from rollbook.sources.catalog import RESULT_SUBJECTS, RESULTS_SEMESTER, SUBJECTS

# Primary keys of the tables created so far by the colleges' desktop clients.
CLIENT_TABLE_KEYS = {
    "library_loans": ["loan_id"],
    "fee_receipts": ["receipt_no"],
    "bus_passes": ["pass_no"],
}


def student_changes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export student records changed since the last scheduled export."""
    return exports.student_changes(spark, source, output, LAST_EXPORT_CURSOR)


def faculty_changes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export faculty records changed since the last scheduled export."""
    return exports.faculty_changes(spark, source, output, LAST_EXPORT_CURSOR)


def timetable_changes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export timetable slots changed since the last scheduled export."""
    return exports.timetable_changes(spark, source, output, LAST_EXPORT_CURSOR)


def attendance_changes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export attendance records changed since the last scheduled export."""
    return exports.attendance_changes(spark, source, output, LAST_EXPORT_CURSOR)


def all_table_changes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export changes to all tables since the last scheduled export."""
    return exports.all_table_changes(spark, source, output, LAST_EXPORT_CURSOR)


def changes_since(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Run the exam office export: incremental for subject results and subjects, full for semester results."""
    cursors = {
        RESULT_SUBJECTS.name: LAST_EXPORT_CURSOR,
        SUBJECTS.name: LAST_EXPORT_CURSOR,
        RESULTS_SEMESTER.name: None,
    }
    return exports.changes_since(spark, source, output, cursors=cursors)


def migrate_legacy_students(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Backfill legacy students using the snapshot timestamp of the stored tables."""
    return legacy.migrate_legacy_students(spark, source, output, SNAPSHOT_AT)


def sync_client_tables(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Sync the client-created tables for library loans, fee receipts and bus passes."""
    return generic.sync_client_tables(spark, source, output, CLIENT_TABLE_KEYS)
