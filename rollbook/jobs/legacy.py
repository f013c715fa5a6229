"""Backfill jobs for the legacy desktop database export. Existing rows are never updated, so reruns are idempotent."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.dates import utc_now
from rollbook.functions.sql import literal, with_exprs
from rollbook.operators.merge import first_per_key, insert_missing
from rollbook.plans.schemas import WorkingCopy
from rollbook.sources.catalog import LEGACY_ROWS, STUDENTS, SUBJECTS
from rollbook.sources.database import open_database
from rollbook.sources.releases import publish

QUARANTINED_LEGACY_ROWS = "quarantined_legacy_rows"
MIGRATION_SUMMARY = "migration_summary"

LEGACY_STUDENT_COLUMNS = ("sbrn", "name", "department", "semester", "section")
# Columns that must be non-null in each legacy table.
REQUIRED_COLUMNS = {
    "students": ("sbrn",),
    "subjects": ("subject_id", "subject_name", "department"),
    "subject_semester_map": ("subject_id", "semester"),
}


def _split_valid_invalid(
    legacy_df: DataFrame, source_table: str
) -> tuple[DataFrame, DataFrame]:
    df = legacy_df.filter(f"source_table = '{source_table}'")
    required_columns = REQUIRED_COLUMNS[source_table]
    when_clauses = " ".join(
        f"WHEN {name} IS NULL THEN '{name} is required'" for name in required_columns
    )
    return df.dropna(subset=required_columns), with_exprs(
        df, reason=f"CASE {when_clauses} END"
    ).filter("reason IS NOT NULL")


def migrate_legacy_students(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    migrated_at: str | None = None,
) -> DataFrame:
    """Insert missing legacy students, keeping the first row per student and filling other columns with defaults.

    New rows are timestamped with ``migrated_at`` (default: now) so that the next export includes them.
    """
    database = open_database(spark, source)
    students = WorkingCopy.of(database, STUDENTS.name)
    legacy_df = database.read(LEGACY_ROWS.name)
    valid_df, invalid_df = _split_valid_invalid(legacy_df, "students")
    deduplicated_df = first_per_key(
        valid_df.select("row_id", *LEGACY_STUDENT_COLUMNS), STUDENTS.key, ["row_id"]
    )
    timestamp_sql = f"TIMESTAMP_NTZ {literal(migrated_at or utc_now())}"
    defaults = {
        name: STUDENTS.default(name, timestamp_sql)
        for name in STUDENTS.columns
        if name not in LEGACY_STUDENT_COLUMNS
    }
    summary = legacy_df.filter("source_table = 'students'").selectExpr(
        "count(*) AS students_read", "count_if(sbrn IS NULL) AS students_quarantined"
    )
    writes = {
        STUDENTS.name: students.restore(
            insert_missing(
                students.rows, with_exprs(deduplicated_df, **defaults), STUDENTS.key
            )
        ),
        QUARANTINED_LEGACY_ROWS: invalid_df,
        MIGRATION_SUMMARY: summary,
    }
    return publish(database, output, writes).read(STUDENTS.name)


def migrate_legacy_subjects(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Insert one row per legacy subject and mapped semester; ``added`` flags the new rows.

    Both sides are deduplicated before the join, so a subject listed by every department fans out only to the rows
    the catalog needs.
    """
    database = open_database(spark, source)
    subjects = WorkingCopy.of(database, SUBJECTS.name)
    legacy_df = database.read(LEGACY_ROWS.name)
    valid_subjects, invalid_subjects = _split_valid_invalid(legacy_df, "subjects")
    valid_mappings, invalid_mappings = _split_valid_invalid(
        legacy_df, "subject_semester_map"
    )
    valid_subjects = valid_subjects.select(
        "row_id", "subject_id", "department", "subject_name", "type"
    )
    deduplicated_df = first_per_key(
        valid_subjects, ["subject_id", "department"], ["row_id"]
    )
    candidates = deduplicated_df.join(
        valid_mappings.select("subject_id", "semester").distinct(), "subject_id"
    )
    catalog = insert_missing(subjects.rows, candidates, SUBJECTS.key)
    invalid_df = invalid_subjects.union(invalid_mappings)
    publish(
        database,
        output,
        {SUBJECTS.name: subjects.restore(catalog), QUARANTINED_LEGACY_ROWS: invalid_df},
    )
    return catalog.select(*SUBJECTS.columns, "added")
