"""Data quality and change history reports for student records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from rollbook.academic_year import SNAPSHOT_AT
from rollbook.functions.dates import timestamp_ntz_literal
from rollbook.functions.sql import named_exprs, struct_of
from rollbook.functions.text import normalize_columns
from rollbook.operators.components import with_component_aggregates
from rollbook.operators.replay import resolve_write_conflicts
from rollbook.operators.similarity import find_similar_pairs, trigrams
from rollbook.plans.generic import build_generic_edits, read_generic_pushes
from rollbook.plans.schemas import WorkingCopy
from rollbook.plans.students import (
    STUDENT_PUSH,
    read_student_requests,
    replay_student_writes,
    resolve_statuses,
)
from rollbook.sources.catalog import (
    ATTENDANCE,
    RESULT_SUBJECTS,
    RESULTS_SEMESTER,
    STUDENTS,
)
from rollbook.sources.database import open_database
from rollbook.sources.scratch import stage

NAME_SIMILARITY = 0.7
# Match keys: two student records are duplicates if they match on every column of any one key.
IDENTIFIERS = (("sync_id",), ("dob", "name"), ("dob", "mobile_no"))


def _build_matching_names_sql(conditions: dict[str, str]) -> str:
    """Build a SQL expression for the sorted array of names whose condition is true."""
    elements_sql = ", ".join(
        f"IF({conditions[name]}, '{name}', NULL)" for name in sorted(conditions)
    )
    return f"array_compact(array({elements_sql}))"


def resolve_status(spark: SparkSession, source: str) -> DataFrame:
    """Return the academic status before and after each generic edit, showing any struck-off overrides."""
    database = open_database(spark, source)
    pushes = stage(
        read_generic_pushes(
            database.requests().filter(f"table_name = '{STUDENTS.name}'")
        )
    )
    edits = build_generic_edits(pushes, STUDENTS).select(
        "request_id", "position", "sets", "sbrn", "academic_status"
    )
    stored_statuses = database.read(STUDENTS.name).select("sbrn", "academic_status")
    write_log, _ = resolve_write_conflicts(
        stored_statuses, STUDENTS.key, STUDENT_PUSH.rule, edits=edits
    )
    resolved = resolve_statuses(write_log).rows.filter("request_id IS NOT NULL")
    history = resolved.withColumnRenamed("academic_status", "new_status")
    return history.select(
        "request_id", "position", "sbrn", "previous_status", "sent_status", "new_status"
    )


def student_snapshot_diff(
    spark: SparkSession, source: str, cursor: str = SNAPSHOT_AT
) -> DataFrame:
    """Diff students before and after replaying the request log, flagging changes visible to a pull from ``cursor``."""
    database = open_database(spark, source)
    students = WorkingCopy.of(database, STUDENTS.name)
    writes, _ = read_student_requests(students, database.requests())
    replayed = replay_student_writes(students.rows, *writes)
    value_columns = [name for name in STUDENTS.columns if name not in STUDENTS.key]
    before = replayed.before.selectExpr("sbrn", f"{struct_of(value_columns)} AS old")
    after = replayed.after.selectExpr("sbrn", f"{struct_of(value_columns)} AS new")
    changed_sql = _build_matching_names_sql(
        {name: f"NOT old.{name} <=> new.{name}" for name in value_columns}
    )
    changes = before.join(after, "sbrn", "full").filter("NOT old <=> new")
    return changes.select(
        "sbrn",
        *named_exprs(
            change_type="CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted' ELSE 'updated' END",
            changed_columns=f"IF(old IS NULL OR new IS NULL, array(), {changed_sql})",
        ),
        (col("new.last_updated") > timestamp_ntz_literal(cursor))
        .eqNullSafe(True)
        .alias("in_feed"),
    )


def student_version_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find concurrent edits: pushes of the same student and version with different values. At most one is retained."""
    records = STUDENT_PUSH.records(
        stage(STUDENT_PUSH.read(open_database(spark, source).requests()))
    )
    version_key = ["sbrn", "version"]
    value_columns = [
        name
        for name in STUDENTS.columns
        if name not in (*version_key, "last_updated", *STUDENT_PUSH.ignores)
    ]
    variants = records.groupBy(*version_key, *value_columns).agg(
        *named_exprs(
            records="count(*)",
            first_request_id="min(request_id)",
            last_request_id="max(request_id)",
        )
    )
    diff_exprs = {
        name: f"min({name}) != max({name}) OR count({name}) NOT IN (0, count(*))"
        for name in value_columns
    }
    agg_exprs = named_exprs(
        variants="count(*)",
        records="sum(records)",
        differing_columns=_build_matching_names_sql(diff_exprs),
        first_request_id="min(first_request_id)",
        last_request_id="max(last_request_id)",
    )
    conflicts = variants.groupBy(*version_key).agg(*agg_exprs).filter("variants > 1")
    client_counts = records.groupBy(*version_key).agg(
        count_distinct("client_id").alias("client_count")
    )
    return conflicts.join(client_counts, version_key).select(
        *version_key,
        "variants",
        "records",
        "client_count",
        "differing_columns",
        "first_request_id",
        "last_request_id",
    )


def orphan_records(spark: SparkSession, source: str) -> DataFrame:
    """Count orphaned attendance and result records per deleted or never-synced student. Deletes do not cascade."""
    database = open_database(spark, source)
    attendance = database.read(ATTENDANCE.name)
    mark_stats = attendance.groupBy("sbrn").agg(
        *named_exprs(marks="count(*)", last_class_date="max(class_date)")
    )
    subject_counts = (
        database.read(RESULT_SUBJECTS.name)
        .groupBy("sbrn")
        .agg(count("*").alias("subject_results"))
    )
    semester_counts = (
        database.read(RESULTS_SEMESTER.name)
        .groupBy("sbrn")
        .agg(count("*").alias("semester_results"))
    )
    students = database.read(STUDENTS.name).selectExpr(
        "sbrn", "IF(is_deleted = 1, 'soft_deleted', 'present') AS state"
    )
    record_counts = (
        mark_stats.join(subject_counts, "sbrn", "full")
        .join(semester_counts, "sbrn", "full")
        .fillna(0)
    )
    orphans = (
        record_counts.join(students, "sbrn", "left")
        .fillna({"state": "missing"})
        .filter("state != 'present'")
    )
    return orphans.select(
        "sbrn",
        "state",
        "marks",
        "subject_results",
        "semester_results",
        "last_class_date",
    )


def duplicate_student_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster duplicate student registrations using connected components over shared identifiers."""
    students = open_database(spark, source).read(STUDENTS.name)
    normalized = students.select(
        "sbrn", *normalize_columns("sync_id", "dob", "name", "mobile_no")
    )

    def build_match_key(columns: tuple[str, ...]) -> str:
        conditions = [
            f"replace({name}, '0') != ''" if name == "mobile_no" else f"{name} != ''"
            for name in columns
        ]
        return f"IF({' AND '.join(conditions)}, to_json({struct_of(columns)}), NULL)"

    edges = normalized.selectExpr(
        "sbrn AS member",
        f"explode(array({', '.join(map(build_match_key, IDENTIFIERS))})) AS link",
    )
    return with_component_aggregates(
        students.select("sbrn"),
        "sbrn",
        edges.dropna(),
        cluster_id="min(sbrn)",
        cluster_size="count(*)",
    )


def similar_students(
    spark: SparkSession, source: str, threshold: float = NAME_SIMILARITY
) -> DataFrame:
    """Find likely duplicate registrations by trigram similarity of the student's name and father's name."""
    students = (
        open_database(spark, source)
        .read(STUDENTS.name)
        .select("sbrn", *normalize_columns("name", "father_name"))
    )
    named_students = students.filter("name != '' AND father_name != ''")
    name_trigrams = named_students.select(
        *named_exprs(id="sbrn", grams=trigrams("name || ' ' || father_name"))
    )
    return find_similar_pairs(name_trigrams, threshold).toDF(
        "sbrn_a", "sbrn_b", "similarity"
    )
