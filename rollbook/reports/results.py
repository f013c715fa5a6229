"""Reports on exam results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, count, sort_array, struct

from rollbook.functions.sql import named_exprs
from rollbook.functions.text import normalize_columns
from rollbook.operators.colouring import assign_greedy_colours, build_adjacency_masks
from rollbook.operators.merge import first_per_key
from rollbook.operators.ordering import with_row_number, with_rank
from rollbook.plans.attendance import with_semester_attendance
from rollbook.plans.results import get_uncleared_papers
from rollbook.sources.catalog import (
    ATTENDANCE,
    RESULT_SUBJECTS,
    RESULTS_SEMESTER,
    STUDENTS,
)
from rollbook.sources.database import open_database
from rollbook.sources.scratch import stage

# Desktop clients round totals to two decimal places.
TOTAL_TOLERANCE = 0.005
IS_ENROLLED = "NOT is_deleted <=> 1"
LATEST_ATTEMPT_FIRST = ["~attempt"]


def _null_if_not_finite(column: str) -> str:
    return f"IF(abs({column}) < double('inf'), {column}, NULL)"


def result_backlogs(spark: SparkSession, source: str) -> DataFrame:
    """Return the papers that each student has yet to clear, based on the latest attempt."""
    database = open_database(spark, source)
    departments = database.read(STUDENTS.name).select("sbrn", "department")
    backlogs = get_uncleared_papers(database.read(RESULT_SUBJECTS.name)).join(
        departments, "sbrn", "left"
    )
    return backlogs.select(
        "sbrn",
        "semester",
        "subject_id",
        "department",
        "status",
        "last_attempt",
        "attempts",
        "best_marks",
    )


def result_totals_check(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile client-computed semester totals with the subject marks, which are synced separately."""
    database = open_database(spark, source)
    key = list(RESULTS_SEMESTER.key)
    grouped_papers = database.read(RESULT_SUBJECTS.name).groupBy(*key)
    computed_totals = grouped_papers.agg(
        *named_exprs(
            papers="count(*)",
            summed_marks=f"sum({_null_if_not_finite('marks_obtained')})",
        )
    )
    reported_exprs = named_exprs(
        total_marks=_null_if_not_finite("total_marks"), has_total="true"
    )
    reported_totals = database.read(RESULTS_SEMESTER.name).select(*key, *reported_exprs)
    verdict_sql = f"""CASE WHEN has_total IS NULL THEN 'no_total_row' WHEN papers IS NULL THEN 'no_subject_rows'
                       WHEN summed_marks IS NULL OR total_marks IS NULL THEN 'unknown'
                       WHEN abs(summed_marks - total_marks) < {TOTAL_TOLERANCE}D THEN 'match' ELSE 'mismatch' END"""
    return computed_totals.join(reported_totals, key, "full").selectExpr(
        *key,
        "coalesce(papers, 0) AS subject_rows",
        "summed_marks",
        "total_marks",
        f"{verdict_sql} AS verdict",
    )


def student_transcripts(spark: SparkSession, source: str) -> DataFrame:
    """Build a nested transcript per student and semester: each paper's latest attempt, the result and attendance."""
    database = open_database(spark, source)
    key = ["sbrn", "semester"]
    paper_cols = ["subject_id", "attempt", "marks_obtained", "max_marks", "grade"]
    attempts = database.read(RESULT_SUBJECTS.name).select(*key, *paper_cols)
    latest_attempts = first_per_key(
        attempts, [*key, "subject_id"], LATEST_ATTEMPT_FIRST
    )
    papers = latest_attempts.groupBy(*key).agg(
        sort_array(collect_list(struct(*paper_cols))).alias("papers")
    )
    totals = database.read(RESULTS_SEMESTER.name).select(
        *key, "attempt", "result_status", "sgpa"
    )
    students = (
        database.read(STUDENTS.name)
        .filter(IS_ENROLLED)
        .select("sbrn", "name", "department")
    )
    joined = papers.join(
        first_per_key(totals, key, LATEST_ATTEMPT_FIRST), key, "left"
    ).join(students, "sbrn")
    transcripts = joined.select(
        *key, "name", "department", "papers", "result_status", "sgpa"
    )
    return with_semester_attendance(transcripts, database.read(ATTENDANCE.name))


def semester_merit_ranks(spark: SparkSession, source: str) -> DataFrame:
    """Rank first-attempt semester results across all colleges and within each department. Ties share a rank."""
    database = open_database(spark, source)
    students = (
        database.read(STUDENTS.name)
        .filter(IS_ENROLLED)
        .select("sbrn", *normalize_columns("department"))
        .dropna()
    )
    results = database.read(RESULTS_SEMESTER.name).filter(
        "attempt = 1 AND percentage BETWEEN 0 AND 100"
    )
    eligible_results = stage(
        results.select("sbrn", "semester", "percentage").join(students, "sbrn")
    )
    ranked = with_rank(
        eligible_results, "overall_rank", ["semester"], "percentage", highest_first=True
    )
    ranked = with_rank(
        ranked,
        "department_rank",
        ["semester", "department"],
        "percentage",
        highest_first=True,
    )
    with_counts = ranked.join(
        eligible_results.groupBy("semester").agg(count("*").alias("candidates")),
        "semester",
    )
    return with_counts.select(
        "sbrn",
        "semester",
        "department",
        "percentage",
        "overall_rank",
        "department_rank",
        "candidates",
    )


def resit_exam_sittings(spark: SparkSession, source: str) -> DataFrame:
    """Assign each resit paper to the earliest sitting with no candidate conflicts, using greedy graph colouring.

    Papers with more candidates are assigned first. Those with similar counts are ordered by subject code, which
    keeps each department's papers together.
    """
    paper_key = ["semester", "subject_id"]
    resits = stage(
        get_uncleared_papers(
            open_database(spark, source).read(RESULT_SUBJECTS.name)
        ).select("sbrn", *paper_key)
    )
    candidate_counts = resits.groupBy(*paper_key).agg(count("*").alias("candidates"))
    papers = stage(
        with_row_number(
            candidate_counts,
            "item",
            [],
            ["-length(hex(candidates))", "subject_id", "semester"],
        )
    )
    adjacency_masks = stage(
        build_adjacency_masks(
            resits.join(papers, paper_key).selectExpr("sbrn AS holder", "item")
        )
    )
    conflicts = adjacency_masks.groupBy("item").agg(
        *named_exprs(conflicts="sum(bit_count(mask)) - 1")
    )
    schedule = papers.join(conflicts, "item").join(
        assign_greedy_colours(adjacency_masks), "item"
    )
    return schedule.selectExpr(
        *paper_key, "candidates", "conflicts", "colour AS sitting"
    )
