"""Reports on stored attendance. Each report aggregates the marks before any join or sort."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, desc, trunc

from rollbook.functions.sql import named_exprs, with_exprs
from rollbook.functions.text import normalize_columns
from rollbook.operators.ordering import with_rank
from rollbook.operators.replay import apply_edits
from rollbook.plans.attendance import (
    build_attendance_aggregates,
    with_semester_attendance,
)
from rollbook.plans.generic import build_generic_edits, read_generic_pushes
from rollbook.sources.catalog import ACTIVITY_ATTENDANCE, ATTENDANCE, STUDENTS
from rollbook.sources.database import open_database
from rollbook.sources.scratch import stage

REQUIRED_PERCENTAGE = 75.0
ABSENCE_STREAK_ALERT_DAYS = 3
TRAILING_DAYS = (1, 7, 28)
# HyperLogLog sketches with 2^14 buckets have a standard error of 0.8%.
SKETCH_PRECISION = 14


def _group_by_student_subject_month(attendance: DataFrame):
    month = trunc("class_date", "month").alias("month_start")
    return attendance.groupBy(
        "sbrn", *normalize_columns("semester", "subject_id"), month
    )


def monthly_register(spark: SparkSession, source: str) -> DataFrame:
    """Build a register per student, subject and month. Each day is ``P`` (present), ``A`` (absent) or ``.`` (unmarked).

    Each month is encoded as a bitmask with two bits per day (0 unmarked, 1 absent, 3 present), so marks can be
    aggregated with bitwise OR.
    """
    database = open_database(spark, source).sized_for(ATTENDANCE.name)
    monthly_masks = _group_by_student_subject_month(database.read(ATTENDANCE.name)).agg(
        *named_exprs(
            days="bit_or(shiftleft(IF(attended = 1, 3L, 1L), 2 * (day(class_date) - 1)))"
        )
    )
    marked_days_sql = f"bit_count(days & {int('01' * 31, 2)}L)"
    return monthly_masks.join(
        database.read(STUDENTS.name).select("sbrn", "department"), "sbrn"
    ).selectExpr(
        "sbrn",
        "semester",
        "subject_id",
        "month_start",
        "department",
        "translate(rpad(reverse(conv(days, 10, 4)), day(last_day(month_start)), '0'), '013', '.AP') AS register",
        f"bit_count(days) - {marked_days_sql} AS present_days",
        f"{marked_days_sql} AS marked_days",
    )


def attendance_percentages(
    spark: SparkSession, source: str, required: float = REQUIRED_PERCENTAGE
) -> DataFrame:
    """Compute each student's attendance percentage per subject, with a shortage flag and rank within the subject."""
    attendance = open_database(spark, source).read(ATTENDANCE.name)
    counts = stage(
        attendance.groupBy("sbrn", *normalize_columns("semester", "subject_id")).agg(
            *build_attendance_aggregates()
        )
    )
    percentages = with_exprs(counts, percentage="100D * present / marks")
    flagged = percentages.withColumn("is_short", col("percentage") < required)
    return with_rank(
        flagged,
        "standing",
        ["semester", "subject_id"],
        "percentage",
        highest_first=True,
    )


def turnout_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up monthly attendance by subject, with semester, department and month subtotals and exact student counts."""
    database = open_database(spark, source)
    counts = _group_by_student_subject_month(database.read(ATTENDANCE.name)).agg(
        *build_attendance_aggregates()
    )
    with_department = counts.join(
        database.read(STUDENTS.name)
        .select("sbrn", *normalize_columns("department"))
        .dropna(),
        "sbrn",
    )
    rollup_cols = ["month_start", "department", "semester", "subject_id"]
    totals = with_department.groupingSets(
        [rollup_cols[:depth] for depth in (4, 3, 2, 1)], *rollup_cols
    ).agg(
        *named_exprs(
            marks="sum(marks)",
            present="sum(present)",
            student_count="count(DISTINCT sbrn)",
        )
    )
    level_sql = """CASE WHEN department IS NULL THEN 'total' WHEN semester IS NULL THEN 'department'
                    WHEN subject_id IS NULL THEN 'semester' ELSE 'subject' END"""
    return totals.selectExpr(
        "month_start",
        f"{level_sql} AS level",
        *rollup_cols[1:],
        "marks",
        "present",
        "student_count",
    )


def absence_streaks(
    spark: SparkSession, source: str, min_days: int = ABSENCE_STREAK_ALERT_DAYS
) -> DataFrame:
    """Find streaks of at least ``min_days`` consecutive class days on which a student missed every lesson.

    Days without marks neither break nor extend a streak.
    """
    attendance = open_database(spark, source).read(ATTENDANCE.name)
    daily_counts = attendance.groupBy("sbrn", "class_date").agg(
        *build_attendance_aggregates()
    )
    # Marks are pre-aggregated to one row per student and day, so window partitions stay small.
    latest_first_window = (
        Window.partitionBy("sbrn")
        .orderBy(desc("class_date"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    absent_days = daily_counts.withColumn(
        "later_presences", F.sum("present").over(latest_first_window)
    ).filter("present = 0")
    streaks = absent_days.groupBy("sbrn", "later_presences").agg(
        F.min("class_date").alias("first_date"),
        F.max("class_date").alias("last_date"),
        count("*").alias("missed_days"),
        F.sum("marks").alias("missed_marks"),
    )
    long_streaks = streaks.filter(col("missed_days") >= min_days)
    return with_exprs(long_streaks, ongoing="later_presences = 0").drop(
        "later_presences"
    )


def approx_active_students(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the number of distinct students present each day and over the trailing 7 and 28 days.

    Marks are scanned once to build a HyperLogLog sketch per day. The trailing windows are unions of those sketches.
    """
    attendance = open_database(spark, source).read(ATTENDANCE.name)
    sketch_sql = (
        f"hll_sketch_agg(IF(attended = 1, xxhash64(sbrn), NULL), {SKETCH_PRECISION})"
    )
    daily_sketches = attendance.groupBy("class_date").agg(
        *named_exprs(marks="count(*)", students=sketch_sql)
    )
    trailing_sketches = with_exprs(
        daily_sketches, age=f"explode(sequence(0, {max(TRAILING_DAYS) - 1}))"
    )
    estimates = {
        f"active_{window_days}d": f"hll_sketch_estimate(hll_union_agg(IF(age < {window_days}, students, NULL)))"
        for window_days in TRAILING_DAYS
    }
    by_window_end = trailing_sketches.groupBy(
        date_add("class_date", "age").alias("class_date")
    )
    return by_window_end.agg(
        *named_exprs(marks="max(IF(age = 0, marks, NULL))", **estimates)
    ).filter("marks IS NOT NULL")


def activity_credits(spark: SparkSession, source: str) -> DataFrame:
    """Report weighted activity attendance and class attendance per student and semester.

    All generic pushes are applied to the activity table before it is aggregated.
    """
    database = open_database(spark, source)
    table = ACTIVITY_ATTENDANCE
    pushes = stage(
        read_generic_pushes(database.requests().filter(f"table_name = '{table.name}'"))
    )
    activities = apply_edits(
        database.read(table.name).select(*table.columns),
        build_generic_edits(pushes, table),
        table.key,
    )
    per_semester = activities.filter("semester IS NOT NULL").groupBy(
        "sbrn", *normalize_columns("semester")
    )
    credits = per_semester.agg(
        *named_exprs(activities="count(*)", credits="coalesce(sum(weightage), 0)")
    )
    return with_semester_attendance(credits, database.read(ATTENDANCE.name))
