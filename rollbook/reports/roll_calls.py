"""Validation reports for attendance submitted as sheets or as pushed marks."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.sql import named_exprs, with_exprs
from rollbook.plans.calendar import Calendar
from rollbook.plans.sheets import (
    with_sheet_status,
    deduplicate_sheets,
    with_lesson_checks,
)
from rollbook.plans.students import ROSTER_KEY, build_roster_entries, with_roster_key
from rollbook.sources.catalog import ATTENDANCE, SHEETS, STUDENTS, TIMETABLE
from rollbook.sources.database import open_database


def validate_sheets(spark: SparkSession, source: str) -> DataFrame:
    """Label each sheet as saved, or as rejected for an invalid date, a non-working day or a missing period."""
    database = open_database(spark, source)
    headers = deduplicate_sheets(
        database.read(SHEETS.name).drop("attendance", "submitted_at")
    )
    return with_sheet_status(headers, database).select(
        "sheet_id", "class_date", "status"
    )


def off_schedule_marks(spark: SparkSession, source: str) -> DataFrame:
    """Find stored marks that would fail sheet validation. Desktop pushes bypass the calendar and timetable checks."""
    database = open_database(spark, source).sized_for(ATTENDANCE.name)
    marks = database.read(ATTENDANCE.name).selectExpr(
        *ATTENDANCE.key, "subject_id AS subject"
    )
    with_department = marks.join(
        database.read(STUDENTS.name).select("sbrn", "department").dropna(), "sbrn"
    )
    checked_marks = with_lesson_checks(
        with_department, database.read(TIMETABLE.name), Calendar.of(database)
    )
    invalid_marks = checked_marks.filter("reason != 'working' OR NOT is_scheduled")
    return invalid_marks.selectExpr(
        *ATTENDANCE.key,
        "department",
        "IF(reason = 'working', 'no_period', reason) AS reason"
    )


def sheet_roster_check(spark: SparkSession, source: str) -> DataFrame:
    """Compare each sheet with its class roster to find missing, unexpected and duplicate students.

    Only rosters referenced by a sheet are collected into arrays. Every student on such a roster appears in the
    sheet's entries or in ``left_out``, so the array is no larger than the row being built.
    """
    database = open_database(spark, source)
    keyed_sheets = with_roster_key(database.read(SHEETS.name))
    entries_sql = "sort_array(array_compact(attendance.sbrn)) AS entries"
    sheets = deduplicate_sheets(
        keyed_sheets.selectExpr("sheet_id", *ROSTER_KEY, entries_sql)
    )
    roster_keys = keyed_sheets.select(*ROSTER_KEY).distinct()
    enrolled = build_roster_entries(database.read(STUDENTS.name)).join(
        roster_keys, ROSTER_KEY, "left_semi"
    )
    rosters = enrolled.groupBy(*ROSTER_KEY).agg(
        *named_exprs(roster="sort_array(collect_list(sbrn))")
    )
    return with_exprs(
        sheets.join(rosters, ROSTER_KEY, "left"), roster="coalesce(roster, array())"
    ).selectExpr(
        "sheet_id",
        "bigint(size(roster)) AS roster_size",
        "bigint(size(array_distinct(entries))) AS listed",
        "array_except(roster, entries) AS left_out",
        "array_except(entries, roster) AS strangers",
        "array_distinct(filter(entries, (sbrn, i) -> sbrn = get(entries, i + 1))) AS repeated",
    )
