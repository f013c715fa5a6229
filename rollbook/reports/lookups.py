"""Lookup reports. Each runs for all matching logged requests, or for a single lookup if parameters are passed."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.ordering import with_row_number
from rollbook.plans import lookups
from rollbook.plans.calendar import Calendar
from rollbook.sources.catalog import ATTENDANCE, STUDENTS, SUBJECTS, TIMETABLE
from rollbook.sources.database import Database, open_database


def _get_lookup_requests(
    database: Database, route: str, **params: str | int | None
) -> DataFrame:
    if all(value is None for value in params.values()):
        return database.requests(route).select("request_id", "params.*")
    return lookups.create_direct_lookup(database.spark, route, params)


def subjects_by_date(
    spark: SparkSession,
    source: str,
    department: str | None = None,
    semester: str | None = None,
    date: str | None = None,
) -> DataFrame:
    """Return the subjects and sections taught for each requested class and date, excluding non-working days."""
    database = open_database(spark, source)
    requests = _get_lookup_requests(
        database,
        "subjects_by_date",
        department=department,
        semester=semester,
        date=date,
    )
    slots = database.read(TIMETABLE.name)
    subjects = database.read(SUBJECTS.name)
    return lookups.get_subjects_by_date(
        requests, slots, subjects, Calendar.of(database)
    )


def class_roster(
    spark: SparkSession,
    source: str,
    department: str | None = None,
    semester: str | None = None,
    section: str | None = None,
) -> DataFrame:
    """Return the active, unlocked students of each requested class or section, ordered by student number."""
    database = open_database(spark, source)
    requests = _get_lookup_requests(
        database,
        "class_roster",
        department=department,
        semester=semester,
        section=section,
    )
    return lookups.get_rosters(requests, database.read(STUDENTS.name))


def day_timetable(
    spark: SparkSession,
    source: str,
    department: str | None = None,
    semester: str | None = None,
    day: str | None = None,
) -> DataFrame:
    """Return the timetable slots for each requested class and weekday, in period order."""
    database = open_database(spark, source)
    requests = _get_lookup_requests(
        database, "day_timetable", department=department, semester=semester, day=day
    )
    return lookups.get_periods_by_day(requests, database.read(TIMETABLE.name))


def attendance_exists(
    spark: SparkSession,
    source: str,
    semester: str | None = None,
    section: str | None = None,
    subject: str | None = None,
    date: str | None = None,
) -> DataFrame:
    """Check whether attendance has already been recorded for each requested lesson."""
    database = open_database(spark, source)
    params = {
        "semester": semester,
        "section": section,
        "subject": subject,
        "date": date,
    }
    return lookups.marks_exist(
        _get_lookup_requests(database, "attendance_exists", **params),
        database.read(ATTENDANCE.name),
    )


def monthly_attendance(
    spark: SparkSession,
    source: str,
    department: str | None = None,
    semester: str | None = None,
    subject: str | None = None,
    month: int | None = None,
    year: int | None = None,
) -> DataFrame:
    """Return students' attendance marks for each requested department, subject and month."""
    database = open_database(spark, source)
    params = {
        "department": department,
        "semester": semester,
        "subject": subject,
        "month": month,
        "year": year,
    }
    attendance = database.read(ATTENDANCE.name)
    students = database.read(STUDENTS.name)
    return lookups.get_monthly_marks(
        _get_lookup_requests(database, "monthly_attendance", **params),
        attendance,
        students,
    )


def list_semesters(
    spark: SparkSession, source: str, department: str | None = None
) -> DataFrame:
    """Return the sorted semesters that have students in each requested department."""
    database = open_database(spark, source)
    requests = _get_lookup_requests(database, "list_semesters", department=department)
    return lookups.get_department_semesters(requests, database.read(STUDENTS.name))


def list_departments(spark: SparkSession, source: str) -> DataFrame:
    """Return the distinct student departments, without normalization, numbered in lexicographic order."""
    departments = (
        open_database(spark, source)
        .read(STUDENTS.name)
        .select("department")
        .dropna()
        .distinct()
    )
    return with_row_number(departments, "position", [], ["department"])
