"""Mobile app lookups, batched so that one query plan serves many requests.

``lookups`` has a ``request_id`` and the parameters documented by each function. Work shared by identical lookups runs
once, and only the final result is joined back to each request.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rollbook.functions.dates import parse_date, weekday_name
from rollbook.functions.sql import named_exprs
from rollbook.functions.text import normalize_columns, lowercase_columns
from rollbook.operators.date_ranges import within_requested_dates
from rollbook.operators.ordering import with_row_number
from rollbook.plans.calendar import Calendar
from rollbook.plans.students import ROSTER_KEY, build_roster_entries, with_roster_key
from rollbook.plans.timetable import with_catalog_entries

CLASS_DAY_KEY = ["department", "semester", "day"]
LESSON_TEXT_COLUMNS = ["semester", "section", "subject"]
COURSE_KEY = {"_semester": "lower(semester)", "_subject": "lower(subject)"}
MONTH_KEY = {**COURSE_KEY, "year": "year(class_date)", "month": "month(class_date)"}

# Required parameters for each route. Month and year are integers, and the rest are strings.
PARAMETERS = {
    "subjects_by_date": ("department", "semester", "date"),
    "class_roster": ("department", "semester", "section"),
    "day_timetable": ("department", "semester", "day"),
    "attendance_exists": ("semester", "section", "subject", "date"),
    "monthly_attendance": ("department", "semester", "subject", "month", "year"),
    "list_semesters": ("department",),
}
DIRECT_LOOKUP_ID = 0

# Output columns of the lookup results.
SUBJECT_COLUMNS = [
    "subject_id",
    "coalesce(catalog_name, subject_id) AS subject_name",
    "coalesce(catalog_type, type) AS type",
    "sections",
    "first_period",
]
ROSTER_COLUMNS = ["sbrn", "name", "department", "semester", "section"]
PERIOD_COLUMNS = ["section", "period_no", "subject_id", "faculty_id", "room"]
MARK_COLUMNS = ["sbrn", "subject", "semester", "section", "class_date", "attended"]
IS_COMPLETE = " AND ".join(
    f"{name} IS NOT NULL" for name in [*LESSON_TEXT_COLUMNS, "class_date"]
)
MARKS_EXIST = f"IF({IS_COMPLETE}, found IS TRUE, NULL) AS marks_exist"


def create_direct_lookup(
    spark: SparkSession, route: str, params: Mapping[str, str | int | None]
) -> DataFrame:
    """Create a single lookup that is not in the request log. Parameters unused by its route default to null."""
    if route not in PARAMETERS:
        raise ValueError(
            f"expected one of the routes {', '.join(PARAMETERS)}, but got {route!r}"
        )
    missing = [name for name in PARAMETERS[route] if params.get(name) is None]
    if missing:
        raise ValueError(f"a direct question also needs {', '.join(missing)}")
    param_names = sorted(set().union(*PARAMETERS.values()))
    param_columns = {
        name: lit(params.get(name)).cast(
            "int" if name in ("month", "year") else "string"
        )
        for name in param_names
    }
    return spark.sql(
        f"VALUES ({DIRECT_LOOKUP_ID}L) AS question (request_id)"
    ).withColumns(param_columns)


def aggregate_lessons(slots: DataFrame, *group_columns: str | Column) -> DataFrame:
    """Aggregate catalog-enriched slots into one row per group and subject, with its sections and first period."""
    grouped = slots.groupBy(
        *group_columns, "subject_id", "catalog_name", "catalog_type", "type"
    )
    return grouped.agg(
        *named_exprs(
            sections="sort_array(collect_set(section))", first_period="min(period_no)"
        )
    )


def build_month_filter(lookups: DataFrame) -> Column:
    """Build a predicate of literal ``class_date`` ranges covering every valid requested ``month`` and ``year``."""
    # A year outside the valid date range falls into the same open-ended range as the year it is clamped to.
    clamped_year = "CASE WHEN year < 1 THEN 1 WHEN year > 9999 THEN 9999 ELSE year END"
    first_day = f"make_date({clamped_year}, IF(month BETWEEN 1 AND 12, month, NULL), 1)"
    return within_requested_dates(
        "class_date", lookups, first_day, f"last_day({first_day})"
    )


def get_subjects_by_date(
    lookups: DataFrame, slots: DataFrame, subjects: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return the subjects taught to a ``department`` and ``semester`` on a ``date``, if it is a working day."""
    dated_lookups = lookups.select(
        "request_id", "department", "semester", parse_date("date").alias("class_date")
    ).dropna()
    lookup_keys = calendar.working(dated_lookups).select(
        "request_id",
        *normalize_columns("department", "semester"),
        weekday_name("class_date").alias("day"),
    )
    lessons = aggregate_lessons(
        with_catalog_entries(slots, subjects), *normalize_columns(*CLASS_DAY_KEY)
    )
    return lookup_keys.join(lessons, CLASS_DAY_KEY).selectExpr(
        "request_id", *SUBJECT_COLUMNS
    )


def get_rosters(lookups: DataFrame, students: DataFrame) -> DataFrame:
    """Return the active, unlocked students in a ``department``, ``semester`` and ``section`` (which may be ``all``)."""
    lookup_keys = with_roster_key(lookups).select("request_id", *ROSTER_KEY)
    entries = build_roster_entries(students).select(*ROSTER_KEY, *ROSTER_COLUMNS)
    matched = entries.join(
        lookup_keys.select(*ROSTER_KEY).distinct(), ROSTER_KEY, "left_semi"
    )
    numbered = with_row_number(matched, "position", ROSTER_KEY, ["sbrn"])
    return numbered.join(lookup_keys, ROSTER_KEY).select(
        "request_id", col("position").cast("int"), *ROSTER_COLUMNS
    )


def get_periods_by_day(lookups: DataFrame, slots: DataFrame) -> DataFrame:
    """Return the slots for a ``department``, ``semester`` and ``day`` of the week, sorted by request and period."""
    lookup_keys = lookups.select("request_id", *lowercase_columns(*CLASS_DAY_KEY))
    periods = lookup_keys.join(
        slots.select(*lowercase_columns(*CLASS_DAY_KEY), *PERIOD_COLUMNS), CLASS_DAY_KEY
    )
    return periods.select("request_id", *PERIOD_COLUMNS).orderBy(
        "request_id", "period_no", "section"
    )


def marks_exist(lookups: DataFrame, attendance: DataFrame) -> DataFrame:
    """Check for marks by ``semester``, ``section``, ``subject`` and ``date``. Incomplete lookups yield null."""
    join_key = [*LESSON_TEXT_COLUMNS, "class_date"]
    lookup_keys = lookups.select(
        "request_id",
        *lowercase_columns(*LESSON_TEXT_COLUMNS),
        parse_date("date").alias("class_date"),
    )
    marks_in_range = attendance.filter(
        within_requested_dates("class_date", lookup_keys, "class_date", "class_date")
    )
    matched = marks_in_range.select(
        *lowercase_columns(*LESSON_TEXT_COLUMNS), "class_date"
    ).join(lookup_keys, join_key, "left_semi")
    results = lookup_keys.join(
        matched.distinct().withColumn("found", lit(True)), join_key, "left"
    )
    return results.selectExpr("request_id", MARKS_EXIST)


def get_monthly_marks(
    lookups: DataFrame, attendance: DataFrame, students: DataFrame
) -> DataFrame:
    """Return the marks of a ``department``'s students for a ``semester``, ``subject``, ``month`` and ``year``.

    The department is added to marks before the final join with the lookups to avoid fan-out. Otherwise each mark in a
    subject shared by all departments would match every department's lookups.
    """
    lookup_keys = lookups.select(
        "request_id",
        *lowercase_columns("department"),
        *named_exprs(**COURSE_KEY),
        "year",
        "month",
    )
    marks = attendance.filter(build_month_filter(lookup_keys)).select(
        *MARK_COLUMNS, *named_exprs(**MONTH_KEY)
    )
    matched = marks.join(
        lookup_keys.select(*MONTH_KEY).distinct(), list(MONTH_KEY), "left_semi"
    )
    with_department = matched.join(
        students.select("sbrn", *lowercase_columns("department")), "sbrn"
    )
    return with_department.join(lookup_keys, ["department", *MONTH_KEY]).select(
        "request_id", *MARK_COLUMNS
    )


def get_department_semesters(lookups: DataFrame, students: DataFrame) -> DataFrame:
    """Return the distinct semesters of a ``department``'s students, numbered lexicographically with nulls last."""
    semesters = (
        students.filter("department IS NOT NULL")
        .select(*lowercase_columns("department"), "semester")
        .distinct()
    )
    numbered = with_row_number(
        semesters, "position", ["department"], ["semester IS NULL", "semester"]
    )
    lookup_keys = lookups.select("request_id", *lowercase_columns("department"))
    return lookup_keys.join(numbered, "department").select(
        "request_id", col("position").cast("int"), "semester"
    )
