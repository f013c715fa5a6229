"""Point-in-time app lookups, each evaluated against the tables as of its position in the request log.

``questions`` holds the lookup requests, with their log position in ``point``. Every table is given as row versions,
each valid from ``first`` to ``last`` inclusive. A lookup only joins to the versions that are valid at its point.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from rollbook.functions.dates import parse_date, weekday_name
from rollbook.functions.sql import named_exprs, with_exprs
from rollbook.functions.text import normalize_columns, lowercase_columns
from rollbook.operators.intervals import interval_join
from rollbook.operators.merge import split_affected_rows
from rollbook.operators.ordering import with_row_number
from rollbook.plans import lookups
from rollbook.plans.calendar import CalendarHistory
from rollbook.plans.lookups import CLASS_DAY_KEY, LESSON_TEXT_COLUMNS, MONTH_KEY
from rollbook.plans.students import ROSTER_KEY, build_roster_entries, with_roster_key
from rollbook.plans.timetable import CATALOG_ENTRY, CATALOG_KEY
from rollbook.sources.scratch import stage

INTERVAL_COLUMNS = ("first", "last")


def to_validity_intervals(
    history: DataFrame, min_point: int, max_point: int
) -> DataFrame:
    """Convert row history to validity intervals clipped to a range. A write is visible only to later requests."""
    visible = history.filter(f"(request_id >= {max_point}L) IS NOT TRUE")
    intervals = with_exprs(
        visible,
        first=f"greatest(request_id + 1, {min_point}L)",
        last=f"least(valid_to, {max_point}L)",
    )
    return intervals.filter("first <= last").drop("request_id", "valid_to")


def subjects_on(
    questions: DataFrame,
    slots: DataFrame,
    subjects: DataFrame,
    calendar: CalendarHistory,
) -> DataFrame:
    """Return a class's subjects on the requested date, if that date was a working day as of the lookup."""
    dated_lookups = questions.select(
        "point", "department", "semester", parse_date("date").alias("class_date")
    ).dropna()
    working_days = calendar.with_reason(dated_lookups, "point").filter(
        "reason = 'working'"
    )
    lookup_keys = working_days.select(
        "point",
        *normalize_columns("department", "semester"),
        weekday_name("class_date").alias("day"),
    )
    slot_columns = ["subject_id", "type", "section", "period_no"]
    weekly_slots = slots.select(
        *normalize_columns(*CLASS_DAY_KEY),
        *named_exprs(**CATALOG_KEY),
        *slot_columns,
        *INTERVAL_COLUMNS,
    )
    matched_slots = stage(interval_join(lookup_keys, weekly_slots, CLASS_DAY_KEY))

    catalog_entries = subjects.select(*named_exprs(**CATALOG_ENTRY), *INTERVAL_COLUMNS)
    matched_entries = interval_join(
        matched_slots.select("point", *CATALOG_KEY).distinct(),
        catalog_entries,
        list(CATALOG_KEY),
    )
    lessons = lookups.aggregate_lessons(
        matched_slots.join(matched_entries, ["point", *CATALOG_KEY], "left"), "point"
    )
    return lessons.selectExpr("point", *lookups.SUBJECT_COLUMNS)


def rosters(questions: DataFrame, students: DataFrame) -> DataFrame:
    """Return the active, unlocked students in a class or section as of each lookup."""
    entries = build_roster_entries(students).select(
        *ROSTER_KEY, *lookups.ROSTER_COLUMNS, *INTERVAL_COLUMNS
    )
    matched = interval_join(
        with_roster_key(questions).select("point", *ROSTER_KEY), entries, ROSTER_KEY
    )
    return with_row_number(
        stage(matched.select("point", *lookups.ROSTER_COLUMNS)),
        "position",
        ["point"],
        ["sbrn"],
    )


def semesters_of(questions: DataFrame, students: DataFrame) -> DataFrame:
    """Return the distinct semesters of a department's students as of each lookup."""
    department_semesters = students.select(
        *lowercase_columns("department"), "semester", *INTERVAL_COLUMNS
    ).distinct()
    matched = interval_join(
        questions.select("point", *lowercase_columns("department")),
        department_semesters,
        ["department"],
    )
    semesters = stage(matched.select("point", "semester").distinct())
    return with_row_number(
        semesters, "position", ["point"], ["semester IS NULL", "semester"]
    )


def periods_on(questions: DataFrame, slots: DataFrame) -> DataFrame:
    """Return a class's timetable slots for a weekday as of each lookup."""
    weekly_slots = slots.select(
        *lowercase_columns(*CLASS_DAY_KEY), *lookups.PERIOD_COLUMNS, *INTERVAL_COLUMNS
    )
    periods = interval_join(
        questions.select("point", *lowercase_columns(*CLASS_DAY_KEY)),
        weekly_slots,
        CLASS_DAY_KEY,
    )
    return periods.select("point", *lookups.PERIOD_COLUMNS)


def marks_exist(questions: DataFrame, marks: DataFrame) -> DataFrame:
    """Return whether a lesson had attendance marks as of each lookup, or null if the lookup is incomplete."""
    lookup_keys = questions.select(
        "point",
        *lowercase_columns(*LESSON_TEXT_COLUMNS),
        parse_date("date").alias("class_date"),
    )
    join_key = [*LESSON_TEXT_COLUMNS, "class_date"]
    candidate_marks = split_affected_rows(
        marks.select(
            *lowercase_columns(*LESSON_TEXT_COLUMNS), "class_date", *INTERVAL_COLUMNS
        ),
        lookup_keys,
        join_key,
    ).addressed
    matched = interval_join(
        lookup_keys, stage(candidate_marks.distinct()), join_key
    ).select("point", lit(True).alias("found"))
    return lookup_keys.join(matched.distinct(), "point", "left").selectExpr(
        "point", lookups.MARKS_EXIST
    )


def marks_of_month(
    questions: DataFrame, marks: DataFrame, students: DataFrame
) -> DataFrame:
    """Return a subject's monthly attendance marks for the students in a department as of each lookup."""
    lookup_keys = questions.select(
        "point",
        *lowercase_columns("department"),
        *named_exprs(**lookups.COURSE_KEY),
        "year",
        "month",
    )
    monthly_marks = marks.select(
        *lookups.MARK_COLUMNS, *named_exprs(**MONTH_KEY), *INTERVAL_COLUMNS
    )
    candidate_marks = stage(
        split_affected_rows(monthly_marks, lookup_keys, list(MONTH_KEY)).addressed
    )
    # The validity intervals of all stored marks start at the earliest lookup.
    min_point = candidate_marks.selectExpr("coalesce(min(first), 0)").first()[0]
    department_students = interval_join(
        lookup_keys,
        students.select("sbrn", *lowercase_columns("department"), *INTERVAL_COLUMNS),
        ["department"],
    ).drop(*INTERVAL_COLUMNS)
    matched = interval_join(
        department_students.filter(col("point") >= min_point),
        candidate_marks,
        ["sbrn", *MONTH_KEY],
        min_point,
    )
    return matched.select("point", *lookups.MARK_COLUMNS)
