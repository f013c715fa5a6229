"""Reports on the calendar and the timetable."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    sequence,
    struct,
    trunc,
)

from rollbook import academic_year
from rollbook.functions.dates import dates_on_weekday, day
from rollbook.functions.sql import named_exprs
from rollbook.functions.text import normalize_columns
from rollbook.operators.components import with_component_aggregates
from rollbook.operators.intervals import interval_join
from rollbook.plans.calendar import Calendar, with_semester_bounds
from rollbook.plans.timetable import with_catalog_entries
from rollbook.sources.catalog import (
    ATTENDANCE,
    FACULTY,
    SEMESTER_DATES,
    STUDENTS,
    SUBJECTS,
    TIMETABLE,
)
from rollbook.sources.database import open_database

PERIODS = "greatest(period_len, 1)"
# Unpivot each slot into one row for its teacher and one for its room.
BOOKINGS = "stack(2, 'faculty', lower(trim(faculty_id)), 'room', lower(trim(room))) AS (kind, resource)"


def working_days(
    spark: SparkSession,
    source: str,
    first_day: str = academic_year.ACADEMIC_YEAR_START,
    last_day: str = academic_year.ACADEMIC_YEAR_END,
) -> DataFrame:
    """Build each class's teaching calendar, with a working-day flag and the reason for each non-working day."""
    database = open_database(spark, source)
    classes = database.read(TIMETABLE.name).select("department", "semester").distinct()
    class_dates = classes.withColumn(
        "class_date", explode(sequence(day(first_day), day(last_day)))
    )
    classified_dates = Calendar.of(database).with_reason(class_dates)
    return classified_dates.selectExpr(
        "department",
        "semester",
        "class_date",
        "reason = 'working' AS is_working",
        "reason",
    )


def timetable_subjects(spark: SparkSession, source: str) -> DataFrame:
    """Enrich all timetable slots with catalog names and types, falling back to the slot's subject ID and type."""
    database = open_database(spark, source)
    return with_catalog_entries(
        database.read(TIMETABLE.name), database.read(SUBJECTS.name)
    ).selectExpr(
        "id AS slot_id",
        *TIMETABLE.key,
        "subject_id",
        "coalesce(catalog_name, subject_id) AS subject_name",
        "coalesce(catalog_type, type) AS type",
        "catalog_name IS NOT NULL AS in_catalog",
    )


def unmarked_lessons(
    spark: SparkSession,
    source: str,
    first_day: str = academic_year.ACADEMIC_YEAR_START,
    last_day: str = academic_year.LAST_STORED_DAY,
) -> DataFrame:
    """Find lessons scheduled on working days that have no attendance marks.

    Marks have no department column, so the student's department is used. Section ``all`` matches every section.
    """
    database = open_database(spark, source)
    course_key = ["department", "semester", "section", "subject_id"]
    slots = database.read(TIMETABLE.name).filter("subject_id IS NOT NULL")
    weekly_lessons = slots.groupBy(*normalize_columns(*course_key, "day")).agg(
        *named_exprs(
            first_period="min(period_no)",
            faculty_ids="sort_array(collect_set(nullif(faculty_id, '')))",
        )
    )
    dated_lessons = weekly_lessons.withColumn(
        "class_date", explode(dates_on_weekday("day", day(first_day), day(last_day)))
    )
    lessons = Calendar.of(database).working(dated_lessons)

    marks = database.read(ATTENDANCE.name).filter(
        col("class_date").between(day(first_day), day(last_day))
    )
    departments = database.read(STUDENTS.name).select(
        "sbrn", *normalize_columns("department")
    )
    with_department = marks.select(*ATTENDANCE.key).join(departments, "sbrn")
    marked = with_department.select(
        "department", *normalize_columns(*course_key[1:]), "class_date"
    ).distinct()
    key_conditions = [
        f"lesson.{name} = mark.{name}"
        for name in ("department", "semester", "subject_id", "class_date")
    ]
    join_condition = expr(
        " AND ".join([*key_conditions, "mark.section IN ('all', lesson.section)"])
    )
    unmarked = lessons.alias("lesson").join(
        marked.alias("mark"), join_condition, "left_anti"
    )
    return unmarked.select(*course_key, "class_date", "first_period", "faculty_ids")


def timetable_clashes(
    spark: SparkSession, source: str, as_of_date: str = academic_year.CURRENT_WEEK
) -> DataFrame:
    """Find double-booked teachers and rooms. Sections that share a lesson do not count as a clash."""
    database = open_database(spark, source)
    slots = with_semester_bounds(
        database.read(TIMETABLE.name), database.read(SEMESTER_DATES.name)
    )
    as_of = day(as_of_date)
    active_slots = slots.filter(
        as_of.between(coalesce("start_date", as_of), coalesce("end_date", as_of))
    )
    bookings = active_slots.select(
        "id",
        expr(BOOKINGS),
        *normalize_columns("day"),
        struct(*normalize_columns("department", "semester", "subject_id")).alias(
            "lesson"
        ),
        *named_exprs(
            first="bigint(period_no)", last=f"bigint(period_no) + {PERIODS} - 1"
        ),
    ).filter("resource != ''")

    resource_day_key = ["kind", "resource", "day"]
    start_periods = bookings.select(
        *resource_day_key, *named_exprs(point="int(first)")
    ).distinct()
    occupied_periods = interval_join(
        start_periods, bookings, resource_day_key
    ).withColumnRenamed("point", "period_no")
    period_key = [*resource_day_key, "period_no"]
    clashes = (
        occupied_periods.groupBy(*period_key)
        .agg(count_distinct("lesson").alias("lessons"))
        .filter("lessons > 1")
    )
    slots_by_clash = occupied_periods.join(clashes, period_key).groupBy(
        *period_key, "lessons"
    )
    return slots_by_clash.agg(*named_exprs(slot_ids="sort_array(collect_list(id))"))


def faculty_workload(
    spark: SparkSession, source: str, month: str = academic_year.LAST_STORED_MONTH
) -> DataFrame:
    """Compute each teacher's scheduled workload for a month.

    ``month`` can be any date in that month. Sections taught together count once.
    """
    database = open_database(spark, source)
    slots = database.read(TIMETABLE.name)
    assigned_slots = slots.filter("subject_id IS NOT NULL AND faculty_id IS NOT NULL")
    weekly_lessons = assigned_slots.groupBy(
        "faculty_id", "department", "semester", *normalize_columns("day"), "period_no"
    ).agg(*named_exprs(periods=f"max({PERIODS})"))
    dates = dates_on_weekday("day", trunc(day(month), "month"), F.last_day(day(month)))
    working_day_lessons = Calendar.of(database).working(
        weekly_lessons.withColumn("class_date", explode(dates))
    )
    lessons = working_day_lessons.groupBy("faculty_id", "class_date", "period_no").agg(
        F.max("periods").alias("periods")
    )
    aggregates = {
        "teaching_days": "count(DISTINCT class_date)",
        "lessons": "count(*)",
        "periods": "sum(periods)",
    }
    workload = lessons.groupBy("faculty_id").agg(*named_exprs(**aggregates))

    faculty = database.read(FACULTY.name).selectExpr(
        "faculty_id", "IF(is_deleted = 1, 'deleted', 'active') AS state"
    )
    all_faculty = faculty.join(
        slots.filter("faculty_id != ''").select("faculty_id").distinct(),
        "faculty_id",
        "full",
    )
    return all_faculty.join(workload, "faculty_id", "left").fillna(
        {"state": "unknown", **dict.fromkeys(aggregates, 0)}
    )


def timetable_planning_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group departments that must plan their timetables together.

    Each group is a connected component of departments linked by shared teachers or rooms.
    """
    slots = open_database(spark, source).read(TIMETABLE.name)
    departments = slots.groupBy(*normalize_columns("department")).agg(
        count("*").alias("slots")
    )
    bookings = slots.select(*normalize_columns("department"), expr(BOOKINGS)).filter(
        "resource != ''"
    )
    edges = bookings.selectExpr(
        "department AS member", "kind || ':' || resource AS link"
    )
    aggregates = {
        "group_id": "min(department)",
        "group_size": "count(*)",
        "group_slots": "sum(slots)",
    }
    return with_component_aggregates(
        departments, "department", edges, **aggregates
    ).drop("slots")
