"""Reconstruct point-in-time responses to the app's lookup requests."""

from collections.abc import Callable, Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from rollbook.functions.dates import parse_date
from rollbook.operators.date_ranges import within_requested_dates
from rollbook.operators.history import build_row_history
from rollbook.operators.merge import ConflictRule
from rollbook.plans import attendance, past_lookups, sheets, students
from rollbook.plans.backlog import Backlog
from rollbook.plans.lookups import (
    DIRECT_LOOKUP_ID,
    PARAMETERS,
    create_direct_lookup,
    build_month_filter,
)
from rollbook.session import run_concurrently
from rollbook.sources.catalog import (
    ATTENDANCE,
    FACULTY,
    REQUESTS,
    RESULT_SUBJECTS,
    RESULTS_SEMESTER,
    STUDENTS,
    SUBJECTS,
)
from rollbook.sources.database import Database, Dataset, open_database
from rollbook.sources.releases import publish
from rollbook.sources.scratch import new_scratch_location, short_lived_scratch, stage

LOOKUP_RESPONSES = "lookup_answers"
RESPONSE_COLUMNS = {
    "request_id": "bigint",
    "route": "string",
    "position": "int",
    **dict.fromkeys(("sbrn", "name", "department", "semester", "section"), "string"),
    "period_no": "int",
    **dict.fromkeys(
        ("subject_id", "faculty_id", "room", "subject_name", "type"), "string"
    ),
    "sections": "array<string>",
    "first_period": "int",
    "marks_exist": "boolean",
    "subject": "string",
    "class_date": "date",
    "attended": "int",
}
NON_LOOKUP_TABLES = (FACULTY.name, RESULT_SUBJECTS.name, RESULTS_SEMESTER.name)
BEFORE_THE_LOG = -(2**63)
AFTER_THE_LOG = 2**63 - 1


class _LookupHandler(NamedTuple):
    """A route's response function and the names of the tables passed to it after the lookup requests."""

    answer: Callable[..., DataFrame]
    tables: tuple[str, ...]


LOOKUP_HANDLERS = {
    "class_roster": _LookupHandler(past_lookups.rosters, ("students",)),
    "list_semesters": _LookupHandler(past_lookups.semesters_of, ("students",)),
    "day_timetable": _LookupHandler(past_lookups.periods_on, ("slots",)),
    "subjects_by_date": _LookupHandler(
        past_lookups.subjects_on, ("slots", "subjects", "calendar")
    ),
    "attendance_exists": _LookupHandler(past_lookups.marks_exist, ("marks",)),
    "monthly_attendance": _LookupHandler(
        past_lookups.marks_of_month, ("marks", "students")
    ),
}


def point_in_time_lookups(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    route: str | None = None,
    params: Mapping[str, str | int] | None = None,
    after: int | None = None,
) -> DataFrame:
    """Evaluate every logged lookup against the database state as of its arrival.

    That state includes only earlier pushes, sheets, deletes and resets, applied as in ``apply_request_log``.
    If ``route`` and its ``params`` are given, only that lookup is evaluated, as of the end of the log. ``after``
    limits the log to requests up to and including that id. Responses are published as ``lookup_answers``.
    """
    database = open_database(spark, source).sized_for(REQUESTS.name)
    if params and not route:
        raise ValueError("params need the route that they belong to")
    direct_lookup = (
        create_direct_lookup(database.spark, route, params or {}) if route else None
    )
    output = output or new_scratch_location(spark, "output")
    with short_lived_scratch(spark):
        backlog = _load_backlog(database, after)
        if direct_lookup is None:
            logged_lookups = backlog.others.filter(col("route").isin(*PARAMETERS))
            responses = _build_responses(
                backlog,
                stage(
                    logged_lookups.selectExpr(
                        "request_id AS point", "route", "params.*"
                    )
                ),
            )
        else:
            end_of_log_lookup = direct_lookup.withColumns(
                {"point": lit(AFTER_THE_LOG), "route": lit(route)}
            ).drop("request_id")
            responses = _build_responses(
                backlog, stage(end_of_log_lookup, backlog.database.spark)
            )
            responses = responses.withColumn("request_id", lit(DIRECT_LOOKUP_ID))
        typed_responses = responses.select(
            *(col(name).cast(data_type) for name, data_type in RESPONSE_COLUMNS.items())
        )
        return publish(database, output, {LOOKUP_RESPONSES: typed_responses}).read(
            LOOKUP_RESPONSES
        )


def _load_backlog(database: Database, max_request_id: int | None) -> Backlog:
    """Load the requests and sheets that can affect a response, up to and including ``max_request_id``."""
    is_unrelated_push = col("route").isin("push", "push_generic") & col(
        "table_name"
    ).isin(*NON_LOOKUP_TABLES)
    is_relevant = (col("route") != "push_bundle") & ~is_unrelated_push
    if max_request_id is None:
        return Backlog(database, is_relevant, lit(True))
    is_within_cutoff = col("request_id") <= max_request_id
    cutoff_time = (
        database.requests()
        .filter(is_within_cutoff)
        .selectExpr("string(max(received_at))")
        .first()[0]
    )
    return Backlog(
        database,
        is_relevant & is_within_cutoff,
        col("submitted_at") < lit(cutoff_time).cast("timestamp_ntz"),
    )


def _build_responses(backlog: Backlog, lookups: DataFrame) -> DataFrame:
    spark = backlog.database.spark
    agg_exprs = [
        "collect_set(route)",
        "coalesce(min(point), 0)",
        "coalesce(max(point), 0)",
    ]
    routes, min_point, max_point = lookups.selectExpr(*agg_exprs).first()
    required_tables = {
        name for route in routes for name in LOOKUP_HANDLERS[route].tables
    }
    histories = _build_table_histories(backlog, lookups, required_tables)
    tables = {
        name: past_lookups.to_validity_intervals(df, min_point, max_point)
        for name, df in histories.items()
    }
    tables["calendar"] = backlog.calendar()

    def build_route_responses(route: str) -> DataFrame:
        handler = LOOKUP_HANDLERS[route]
        df = handler.answer(
            lookups.filter(col("route") == route), *map(tables.get, handler.tables)
        )
        return stage(df.selectExpr("*", "point AS request_id", f"'{route}' AS route"))

    responses = run_concurrently(
        spark, {route: partial(build_route_responses, route) for route in routes}
    ).values()
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(union_by_name, responses, Dataset(RESPONSE_COLUMNS).read(spark))


def _build_table_histories(
    backlog: Backlog, lookups: DataFrame, required_tables: set[str]
) -> dict[str, DataFrame]:
    """Build the history of each required table. Subject and attendance histories depend on the timetable history."""
    spark, base_actions = backlog.database.spark, {}
    if "students" in required_tables:
        student_columns = ("name", "department", "semester", "section")
        existing_df = backlog.open(STUDENTS.name).rows
        writes = backlog.student_writes()
        base_actions["students"] = lambda: stage(
            students.build_student_states(existing_df, writes, *student_columns)
        )
    if required_tables - {"students"}:
        base_actions["slots"] = backlog.slot_states
    if "marks" in required_tables:
        base_actions["headers"] = backlog.dated_headers
    histories = run_concurrently(spark, base_actions)
    dependent_actions = {
        "subjects": lambda: _build_subject_history(backlog, histories["slots"]),
        "marks": lambda: _build_attendance_history(
            backlog,
            histories["slots"],
            histories["headers"],
            _requested_dates_filter(lookups),
        ),
    }
    histories |= run_concurrently(
        spark,
        {
            name: action
            for name, action in dependent_actions.items()
            if name in required_tables
        },
    )
    return {name: df for name, df in histories.items() if name in required_tables}


def _build_subject_history(backlog: Backlog, slot_states: DataFrame) -> DataFrame:
    catalog = backlog.open(SUBJECTS.name)
    edits = stage(backlog.edits(catalog, backlog.derived_subjects(slot_states)))
    return stage(
        build_row_history(
            catalog.rows.select(*SUBJECTS.columns),
            SUBJECTS.key,
            ConflictRule(),
            None,
            edits,
        )
    )


def _requested_dates_filter(lookups: DataFrame) -> Column:
    days = lookups.filter("route = 'attendance_exists'").select(
        parse_date("date").alias("day")
    )
    monthly_lookups = lookups.filter("route = 'monthly_attendance'")
    return within_requested_dates(
        "class_date", days, "day", "day"
    ) | build_month_filter(monthly_lookups)


def _build_attendance_history(
    backlog: Backlog, slot_states: DataFrame, headers: DataFrame, date_filter: Column
) -> DataFrame:
    """Build attendance history for the requested dates. Each sheet takes the id of the last request before it."""
    sheet_request_ids = headers.select(
        "sheet_id", coalesce("seen", lit(BEFORE_THE_LOG)).alias("request_id")
    )
    sheet_marks = sheets.extract_sheet_marks(
        sheets.with_sheet_status_on_arrival(backlog.submitted, headers, slot_states)
    )
    sheet_marks = attendance.with_sheet_arrival_order(
        sheet_marks.join(sheet_request_ids, "sheet_id")
    )
    pushed_marks = attendance.with_push_arrival_order(backlog.records(ATTENDANCE.name))
    records = stage(
        pushed_marks.unionByName(sheet_marks, allowMissingColumns=True).filter(
            date_filter
        )
    )
    table = backlog.open(ATTENDANCE.name)
    edits = backlog.edits(table)
    edits = (
        None
        if edits is None
        else attendance.with_push_arrival_order(edits.filter(date_filter))
    )
    existing_df = table.rows.select(*ATTENDANCE.columns).filter(date_filter)
    rule = attendance.LATEST_TIMESTAMP_WINS
    return stage(
        build_row_history(
            existing_df,
            ATTENDANCE.key,
            rule,
            records,
            edits,
            arrival=attendance.MIXED_ARRIVAL_ORDER,
        )
    )
