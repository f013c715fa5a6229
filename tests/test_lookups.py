"""Test that direct lookups return the same results as lookups from the request log."""

import inspect
from datetime import date, timedelta

import pytest

from rollbook.jobs.past_lookups import point_in_time_lookups
from rollbook.operators.date_ranges import MAX_RANGES, within_requested_dates
from rollbook.plans.lookups import DIRECT_LOOKUP_ID
from rollbook.reports import lookups
from tests.support.streams import MARK, SLOT, make_attendance_push, sheet
from tests.support.tables import assert_same_rows, request, run_sql, write_database
from tests.support.verify import REFERENCE_SQL_PATHS

LOOKUPS = (
    lookups.subjects_by_date,
    lookups.class_roster,
    lookups.day_timetable,
    lookups.attendance_exists,
    lookups.monthly_attendance,
    lookups.list_semesters,
)


@pytest.mark.parametrize("lookup", LOOKUPS)
def test_direct_lookup_matches_logged_request(spark, dirty_database, college, lookup):
    param_names = list(inspect.signature(lookup).parameters)[2:]
    reference_rows = run_sql(
        dirty_database, REFERENCE_SQL_PATHS[lookup.__name__].read_text()
    )
    request_id = min(
        row["request_id"] for row in reference_rows if row.get("marks_exist", True)
    )
    params = next(
        request["params"]
        for request in college.requests()
        if request["request_id"] == request_id
    )
    expected = [
        {**row, "request_id": DIRECT_LOOKUP_ID}
        for row in reference_rows
        if row["request_id"] == request_id
    ]
    assert_same_rows(
        lookup(spark, dirty_database, **{name: params[name] for name in param_names}),
        expected,
    )


@pytest.mark.parametrize(("after", "attended"), [(2, [1]), (3, [3]), (None, [])])
def test_direct_point_in_time_lookup(spark, tmp_path, output, after, attended):
    log = [
        request(2, "pull"),
        make_attendance_push(3, "2024-02-13"),
        request(4, "delete_student", sbrn="1"),
    ]
    tables = {
        "students": [{"sbrn": "1", "department": "CS"}],
        "timetable_slots": [SLOT],
    }
    source = write_database(
        tmp_path, **tables, api_requests=log, attendance_sheets=[sheet(1, "2024-02-13")]
    )
    params = {
        "department": "cs",
        "semester": "1st",
        "subject": "ART",
        "month": "2",
        "year": 2024,
    }
    result_df = point_in_time_lookups(
        spark, source, output, "monthly_attendance", params, after
    )
    assert [(row.request_id, row.attended) for row in result_df.collect()] == [
        (DIRECT_LOOKUP_ID, n) for n in attended
    ]


def test_lookup_with_missing_parameters_is_rejected(spark, dirty_database):
    with pytest.raises(ValueError, match="semester, section"):
        lookups.class_roster(spark, dirty_database, department="CS")


@pytest.mark.parametrize(
    ("month", "year", "marks"),
    [(13, 2024, 0), (2, 2**31 - 1, 0), (2, 1700, 1), (2, 9000, 1)],
)
def test_monthly_attendance_handles_invalid_and_extreme_dates(
    spark, tmp_path, month, year, marks
):
    rows = [
        {**MARK, "class_date": date(stored_year, 2, 1)}
        for stored_year in (1700, 2024, 9000)
    ]
    source = write_database(
        tmp_path,
        attendance_daily=rows,
        students=[{"sbrn": MARK["sbrn"], "department": "CS"}],
    )
    params = {
        "department": "cs",
        "semester": MARK["semester"],
        "subject": MARK["subject"],
        "month": month,
        "year": year,
    }
    assert lookups.monthly_attendance(spark, source, **params).count() == marks


def test_sparse_dates_are_covered_within_range_limit(spark):
    days = [date(2020, 1, 1) + timedelta(n * n) for n in range(2 * MAX_RANGES)]
    condition = within_requested_dates(
        "day", spark.createDataFrame(zip([*days, None]), "day date"), "day", "day"
    )
    calendar_df = spark.range(5000).selectExpr(
        "date_add(DATE '2020-01-01', int(id)) AS day"
    )
    covered_days = {row.day for row in calendar_df.filter(condition).collect()}
    assert set(days) <= covered_days and len(covered_days) == MAX_RANGES**2 + MAX_RANGES
