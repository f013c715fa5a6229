"""Test query plan properties that go unnoticed on small inputs but matter at scale."""

import re

import pytest

from rollbook.jobs.sync import sync_attendance
from rollbook.plans.attendance import ATTENDANCE_PUSH
from rollbook.plans.schemas import WorkingCopy
from rollbook.plans.sheets import get_unprocessed_sheets
from rollbook.plans.students import read_student_requests, replay_student_writes
from rollbook.plans.timetable import TIMETABLE_PUSH, slot_states
from rollbook.reports.attendance import absence_streaks
from rollbook.reports.lookups import attendance_exists, monthly_attendance
from rollbook.reports.pushes import (
    approx_sync_lag,
    clean_results,
    conform_columns,
    normalize_students,
)
from rollbook.reports.schedule import unmarked_lessons
from rollbook.scheduled import attendance_changes
from rollbook.sources.database import Database, open_database
from rollbook.sources.scratch import stage
from tests.support.verify import verify


@pytest.fixture
def plan_of(capsys, configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": 1000,
            "spark.sql.debug.maxToStringFields": 1000,
        }
    )

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_cursor_filter_is_pushed_down_to_scan(spark, dirty_database, plan_of):
    assert "GreaterThan(last_updated,2024-02-15T12:00)" in plan_of(
        attendance_changes(spark, dirty_database)
    )


def test_report_prunes_unused_columns(spark, dirty_database, plan_of):
    assert "struct<sbrn:string,class_date:date,attended:int>" in plan_of(
        absence_streaks(spark, dirty_database)
    )


@pytest.mark.parametrize(
    "report", [normalize_students, clean_results, conform_columns, approx_sync_lag]
)
def test_request_bodies_are_parsed_once(spark, dirty_database, plan_of, report):
    assert plan_of(report(spark, dirty_database)).count("parseJson") == 1


def test_validating_large_log_requires_no_shuffle(
    spark, as_if_large, dirty_database, plan_of
):
    assert "Exchange" not in plan_of(normalize_students(spark, dirty_database))


@pytest.mark.parametrize(("max_rows", "is_broadcast"), [(10_000, True), (10, False)])
def test_batch_keys_are_broadcast_only_within_row_limit(
    spark, as_if_large, configure, dirty_database, plan_of, max_rows, is_broadcast
):
    configure({"spark.rollbook.broadcastKeys.maxRows": max_rows})
    database = open_database(spark, dirty_database)
    merged_df = ATTENDANCE_PUSH.merge(
        database.read("attendance_daily"),
        stage(ATTENDANCE_PUSH.read(database.requests())),
    )
    plan = plan_of(merged_df)
    assert ("BroadcastExchange" in plan) == is_broadcast and "partial_max_by" in plan
    verify("sync_attendance", merged_df, dirty_database)


def test_date_filters_are_pushed_down_to_single_attendance_scan(
    spark, dirty_database, output, plan_of
):
    sync_attendance(spark, dirty_database, output)
    for source in (dirty_database, output):
        for report in (attendance_exists, monthly_attendance, unmarked_lessons):
            (scan,) = re.findall(
                r"FileScan.*attendance_daily.*PushedFilters: (.*)",
                plan_of(report(spark, source)),
            )
            assert (
                "GreaterThanOrEqual(class_date" in scan
                and "LessThanOrEqual(class_date" in scan
            )


def test_sheet_id_range_is_pushed_down_to_receipts_scan(spark, dirty_database, plan_of):
    receipts = open_database(spark, dirty_database).datasets["attendance_sheets"]
    resumed_database = Database(
        spark, {"sheet_receipts": receipts}, progress={"batch_id": 0}
    )
    plan = plan_of(
        get_unprocessed_sheets(resumed_database, spark.range(5, 10).toDF("sheet_id"))
    )
    assert "GreaterThanOrEqual(sheet_id,5), LessThanOrEqual(sheet_id,9)" in plan


def get_window_operators(df):
    """Yield the Window operators in the physical plan. Adaptive query execution must be disabled."""
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if node.nodeName() == "Window":
            yield node


def test_photo_column_is_excluded_from_window_operators(
    spark, configure, dirty_database
):
    configure({"spark.sql.adaptive.enabled": "false"})
    database = open_database(spark, dirty_database)
    students = WorkingCopy.of(database, "students")
    replayed = replay_student_writes(
        students.rows, *read_student_requests(students, database.requests())[0]
    )
    window_schemas = [
        window.schema().catalogString()
        for window in get_window_operators(replayed.table)
    ]
    assert window_schemas and not any("photo" in schema for schema in window_schemas)


def test_unaffected_slots_are_excluded_from_window_operators(
    spark, configure, dirty_database
):
    configure({"spark.sql.adaptive.enabled": "false"})
    database = open_database(spark, dirty_database)
    record_df = stage(
        TIMETABLE_PUSH.records(TIMETABLE_PUSH.read(database.requests())).limit(1)
    )
    states_df = slot_states(database.read("timetable_slots"), record_df)
    assert len(states_df.collect()) > 20
    *_, node = get_window_operators(states_df)
    while node.nodeName() != "Exchange":
        node = node.children().head()
    assert node.metrics().apply("shuffleRecordsWritten").value() <= 2
