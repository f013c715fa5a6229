"""Example-based tests of the sync rules with hand-written expected results. All records are synthetic."""

from datetime import date, datetime

import pytest

from rollbook.functions.json_values import JsonField, parse_json_object_array
from rollbook.jobs.generic import sync_generic_tables
from rollbook.jobs.request_log import apply_request_log
from rollbook.jobs.students import replay_students, sync_students
from rollbook.jobs.timetable import replay_timetable
from rollbook.reports.pushes import conform_columns, normalize_students
from rollbook.reports.schedule import working_days
from rollbook.sources.database import open_database
from tests.support.tables import request, write_database

SLOT = {
    "department": "CS",
    "semester": "2nd",
    "section": "A",
    "day": "Mon",
    "period_no": 1,
}


def values(df, *columns):
    return sorted(tuple(row) for row in df.select(*columns).collect())


@pytest.mark.parametrize("fields", [None, ["a"]])
def test_body_must_be_single_json_array_of_objects(spark, fields):
    valid = {
        ' [{"a": 1}, {}] ': [1, None],
        "[]": [],
        '[{"a": 1, "a": 2}]': [2],
        '[{"\\u0061": "3"}]': [3],
    }
    malformed = [
        None,
        "",
        '{"a": 1}',
        '[{"a": 1}',
        '[{"a": 1}] x',
        '[{"a": 1}]]',
        "[], []",
        "[{'a': 1}]",
        "[{}, null]",
    ]
    bodies_df = spark.createDataFrame(
        [(body,) for body in [*valid, *malformed]], "body string"
    )
    parse_expr = f"transform({parse_json_object_array('body', fields)}, o -> {JsonField('o', repr('a')).typed('int')})"
    assert dict(bodies_df.selectExpr("body", parse_expr).collect()) == {
        **valid,
        **dict.fromkeys(malformed),
    }


def test_student_versions_and_session_years_are_normalized(spark, tmp_path):
    raw_values = [
        ("230001", 0),
        ("", 9),
        ("AB01", "0"),
        ("7", 2.7),
        ("2200", "2.7"),
        ("2100", " 3 "),
    ]
    push = request(
        1,
        "push",
        "students",
        [{"sbrn": sbrn, "version": version} for sbrn, version in raw_values],
    )
    normalized_df = normalize_students(
        spark, write_database(tmp_path, api_requests=[push])
    )
    assert values(normalized_df, "position", "version", "session_year") == [
        (0, 1, "2023"),
        (2, 0, None),
        (3, 2, None),
        (4, 1, "2022"),
        (5, 3, "2021"),
    ]


def test_upsert_keeps_first_record_with_highest_version_and_preserves_locked_status(
    spark, tmp_path, output
):
    stored = {
        "sbrn": "1",
        "name": "a",
        "version": 2,
        "academic_status": "DETAINED",
        "status_locked": 1,
    }
    records = [
        {"sbrn": "1", "name": name, "version": v}
        for name, v in [("x", 1), ("b", 2), ("c", 3), ("d", 3)]
    ]
    source = write_database(
        tmp_path,
        students=[stored],
        api_requests=[request(1, "push", "students", records)],
    )
    assert values(sync_students(spark, source, output), "name", "academic_status") == [
        ("c", "DETAINED")
    ]
    assert values(
        open_database(spark, output).read("receipts"), "status", "rows_processed"
    ) == [("success", 3)]


def test_generic_updates_and_deletes_affect_later_pushes(spark, tmp_path):
    stored = [
        {"sbrn": sbrn, "name": "stored", "version": 5, "sync_id": "s"}
        for sbrn in ("low", "frozen", "gone")
    ]
    log = [
        request(
            1,
            "push_generic",
            "students",
            [{"sbrn": "low", "version": 1}, {"sbrn": "frozen"}],
        ),
        request(2, "delete_student", sbrn="gone"),
        request(
            3,
            "push",
            "students",
            [{"sbrn": row["sbrn"], "name": "pushed", "version": 2} for row in stored],
        ),
    ]
    replayed_df = replay_students(
        spark, write_database(tmp_path, students=stored, api_requests=log)
    )
    assert values(replayed_df, "sbrn", "name", "sync_id") == [
        ("frozen", "stored", "s"),
        ("gone", "pushed", None),
        ("low", "pushed", "s"),
    ]


def test_generic_push_nulls_omitted_column_only_if_another_record_in_push_sets_it(
    spark, tmp_path, output
):
    log = [
        request(
            1,
            "push_generic",
            "rooms",
            [{"room_id": r, "room_name": "Lab", "capacity": 30} for r in ("1", "2")],
        ),
        request(2, "push_generic", "rooms", [{"room_id": "1", "room_name": "Hall"}]),
        request(
            3,
            "push_generic",
            "rooms",
            [{"room_id": "2", "room_name": "Hall"}, {"room_id": "3", "capacity": 9}],
        ),
    ]
    sync_generic_tables(
        spark, write_database(tmp_path, api_requests=log), output, tables=["rooms"]
    )
    rooms_df = open_database(spark, output).read("rooms")
    assert values(rooms_df, "room_id", "room_name", "capacity") == [
        ("1", "Hall", 30),
        ("2", "Hall", None),
        ("3", None, 9),
    ]


def test_catalog_includes_subjects_present_in_timetable_after_any_push(
    spark, tmp_path, output
):
    log = [
        request(
            1,
            "push",
            "timetable_slots",
            [{**SLOT, "subject_id": name} for name in ("fleeting", "wiped")],
        ),
        request(2, "reset_timetable", department="cs", semester="2ND"),
    ]
    stored = {**SLOT, "id": 1, "subject_id": "replaced", "version": 1}
    source = write_database(tmp_path, timetable_slots=[stored], api_requests=log)
    assert replay_timetable(spark, source, output).isEmpty()
    assert values(open_database(spark, output).read("subjects"), "subject_id") == [
        ("wiped",)
    ]


def test_working_days_reports_closure_reasons(spark, tmp_path):
    source = write_database(
        tmp_path,
        timetable_slots=[SLOT],
        semester_dates=[
            {"department": "cs", "semester": "2nd", "start_date": date(2024, 1, 11)}
        ],
        holidays=[{"date": date(2024, 1, day)} for day in (10, 12, 14)],
    )
    days = values(
        working_days(spark, source, "2024-01-10", "2024-01-14"), "class_date", "reason"
    )
    assert [reason for _, reason in days] == [
        "outside_semester",
        "working",
        "holiday",
        "second_saturday",
        "sunday",
    ]


def test_sheet_is_validated_against_timetable_and_calendar_as_of_submission(
    spark, tmp_path, output
):
    term = {"department": "CS", "semester": "2nd"}
    log = [
        request(3, "reset_timetable", **term),
        request(10, "push", "timetable_slots", [{**SLOT, "subject_id": "CS1"}]),
        request(
            20,
            "push_generic",
            "semester_dates",
            [{**term, "end_date": d} for d in ("2024-03-01", "2024-05-31")],
        ),
        request(30, "push_generic", "holidays", [{"date": "2024-03-04"}]),
    ]
    sheet = {**SLOT, "subject": "CS1", "date": "2024-3-4", "attendance": []}
    sheets = [
        {**sheet, "sheet_id": m, "submitted_at": datetime(2024, 3, 1, 0, m)}
        for m in (1, 5, 10, 25, 35)
    ]
    slots = [{**SLOT, "subject_id": "CS1"}]
    source = write_database(
        tmp_path, timetable_slots=slots, api_requests=log, attendance_sheets=sheets
    )
    apply_request_log(spark, source, output)
    statuses = values(
        open_database(spark, output).read("sheet_receipts"), "sheet_id", "status"
    )
    assert statuses == [
        (1, "saved"),
        (5, "no_period"),
        (10, "saved"),
        (25, "saved"),
        (35, "holiday"),
    ]


def test_unknown_json_fields_are_ignored_and_trailing_content_is_malformed(
    spark, tmp_path
):
    room = '{"room_id":"a","capacity":2.0'
    bodies = [
        f"[{room}}}]",
        f'[{room},"x":1,"x":2}}]',
        f'[{room},"capacity":2}}]',
        '[{"room_id":"a"}],21]',
    ]
    log = [
        request(request_id, "push_generic", "rooms", body)
        for request_id, body in enumerate(bodies)
    ]
    validated_df = conform_columns(
        spark, write_database(tmp_path, api_requests=log)
    ).orderBy("request_id")
    assert [row.status for row in validated_df.collect()] == [
        "rejected",
        "rejected",
        "accepted",
        "malformed",
    ]
