"""Test the JSON exports delivered to clients."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from rollbook.jobs import exports
from rollbook.reports.lookups import day_timetable
from rollbook.sources.database import latest_release, open_database
from rollbook.sources.releases import ExportJson
from tests.support.expected import wire_row
from tests.support.tables import assert_same_rows


def read_exported_rows(output, table):
    part_files = sorted(Path(output).glob(f"*/{table}_feed/part-*"))
    return [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_bytes().splitlines()
    ]


def test_full_feed_exports_all_rows_oldest_first(
    spark, configure, dirty_database, college, output
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    exports.attendance_changes(spark, dirty_database, output, since=None)
    records = read_exported_rows(output, "attendance_daily")
    assert_same_rows(records, map(wire_row, college.rows("attendance_daily")))
    timestamps = [record["last_updated"] or "never" for record in records]
    assert timestamps == sorted(timestamps)

    summary = open_database(spark, output).read("feed_summary").first()
    assert summary.record_count == len(records)
    assert exports.attendance_changes(
        spark, dirty_database, since=summary.latest_sync.isoformat()
    ).isEmpty()


def test_explicit_cursor_always_filters_and_none_returns_all_rows(
    spark, dirty_database, college
):
    assert exports.student_changes(spark, dirty_database).count() == len(
        college.rows("students")
    )
    cursors = {"results_semester": "2030-01-01", "faculty": None}
    changes_df = exports.changes_since(spark, dirty_database, cursors=cursors)
    assert dict(changes_df.groupBy("table_name").count().collect()) == {
        "faculty": len(college.rows("faculty"))
    }


def test_cursor_with_offset_is_converted_to_utc(spark, dirty_database, college):
    df = exports.export_changes(
        spark, dirty_database, table="faculty", since="2024-02-15T17:29:59+05:30"
    )
    noon = datetime(2024, 2, 15, 12)
    assert_same_rows(
        df,
        [
            row
            for row in college.rows("faculty")
            if (row["last_updated"] or datetime.min) >= noon
        ],
    )


@pytest.mark.parametrize(
    ("table", "since"),
    [
        ("users", None),
        ("api_requests", None),
        ("faculty", "never"),
        ("faculty", "2024-02-30"),
    ],
)
def test_invalid_table_or_cursor_fails_before_writing(
    spark, dirty_database, output, table, since
):
    with pytest.raises(ValueError, match=since or table):
        exports.export_changes(spark, dirty_database, output, table=table, since=since)
    assert not Path(output).exists()


def test_shared_cursor_is_latest_update_across_tables(spark, dirty_database, output):
    feed_df = exports.all_table_changes(spark, dirty_database, output)
    totals = open_database(spark, output).read("feed_totals").first()
    assert tuple(totals) == (
        13,
        *feed_df.selectExpr("count(*)", "max(last_updated)").first(),
    )


def test_export_failing_round_trip_validation_is_not_published(
    spark, monkeypatch, dirty_database, output
):
    monkeypatch.setattr(
        exports, "ExportJson", lambda df: ExportJson(df.replace("", None))
    )
    with pytest.raises(RuntimeError, match="students"):
        exports.export_json(spark, dirty_database, output)
    assert latest_release(spark, output) is None


def test_day_timetable_is_sorted_by_request_and_period(spark, dirty_database):
    periods = [
        (row.request_id, row.period_no)
        for row in day_timetable(spark, dirty_database).collect()
    ]
    assert periods == sorted(periods)
