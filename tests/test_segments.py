"""Tests that jobs rewrite only the affected segments and publish tables that downstream jobs can use directly."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest

from rollbook.jobs.exports import all_table_changes, export_json
from rollbook.jobs.generic import sync_generic_tables
from rollbook.jobs.request_log import apply_request_log
from rollbook.jobs.sync import sync_attendance
from rollbook.sources import releases
from rollbook.sources.catalog import ATTENDANCE, COLLEGE_TABLES
from rollbook.sources.database import Database, Dataset, open_database
from rollbook.sources.segments import BY_CLASS_WEEK, ReplaceSegments, Segments
from tests.support.streams import (
    MARK,
    SLOT,
    StreamingSource,
    get_last_written_segments,
    make_attendance_push,
    sheet,
)
from tests.support.tables import request, write_database, write_table
from tests.support.verify import QUERIES

STORED_MARKS = [
    {**MARK, "class_date": date(2024, 2, day), "last_updated": datetime(2024, 2, day)}
    for day in (6, 13, 20)
]
WRITER_JOBS = (
    "mark_attendance",
    "consolidate_attendance",
    "collapse_attendance_variants",
    "stream_mark_attendance",
)


@pytest.mark.parametrize(
    "name",
    [
        "sync_attendance",
        "mark_attendance",
        "consolidate_attendance",
        "apply_request_log",
    ],
)
def test_single_day_update_rewrites_one_weekly_segment(spark, tmp_path, output, name):
    source = write_database(
        tmp_path, attendance_daily=STORED_MARKS, timetable_slots=[SLOT]
    )
    sync_attendance(spark, source, f"{source}/laid-out")
    write_table(
        f"{source}/api_requests.parquet",
        "api_requests",
        [make_attendance_push(1, "2024-02-13")],
    )
    write_table(
        f"{source}/attendance_sheets.parquet",
        "attendance_sheets",
        [sheet(1, "2024-02-13")],
    )
    QUERIES[name](spark, f"{source}/laid-out", output)
    assert get_last_written_segments(output, *COLLEGE_TABLES) == {
        "attendance_daily": ["segment=2024-02-12"]
    }
    marks_df = (
        open_database(spark, output).read("attendance_daily").orderBy("class_date")
    )
    assert [row.attended for row in marks_df.collect()] == [0, 1, 0]


@pytest.mark.parametrize("key", [0, 1, None])
def test_segment_pruning_handles_zero_and_null_keys(spark, output, key):
    df = spark.sql("SELECT * FROM VALUES (0), (1), (NULL) AS keys(key)")
    all_segments = Segments.touched_by(df, Dataset({"key": "int"}), "key")
    partitioned_dataset = ReplaceSegments(df, all_segments).write(output, None)
    segments = Segments.touched_by(
        df.filter(df.key.eqNullSafe(key)), partitioned_dataset, "key"
    )
    assert segments.reopened.read(spark).collect() == [(key,)]
    assert len(segments.untouched.paths) == 2


def test_origin_column_reflects_only_latest_run(spark, tmp_path, output):
    source = write_database(
        tmp_path,
        attendance_daily=STORED_MARKS,
        api_requests=[make_attendance_push(1, "2024-02-06")],
    )
    QUERIES["consolidate_attendance"](spark, source, output)
    write_table(
        f"{source}/api_requests.parquet",
        "api_requests",
        [make_attendance_push(2, "2024-02-20")],
    )
    marks_df = QUERIES["consolidate_attendance"](spark, output, output).orderBy(
        "class_date"
    )
    assert [row.origin for row in marks_df.collect()] == ["stored", "stored", "push"]


def test_rerun_without_new_input_writes_no_tables(spark, tmp_path, output):
    source = StreamingSource(
        tmp_path, {"attendance_daily": STORED_MARKS, "timetable_slots": [SLOT]}
    )
    faculty_push = request(2, "push_generic", "faculty", [{"faculty_id": "F"}])
    source.deliver(
        api_requests=[faculty_push], attendance_sheets=[sheet(1, "2024-02-13")]
    )
    first_run_rows = apply_request_log(spark, source.folder, output).collect()
    assert set(get_last_written_segments(output, *COLLEGE_TABLES)) == {
        "attendance_daily",
        "faculty",
    }
    assert apply_request_log(spark, source.folder, output).collect() == first_run_rows
    assert get_last_written_segments(output, *COLLEGE_TABLES) == {}
    sync_generic_tables(spark, source.folder, output)
    assert set(get_last_written_segments(output, *COLLEGE_TABLES)) == {"faculty"}


@pytest.mark.parametrize("name", WRITER_JOBS)
def test_chained_jobs_preserve_partitioning_and_exclude_internal_columns(
    spark, tmp_path, output, name
):
    inputs = {
        "attendance_sheets": [sheet(1, "2024-02-13")],
        "api_requests": [make_attendance_push(1, "2024-02-06")],
    }
    QUERIES[name](
        spark,
        write_database(
            tmp_path, attendance_daily=STORED_MARKS, timetable_slots=[SLOT], **inputs
        ),
        output,
    )
    assert (
        open_database(spark, output).datasets["attendance_daily"].layout
        == BY_CLASS_WEEK
    )
    assert sync_attendance(spark, output, output).columns == list(ATTENDANCE.columns)
    assert get_last_written_segments(output, "attendance_daily") == {
        "attendance_daily": ["segment=2024-02-05"]
    }

    export = (all_table_changes, export_json)[WRITER_JOBS.index(name) % 2]
    export(spark, output, output)
    lines = [
        line
        for part in Path(output).glob("*/attendance_daily_feed/part-*")
        for line in part.open()
    ]
    assert [list(json.loads(line)) for line in lines] == [
        list(ATTENDANCE.columns)
    ] * len(STORED_MARKS)


def test_log_compaction_limits_part_count_and_preserves_rows(
    spark, monkeypatch, output
):
    monkeypatch.setattr(releases, "PARTS_PER_MERGE", 3)
    database, part_counts = Database(spark, {}, job="counting"), []
    for i in range(10):
        database = releases.publish(
            database, output, {"log": releases.Append(spark.range(i, i + 1, 1, 1))}
        )
        part_counts.append(len(database.datasets["log"].paths))
    assert part_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert sorted(row.id for row in database.read("log").collect()) == list(range(10))
