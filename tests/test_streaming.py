"""Tests that streaming jobs match batch results regardless of micro-batch boundaries and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from rollbook.cli import discover_commands
from rollbook.sources.database import open_database
from rollbook.sources.scratch import new_scratch_location
from rollbook.streaming.tables import stream_upsert_attendance
from tests.support.streams import (
    SLOT,
    StreamingSource,
    get_last_written_segments,
    make_attendance_push,
    sheet,
    inject_commit_failure,
)
from tests.support.tables import request
from tests.support.verify import verify

STREAMING_JOBS = {
    name: job for name, job in discover_commands().items() if name.startswith("stream_")
}
ORDER_INDEPENDENT_JOBS = ("stream_client_sessions", "stream_repeated_pushes")


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_matches_batch_result_across_micro_batches_and_restarts(
    spark, monkeypatch, dirty_database, college, tmp_path, output, name
):
    requests = (
        college.data["api_requests"]
        if name in ORDER_INDEPENDENT_JOBS
        else college.requests()
    )
    sheets = college.data["attendance_sheets"]
    source = StreamingSource(tmp_path, college.data)
    source.deliver(api_requests=requests[:200], attendance_sheets=sheets[:60])
    STREAMING_JOBS[name](spark, source.folder, output, files_per_batch=1)

    source.deliver(api_requests=requests[200:500], attendance_sheets=sheets[60:150])
    source.deliver(api_requests=requests[500:], attendance_sheets=sheets[150:])
    for is_committed in (False, True):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped for the test"
        ):
            inject_commit_failure(patch, is_committed)
            STREAMING_JOBS[name](spark, source.folder, output, files_per_batch=1)

    verify(
        name,
        STREAMING_JOBS[name](spark, source.folder, output, files_per_batch=1),
        dirty_database,
    )
    published = open_database(spark, output)
    for log in {
        "quarantined_requests",
        "quarantined_sheets",
    } & published.datasets.keys():
        assert published.read(log).count() == published.read(log).distinct().count() > 0


def test_micro_batch_rewrites_only_affected_weekly_segments(spark, tmp_path, output):
    source = StreamingSource(tmp_path, {})
    source.deliver(api_requests=[make_attendance_push(1, "2024-02-06", "2024-02-13")])
    source.deliver(api_requests=[make_attendance_push(2, "2024-02-13")])
    marks_df = stream_upsert_attendance(spark, source.folder, output, files_per_batch=1)
    assert [row.attended for row in marks_df.orderBy("class_date").collect()] == [1, 2]
    assert get_last_written_segments(output, "attendance_daily") == {
        "attendance_daily": ["segment=2024-02-12"]
    }


@pytest.mark.parametrize(
    ("name", "dataset"),
    [
        ("stream_upsert_students", "students"),
        ("stream_table_updates", "students_versions"),
        ("stream_deletions", "students_versions"),
        ("stream_mark_attendance", "attendance_daily"),
        ("stream_client_sessions", "client_sessions"),
        ("stream_repeated_pushes", "repeated_pushes"),
    ],
)
def test_single_row_batch_rewrites_one_segment_and_cleans_up_scratch_files(
    spark, tmp_path, output, name, dataset
):
    def make_student_push(day):
        return request(day * 24 * 60, "push", "students", [{"sbrn": str(day % 9)}])

    scratch_dir = Path(new_scratch_location(spark, "test").removeprefix("file:")).parent
    initial_paths = set(scratch_dir.iterdir())
    source = StreamingSource(tmp_path, {"timetable_slots": [SLOT]})
    weekly_sheets = [sheet(day, f"2024-02-{day}") for day in (6, 13, 20)]
    source.deliver(
        api_requests=map(make_student_push, range(18)), attendance_sheets=weekly_sheets
    )
    source.deliver(
        api_requests=[make_student_push(18)],
        attendance_sheets=[sheet(21, "2024-02-13")],
    )
    STREAMING_JOBS[name](spark, source.folder, output, files_per_batch=1)
    assert (
        len(get_last_written_segments(output, dataset)[dataset])
        == 1
        < len(open_database(spark, output).datasets[dataset].paths)
    )
    assert set(scratch_dir.iterdir()) == initial_paths


def test_late_request_merges_sessions_across_midnight(spark, tmp_path, output):
    source = StreamingSource(tmp_path, {})
    for minute in (1420, 1470, 1445):
        source.deliver(api_requests=[request(minute, "pull")])
    sessions_df = STREAMING_JOBS["stream_client_sessions"](
        spark, source.folder, output, files_per_batch=1
    )
    assert [row.requests for row in sessions_df.collect()] == [3]


def test_polling_stream_emits_changes_until_stopped(spark, tmp_path, output):
    source = StreamingSource(tmp_path, {})
    source.deliver(api_requests=[make_attendance_push(1, "2024-02-06")])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            STREAMING_JOBS["stream_changes"],
            spark,
            source.folder,
            output,
            poll_seconds=0.2,
        )
        try:
            for batch_id in range(2):
                deadline = time.monotonic() + 120
                while not (
                    Path(output) / f"consumer/_checkpoint/commits/{batch_id}"
                ).exists():
                    assert time.monotonic() < deadline and not future.done()
                    time.sleep(0.1)
                if not batch_id:
                    source.deliver(api_requests=[make_attendance_push(2, "2024-02-06")])
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert sorted(row.change_type for row in future.result().collect()) == [
        "insert",
        "update",
    ]


def test_stream_fails_on_out_of_order_log_files(spark, tmp_path, output):
    source = StreamingSource(tmp_path, {})
    for request_id in (2, 1):
        source.deliver(api_requests=[make_attendance_push(request_id, "2024-02-06")])
    with pytest.raises(StreamingQueryException, match="must arrive in order"):
        stream_upsert_attendance(spark, source.folder, output, files_per_batch=1)


def test_stream_can_start_with_empty_source(spark, tmp_path, output):
    source = StreamingSource(tmp_path, {})
    (tmp_path / "api_requests.parquet").mkdir()
    assert stream_upsert_attendance(spark, source.folder, output).isEmpty()
    source.deliver(api_requests=[make_attendance_push(1, "2024-02-06")])
    assert stream_upsert_attendance(spark, source.folder, output).count() == 1
