"""Tests for job side outputs and the published state after failures and reruns."""

from datetime import UTC, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest

from rollbook.cli import build_parser, main
from rollbook.jobs.attendance import consolidate_attendance, poll_attendance_replica
from rollbook.jobs.generic import sync_generic_tables
from rollbook.jobs.ingest import ingest_records
from rollbook.jobs.legacy import migrate_legacy_students
from rollbook.jobs.request_log import apply_request_log
from rollbook.jobs.results import sync_results_bundle
from rollbook.jobs.schemas import evolve_schema, upgrade_student_table
from rollbook.jobs.students import delete_students, sync_students
from rollbook.jobs.sync import sync_faculty
from rollbook.jobs.timetable import sync_timetable
from rollbook.sources.catalog import COLLEGE_TABLES
from rollbook.sources.database import latest_release, open_database
from rollbook.sources.releases import publish
from rollbook.sources.scratch import new_scratch_location, get_shared_folder
from tests.support.expected import get_expected_events, pick_columns, iter_raw_records
from tests.support.reading import fit, parse_or_none
from tests.support.tables import assert_same_rows, request, collect_rows, write_database
from tests.support.verify import verify


def test_failed_write_publishes_nothing_and_keeps_previous_release(
    spark, dirty_database, output
):
    database = open_database(spark, dirty_database)
    failing_df = spark.range(1).selectExpr(
        "CAST(raise_error('disk full') AS int) AS id"
    )
    publish(database, output, {"numbers": spark.range(1)})
    with pytest.raises(Exception, match="disk full"):
        publish(database, output, {"numbers": spark.range(2), "others": failing_df})
    assert open_database(spark, output).read("numbers").count() == 1
    publish(database, output, {"numbers": spark.range(3)})
    assert open_database(spark, output).read("numbers").count() == 3


def test_sync_is_idempotent(spark, dirty_database, college, output):
    for source in (dirty_database, dirty_database, output):
        verify("sync_faculty", sync_faculty(spark, source, output), dirty_database)
        assert open_database(spark, output).read("receipts").count() == len(
            college.requests("push/faculty")
        )


def test_sync_publishes_receipts_quarantined_requests_and_events(
    spark, dirty_database, college, output
):
    sync_students(spark, dirty_database, output)
    published = open_database(spark, output)
    receipts = college.run("push/students").journal["receipts"]
    columns = ("request_id", "status", "rows_processed")
    assert_same_rows(
        published.read("receipts").select(*columns),
        [pick_columns(receipt, *columns) for receipt in receipts],
    )
    rejected = [
        pick_columns(receipt, "request_id", "body")
        for receipt in receipts
        if receipt["status"] == "rejected"
    ]
    quarantined_df = published.read("quarantined_requests").filter("reason != ''")
    assert_same_rows(quarantined_df.select("request_id", "body"), rejected)
    assert_same_rows(published.read("events"), get_expected_events(college))


def test_timetable_pushes_extend_subject_catalog(
    spark, dirty_database, college, output
):
    sync_timetable(spark, dirty_database, output)
    college.run("push/timetable_slots")
    assert_same_rows(
        open_database(spark, output).read("subjects"), college.rows("subjects")
    )


def test_invalid_bundle_reports_rejection_reason_and_skipped_tables(
    spark, tmp_path, output
):
    record = {"sbrn": "1", "semester": "1st", "attempt": 1}
    bundle = {
        "results_semester": [record],
        "result_subjects": [{**record, "subject_id": "A"}, record],
        "rooms": [],
    }
    source = write_database(
        tmp_path, api_requests=[request(1, "push_bundle", body=bundle)]
    )
    assert sync_results_bundle(spark, source, output).isEmpty()
    published = open_database(spark, output)
    assert (
        published.read("quarantined_requests").first().reason
        == "result_subjects: record 1: subject_id is required"
    )
    assert collect_rows(published.read("skipped_tables")) == [
        {"request_id": 1, "table_name": "rooms"}
    ]


def test_generic_sync_rejects_unsupported_tables_and_reports_duplicate_department_names(
    spark, tmp_path, output
):
    log = [
        request(n, "push_generic", name, [{"id": 1}])
        for n, name in enumerate(["users", "Rooms", "loans"])
    ]
    log.append(request(5, "push_schema", body={"loans": {"id": "INTEGER"}}))
    log.append(
        request(
            6, "push_generic", "departments", [{"id": n, "name": "CS"} for n in (1, 2)]
        )
    )
    evolve_schema(spark, write_database(tmp_path, api_requests=log), output)
    sync_generic_tables(spark, output, output, tables=["departments"])
    published = open_database(spark, output)
    reasons = dict(
        published.read("quarantined_requests").select("table_name", "reason").collect()
    )
    assert reasons == {
        "users": "table is never synced",
        "Rooms": "unknown table",
        "loans": "table has no key",
    }
    assert tuple(published.read("shared_department_names").first()) == ("CS", 2, 1, 2)
    with pytest.raises(ValueError, match="users"):
        sync_generic_tables(spark, output, tables=["users"])


def test_added_columns_default_to_null_and_persist_after_merge(spark, tmp_path, output):
    manifest = {
        "students": {"Name": "REAL", "position": "integer"},
        "../loans": {"a.b": "BLOB"},
    }
    push = request(
        2,
        "push",
        "students",
        [{"sbrn": "1", "name": "new", "version": 2, "position": 9}],
    )
    log = [request(1, "push_schema", body=manifest), push]
    evolve_schema(
        spark,
        write_database(
            tmp_path, students=[{"sbrn": "1", "version": 1}], api_requests=log
        ),
        output,
    )
    loans_df = open_database(spark, output).read("client/../loans")
    assert loans_df.dtypes == [("a.b", "binary")] and loans_df.isEmpty()
    student = sync_students(spark, output, output).first().asDict()
    assert pick_columns(student, "name", "Name", "position") == {
        "name": "new",
        "Name": None,
        "position": None,
    }


def test_upgrade_backfills_missing_columns_and_preserves_stored_nulls(
    spark, tmp_path, output
):
    table_path = str(tmp_path / "students.parquet")
    spark.sql("SELECT 'old' AS sbrn").write.parquet(table_path)
    spark.sql("SELECT 'newer' AS sbrn, CAST(NULL AS int) AS version").write.parquet(
        table_path, mode="append"
    )
    upgraded_df = upgrade_student_table(
        spark, str(tmp_path), output, upgraded_at="2024-03-10 02:30:00"
    )
    defaults = {
        "academic_status": "REGULAR",
        "last_updated": datetime(2024, 3, 10, 2, 30),
        "name": None,
    }
    expected = [
        {"sbrn": "old", "version": 1, **defaults},
        {"sbrn": "newer", "version": None, **defaults},
    ]
    assert_same_rows(upgraded_df.select(*expected[0]), expected)
    assert_same_rows(upgrade_student_table(spark, output), collect_rows(upgraded_df))


def test_delete_removes_students_and_reports_unmatched_keys(spark, tmp_path, output):
    log = [
        request(request_id, "delete_student", sbrn=sbrn)
        for request_id, sbrn in enumerate(["1", "3"])
    ]
    delete_students(
        spark,
        write_database(
            tmp_path, students=[{"sbrn": "1"}, {"sbrn": "2"}], api_requests=log
        ),
        output,
    )
    published = open_database(spark, output)
    assert [row.sbrn for row in published.read("students").collect()] == ["2"]
    assert [row.sbrn for row in published.read("students_not_found").collect()] == ["3"]


def test_legacy_rows_with_null_keys_are_quarantined_and_counted(
    spark, dirty_database, college, output
):
    migrate_legacy_students(spark, dirty_database, output)
    legacy_rows = [
        row for row in college.data["legacy_rows"] if row["source_table"] == "students"
    ]
    null_key_rows = [
        {**row, "reason": "sbrn is required"}
        for row in legacy_rows
        if row["sbrn"] is None
    ]
    published = open_database(spark, output)
    assert_same_rows(published.read("quarantined_legacy_rows"), null_key_rows)
    assert tuple(published.read("migration_summary").first()) == (
        len(legacy_rows),
        len(null_key_rows),
    )
    last_updated = (
        published.read("students")
        .selectExpr("max(last_updated)")
        .first()[0]
        .replace(tzinfo=UTC)
    )
    assert abs(datetime.now(UTC) - last_updated) < timedelta(minutes=10)


def test_ingested_records_are_cast_to_table_schema(
    spark, dirty_database, college, output
):
    ingest_records(spark, dirty_database, output)
    published = open_database(spark, output)
    for name, table in COLLEGE_TABLES.items():
        expected = [
            pick_columns(metadata, "request_id", "position")
            | {
                column: parse_or_none(fit, record.get(column), dtype)
                for column, dtype in table.columns.items()
            }
            for metadata, record in iter_raw_records(
                college, f"push/{name}", f"push_generic/{name}"
            )
        ]
        assert_same_rows(published.read(f"{name}_records"), expected)
    assert not published.read("quarantined_requests").isEmpty()


def test_consolidated_attendance_is_partitioned_by_week(
    spark, dirty_database, college, output
):
    dates = {
        row.class_date
        for row in consolidate_attendance(spark, dirty_database, output).collect()
    }
    partition_dirs = {
        path.name for path in Path(output).glob("*/attendance_daily/segment=*")
    }
    assert partition_dirs == {
        f"segment={day - timedelta(day.weekday())}" for day in dates
    }
    rejected = [
        sheet
        for sheet in college.receive(college.sheets()).journal["sheets"]
        if sheet["status"] != "saved"
    ]
    assert_same_rows(open_database(spark, output).read("quarantined_sheets"), rejected)


def test_polling_resumes_from_saved_cursor(spark, dirty_database, output):
    for cutoff in ("2024-03-02", "2024-03-01", None):
        replica_df = poll_attendance_replica(spark, dirty_database, output, cutoff)
    verify("poll_attendance_replica", replica_df, dirty_database)


def test_job_does_not_inherit_logs_or_resume_from_another_job(
    spark, dirty_database, output
):
    sync_faculty(spark, dirty_database, output)
    delete_students(spark, output, output)
    assert "receipts" not in open_database(spark, output).datasets
    with pytest.raises(ValueError, match="another job"):
        apply_request_log(spark, dirty_database, output)


def test_request_log_can_be_applied_incrementally(
    spark, configure, dirty_database, college, output
):
    apply_request_log(spark, dirty_database, output, until="2024-03-03 12:00:00")
    assert (
        latest_release(spark, output).progress["last_request_id"]
        < college.requests()[-1]["request_id"]
    )
    configure({"spark.rollbook.smallInput.bytesPerCore": 0})
    apply_request_log(spark, dirty_database, output)
    published = open_database(spark, output)
    college.run_with_sheets()
    for name in COLLEGE_TABLES:
        assert_same_rows(published.read(name), college.rows(name))
    assert_same_rows(published.read("events"), get_expected_events(college))


def test_scratch_location_is_under_shared_folder(spark):
    assert (
        new_scratch_location(spark, "test")
        .removeprefix("file:")
        .startswith(get_shared_folder(spark).removeprefix("file:"))
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_shared_folder(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "/shared"}, sparkContext=context
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_cli_publishes_report(spark, configure, dirty_database, output):
    configure({"spark.sql.session.timeZone": "UTC"})
    main(["absence_streaks", dirty_database, output, "--min-days", "3"])
    verify(
        "absence_streaks",
        open_database(spark, output).read("absence_streaks"),
        dirty_database,
    )


def test_cli_parses_command_options():
    def parse_command(command, *options):
        return build_parser().parse_args([command, "in", "out", *options])

    assert parse_command("student_changes").since is None
    cursors = parse_command(
        "changes_since", "--cursors", "faculty=2024-03-01", "rooms"
    ).cursors
    assert cursors == {"faculty": "2024-03-01", "rooms": None}
    assert parse_command("evolve_schema", "--keys", "loans=sbrn,book").keys == {
        "loans": ["sbrn", "book"]
    }
    assert parse_command(
        "sync_generic_tables", "--tables", "faculty", "rooms"
    ).tables == ["faculty", "rooms"]
    assert parse_command("monthly_attendance", "--month", "2").month == 2
    assert parse_command("stream_changes", "--poll-seconds", "0.5").poll_seconds == 0.5
