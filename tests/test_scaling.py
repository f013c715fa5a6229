"""Tests that batches avoid full-table shuffles and that task count, not task size, grows with the input."""

import gzip
import json
import re
from datetime import date, datetime
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from rollbook.operators.intervals import interval_join
from rollbook.operators.merge import split_affected_rows
from rollbook.plans.sheets import SHEETS_PER_FILE, stage_sheets
from rollbook.session import prepare_session
from rollbook.sources.catalog import ATTENDANCE, REQUESTS, SHEETS
from tests.support.streams import CLASS, MARK, SLOT, sheet
from tests.support.tables import request, write_database
from tests.support.verify import QUERIES, verify

STUDENT_IDS = [str(i) for i in range(20)]
STORED_MARKS = [
    {**MARK, "sbrn": sbrn, "subject_id": subject, "subject": subject}
    | {"class_date": date(2024, 2, day), "last_updated": datetime(2024, 2, day)}
    for sbrn in STUDENT_IDS
    for subject, days in {
        "art": (6, 13),
        "law": range(1, 30),
        "music": range(1, 30),
    }.items()
    for day in days
]
VARIANT_MARK = {**STORED_MARKS[0], "section": "A ", "attended": 1}
JOBS_WITHOUT_ATTENDANCE_SHUFFLE = [
    "point_in_time_lookups",
    "stream_changes",
    "poll_attendance_replica",
    "stream_mark_attendance",
    "consolidate_attendance",
    "stream_upsert_attendance",
    "sync_attendance",
    "mark_attendance",
    "apply_request_log",
    "collapse_attendance_variants",
    "attendance_push_effects",
]
JOB_LARGE_TABLE_PAIRS = [
    ("poll_attendance_replica", ATTENDANCE.name),
    ("poll_attendance_replica", REQUESTS.name),
    ("stream_mark_attendance", ATTENDANCE.name),
    ("stream_mark_attendance", SHEETS.name),
    ("stream_upsert_attendance", ATTENDANCE.name),
    ("stream_upsert_attendance", REQUESTS.name),
    ("stream_changes", REQUESTS.name),
    ("sync_attendance", ATTENDANCE.name),
    ("sync_attendance", REQUESTS.name),
    ("mark_attendance", ATTENDANCE.name),
    ("mark_attendance", SHEETS.name),
    ("consolidate_attendance", SHEETS.name),
    ("attendance_push_effects", ATTENDANCE.name),
    ("attendance_push_effects", REQUESTS.name),
]


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Create a database of many synthetic marks, with a push and two sheets that update two lessons and insert two."""
    correction = {**MARK, "attended": 1, "last_updated": "2024-03-01T00:00:00"}
    pushed_marks = [
        {**correction, "sbrn": sbrn, "class_date": f"2024-02-{day}"}
        for sbrn in STUDENT_IDS
        for day in ("06", "20")
    ]
    report_params = {
        "department": "CS",
        "semester": "1st",
        "subject": "art",
        "month": 2,
        "year": 2024,
    }
    sheet_entries = [{"sbrn": sbrn, "present": True} for sbrn in STUDENT_IDS]
    return write_database(
        tmp_path_factory.mktemp("marks"),
        students=[{"sbrn": sbrn, "department": "CS", **CLASS} for sbrn in STUDENT_IDS],
        timetable_slots=[SLOT],
        attendance_daily=[*STORED_MARKS, VARIANT_MARK],
        attendance_sheets=[
            {**sheet(day, f"2024-02-{day}"), "attendance": sheet_entries}
            for day in (13, 27)
        ],
        api_requests=[
            request(1, "monthly_attendance", **report_params),
            request(2, "push", ATTENDANCE.name, pushed_marks),
            request(30, "monthly_attendance", **report_params),
        ],
    )


def iter_student_shuffle_row_counts(df):
    """Execute ``df`` and yield the row count of each shuffle whose schema includes the student ID (``sbrn``)."""
    df._jdf.collectAsList()
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        name, children = node.nodeName(), node.children()
        stack += [children.apply(i) for i in range(children.size())]
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        elif name == "Exchange" and "sbrn" in node.schema().catalogString():
            yield node.metrics().apply("shuffleRecordsWritten").value()


@pytest.mark.parametrize("name", JOBS_WITHOUT_ATTENDANCE_SHUFFLE)
def test_batch_too_large_to_broadcast_avoids_full_table_shuffle(
    spark, as_if_large, configure, monkeypatch, source, name
):
    configure(
        {
            "spark.rollbook.broadcastKeys.maxRows": len(STUDENT_IDS),
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    shuffle_row_counts = []
    original_write = DataFrameWriter.parquet

    def count_shuffled_rows_and_write(writer, *args, **kwargs):
        if any(
            path.endswith(f"{ATTENDANCE.name}.parquet")
            for path in writer._df.inputFiles()
        ):
            shuffle_row_counts.extend(iter_student_shuffle_row_counts(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_shuffled_rows_and_write)
    result_df = QUERIES[name](spark, source)
    assert (
        0
        < max([*shuffle_row_counts, *iter_student_shuffle_row_counts(result_df)])
        < len(STORED_MARKS) / 5
    )
    assert verify(name, result_df, source)


@pytest.mark.parametrize("key", [["lesson"], ["pupil", "lesson"]])
def test_split_affected_rows_has_no_false_negatives_and_preserves_all_rows(
    spark, as_if_large, configure, key
):
    configure({"spark.rollbook.broadcastKeys.maxRows": 200})
    stored_df = spark.range(10_000).selectExpr(
        "id % 2 AS pupil", "nullif(id DIV 2, 1) AS lesson"
    )
    updates_df = stored_df.filter("lesson % 10 = 0")
    affected_df, unaffected_df = split_affected_rows(stored_df, updates_df, key)
    assert updates_df.exceptAll(affected_df).isEmpty() and affected_df.count() < 1200
    assert sorted(affected_df.union(unaffected_df).collect(), key=str) == sorted(
        stored_df.collect(), key=str
    )


@pytest.mark.parametrize("origin", [-5, 3])
def test_interval_join_is_independent_of_origin(spark, origin):
    points_df = spark.range(-5, 12).toDF("point")
    intervals_df = (
        points_df.toDF("first")
        .crossJoin(points_df.toDF("last"))
        .filter("first <= last")
    )
    actual_df = interval_join(
        points_df.selectExpr("0 AS key", "*"),
        intervals_df.selectExpr("0 AS key", "*"),
        ["key"],
        origin,
    )
    expected_df = points_df.crossJoin(intervals_df).filter(
        "point BETWEEN first AND last"
    )
    assert sorted(actual_df.select(*expected_df.columns).collect()) == sorted(
        expected_df.collect()
    )


@pytest.mark.parametrize(
    ("given", "used"), [("128MB", "16777216"), ("1g", "16777216"), ("64k", "64k")]
)
def test_partition_size_settings_are_capped_but_never_raised(spark, given, used):
    caller_session = spark.newSession()
    for setting in (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    ):
        caller_session.conf.set(setting, given)
        assert (
            prepare_session(caller_session).conf.get(setting),
            caller_session.conf.get(setting),
        ) == (used, given)


def test_large_export_is_gzipped(spark, configure, source, output):
    configure({"spark.rollbook.plainExport.maxBytes": 1000})
    verify("export_json", QUERIES["export_json"](spark, source, output), source)
    assert all(
        part.name.endswith(".json.gz") for part in Path(output).glob("*/*_feed/part-*")
    )
    compressed = b"".join(
        part.read_bytes()
        for part in Path(output).glob("*/attendance_daily_feed/part-*")
    )
    text = gzip.decompress(compressed)
    assert [list(json.loads(line)) for line in text.splitlines()] == [
        list(ATTENDANCE.columns)
    ] * (len(STORED_MARKS) + 1)
    assert len(compressed) < len(text) / 10


@pytest.mark.parametrize("name", ["off_schedule_marks", "monthly_register"])
def test_report_shuffle_partitions_scale_with_table_size(
    spark, configure, capsys, source, name
):
    table_bytes = Path(source, f"{ATTENDANCE.name}.parquet").stat().st_size
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    for num_partitions in (8, 16):
        configure(
            {"spark.rollbook.shuffle.bytesPerPartition": table_bytes // num_partitions}
        )
        report_df = QUERIES[name](spark, source)
        report_df.explain()
        assert set(
            re.findall(r"hashpartitioning\(.*, (\d+)\)", capsys.readouterr().out)
        ) == {str(num_partitions)}
    assert verify(name, report_df, source)


def create_skewed_database(folder, large_table):
    """Create a synthetic single-lesson database with many students in ``large_table`` and one in the other tables."""

    def generate_student_ids(table):
        return [
            sha256(str(i).encode()).hexdigest()
            for i in range(1000 if table == large_table else 1)
        ]

    pushed_mark = {
        **MARK,
        "class_date": "2024-02-06",
        "attended": 1,
        "last_updated": "2024-03-01T00:00:00",
    }
    sheet_entries = [
        {"sbrn": sbrn, "present": True} for sbrn in generate_student_ids(SHEETS.name)
    ]
    return write_database(
        folder,
        timetable_slots=[SLOT],
        attendance_daily=[
            {**STORED_MARKS[0], "sbrn": sbrn}
            for sbrn in generate_student_ids(ATTENDANCE.name)
        ],
        attendance_sheets=[{**sheet(1, "2024-02-06"), "attendance": sheet_entries}],
        api_requests=[
            request(
                1,
                "push",
                ATTENDANCE.name,
                [
                    pushed_mark | {"sbrn": sbrn}
                    for sbrn in generate_student_ids(REQUESTS.name)
                ],
            )
        ],
    )


@pytest.fixture
def written(monkeypatch):
    """Capture the physical plan of each DataFrame written to Parquet."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.mark.parametrize(("name", "large"), JOB_LARGE_TABLE_PAIRS)
def test_attendance_shuffle_partitions_scale_with_largest_input(
    spark, configure, written, tmp_path, name, large
):
    folder = create_skewed_database(tmp_path, large)
    configure(
        {
            "spark.rollbook.shuffle.bytesPerPartition": Path(folder, f"{large}.parquet")
            .stat()
            .st_size
            // 16
        }
    )
    result_df = QUERIES[name](spark, folder)
    plans = "".join(
        [*written, result_df._jdf.queryExecution().executedPlan().toString()]
    )
    key_pattern = "sbrn|sheet_id" if large == SHEETS.name else "sbrn"
    assert (
        min(
            map(
                int,
                re.findall(rf"hashpartitioning\((?:{key_pattern})#.*, (\d+)\)", plans),
            )
        )
        >= 12
    )
    assert verify(name, result_df, folder)


def get_compression_codecs(files):
    footers = [pq.read_metadata(path) for path in files]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_replica_uses_zstd_compression(spark, source, output):
    QUERIES["poll_attendance_replica"](spark, source, output)
    assert get_compression_codecs(Path(output).glob("*/attendance_replica/part-*")) == {
        "ZSTD"
    }


def test_weekly_attendance_segments_use_zstd_compression(spark, source, output):
    QUERIES["stream_upsert_attendance"](spark, source, output)
    assert get_compression_codecs(
        Path(output).glob("*/attendance_daily/segment=*/part-*")
    ) == {"ZSTD"}


def test_staging_limits_sheets_per_partition(spark):
    staged_df = stage_sheets(
        spark.range(40 * SHEETS_PER_FILE, numPartitions=1).toDF("sheet_id")
    )
    partition_sizes = [
        row["count"]
        for row in staged_df.selectExpr("spark_partition_id() task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert (
        sum(partition_sizes) == 40 * SHEETS_PER_FILE
        and max(partition_sizes) <= 4 * SHEETS_PER_FILE
    )
