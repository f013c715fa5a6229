"""Tests that schema evolution handles any valid manifest and that client-created tables accept keys and rows."""

import json

import pytest

from rollbook.jobs.exports import all_table_changes, export_json
from rollbook.jobs.generic import sync_client_tables, sync_generic_tables
from rollbook.jobs.request_log import apply_request_log
from rollbook.jobs.schemas import evolve_schema
from rollbook.session import SESSION_SETTINGS
from rollbook.sources.database import dataset_name, open_database
from tests.support.college import ReferenceDatabase
from tests.support.expected import EXPECTED
from tests.support.streams import make_attendance_push
from tests.support.tables import (
    assert_same_rows,
    read_database,
    request,
    write_database,
)


def test_tables_with_arbitrary_names_are_created_and_exported(spark, tmp_path, output):
    names = [
        "छात्र" * 10,
        "छात्र" * 11,
        "x" * 400,
        "_hidden",
        "Loans",
        "loans",
        "a=b/*",
    ]
    manifest = request(
        1, "push_schema", body={name: {"id": "INTEGER"} for name in names}
    )
    assert evolve_schema(
        spark, write_database(tmp_path, api_requests=[manifest]), output
    ).count() == len(names)
    assert set(names) < {row.table_name for row in export_json(spark, output).collect()}
    all_table_changes(spark, output, output)
    assert set(names) < {
        row.table_name
        for row in open_database(spark, output).read("feed_summary").collect()
    }


def test_all_added_columns_are_reported_for_very_wide_schema(spark, tmp_path, output):
    manifest = request(
        1, "push_schema", body={"holidays": {f"c{i}": "TEXT" for i in range(100_001)}}
    )
    assert (
        evolve_schema(
            spark, write_database(tmp_path, api_requests=[manifest]), output
        ).count()
        == 100_001
    )
    assert len(open_database(spark, output).tables["holidays"].columns) == 100_003


@pytest.mark.parametrize("job", [sync_generic_tables, apply_request_log])
def test_client_table_with_primary_key_accepts_generic_pushes(
    spark, tmp_path, output, job
):
    name = "it's lent"
    columns = {"book.id": "INTEGER", "position": "TEXT", "version": "BLOB"}
    log = [
        request(1, "push_schema", body={name: columns}),
        request(
            2,
            "push_generic",
            name,
            [{"book.id": 1, "position": "shelf"}, {"book.id": 2}],
        ),
        request(3, "push_generic", name, [{"book.id": 1, "position": "out"}]),
        request(4, "push_generic", name, [{"position": "without a key"}]),
    ]
    evolved_path = str(tmp_path / "evolved")
    evolve_schema(
        spark,
        write_database(tmp_path, api_requests=log),
        evolved_path,
        keys={name: ["book.id"]},
    )
    job(spark, evolved_path, output).collect()
    expected = [
        {"book.id": 1, "position": "out", "version": None},
        {"book.id": 2, "position": None, "version": None},
    ]
    published = open_database(spark, output)
    assert_same_rows(published.read(dataset_name(name)), expected)
    assert published.tables[name].key == ("book.id",)
    assert [
        row.request_id for row in published.read("quarantined_requests").collect()
    ] == [4]


def test_pushes_use_client_table_schema_as_of_request_time(spark, tmp_path, output):
    loan = {"sbrn": "1", "book": "07"}
    pushes = [
        ("loans", [loan]),
        (
            None,
            {
                "loans": {"sbrn": "TEXT", "note": "TEXT"},
                "users": {"id": "TEXT"},
                "notices": {"id": "TEXT"},
            },
        ),
        ("loans", [loan]),
        (None, {"loans": {"book": "INTEGER"}, "tags": {"id": "TEXT"}}),
        (
            "loans",
            [{**loan, "note": "torn", "fine": "ignored"}, {"sbrn": "2", "book": 7}],
        ),
        (None, {"loans": {"fine": "REAL", "Note": "BLOB"}}),
        ("loans", [{"sbrn": 1, "book": 7, "fine": 2.5}]),
        ("loans", [{**loan, "fine": "no number"}]),
        ("tags", [{"id": "a"}, {"id": "a"}]),
        ("users", [{"id": "a"}]),
        ("notices", [{"id": "a"}]),
    ]
    log = [
        request(n, "push_generic" if name else "push_schema", name, body)
        for n, (name, body) in enumerate(pushes)
    ]
    source = write_database(tmp_path, api_requests=log)
    keys = {
        "loans": ["sbrn", "book"],
        "tags": ["id"],
        "users": ["id"],
        "notices": ["never_added"],
        "absent": ["id"],
    }
    result_df = sync_client_tables(spark, source, output, keys)
    assert result_df.count() == 4
    assert_same_rows(
        result_df,
        EXPECTED["sync_client_tables"](ReferenceDatabase(read_database(source)), keys),
    )

    published = open_database(spark, output)
    assert (
        published.tables["loans"].key == ("sbrn", "book")
        and published.tables["loans"].columns["fine"] == "double"
    )
    assert sorted(row.origin_id for row in published.read("events").collect()) == [
        4,
        6,
        8,
    ]
    assert dict(
        published.read("quarantined_requests").select("request_id", "reason").collect()
    ) == {
        0: "unknown table",
        2: "table has no key",
        7: "record 0: fine does not fit its column",
        9: "table is never synced",
        10: "table has no key",
    }


@pytest.mark.parametrize(
    "keys",
    [
        {"loans": ["nothing"]},
        {"loans": []},
        {"unknown": ["id"]},
        {"students": ["name"]},
    ],
)
def test_invalid_or_changed_primary_key_is_rejected(spark, tmp_path, keys):
    source = write_database(
        tmp_path,
        api_requests=[request(1, "push_schema", body={"loans": {"id": "INTEGER"}})],
    )
    with pytest.raises(ValueError, match="key"):
        evolve_schema(spark, source, keys=keys)


def test_column_name_collisions_are_handled_without_modifying_caller_session(
    spark, tmp_path, output
):
    caller_session = spark.newSession()
    for name in SESSION_SETTINGS:
        caller_session.conf.unset(name)
    original_conf = caller_session.conf.getAll
    manifest = {
        "rooms": {"Room_Id": "TEXT", "version": "BLOB"},
        "attendance_daily": {"segment": "INTEGER"},
    }
    rooms = '[{"room_id": "a", "Room_Id": "x", "Room_Id": "b"}]'
    log = [
        request(1, "push_schema", body=manifest),
        request(2, "push_generic", "rooms", rooms),
    ]
    source = write_database(
        tmp_path, api_requests=[*log, make_attendance_push(3, "2024-02-06")]
    )
    apply_request_log(caller_session, source, output).collect()
    records = [
        json.loads(row.record)
        for row in all_table_changes(caller_session, output)
        .orderBy("table_name")
        .collect()
    ]
    assert (records[0]["segment"], records[1]["room_id"], records[1]["Room_Id"]) == (
        None,
        "a",
        "b",
    )
    assert caller_session.conf.getAll == original_conf
