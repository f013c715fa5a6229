"""Brute-force expected results for each command. Each ``EXPECTED`` function takes a fresh ``ReferenceDatabase``."""

import re
from collections import Counter, defaultdict
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Context, Decimal

from rollbook.jobs.past_lookups import RESPONSE_COLUMNS
from rollbook.scheduled import CLIENT_TABLE_KEYS
from rollbook.sources.catalog import COLLEGE_TABLES, OPTIONAL_TABLES, STORED_TABLES
from tests.support.answers import ReferenceLookups
from tests.support.college import ReferenceDatabase, fold, get_row_key
from tests.support.reading import (
    DATE_PATTERN,
    NUMERIC_FIELDS,
    TIMESTAMP_PATTERN,
    fit,
    objects,
    parse_or_none,
    parse,
)
from tests.support.tables import BASE_TIMESTAMP

EXPECTED = {}
STUDENT_WRITES = ("push/students", "push_generic/students", "delete_student")
RESULT_PUSHES = ("push/result_subjects", "push/results_semester")
ATTENDANCE_PUSHES = "push/attendance_daily"
MASTER_TABLES = (
    "faculty",
    "subjects",
    "semester_dates",
    "holidays",
    *(table.name for table in OPTIONAL_TABLES),
)


def expects(function):
    EXPECTED[function.__name__] = function
    return function


def pick_columns(row, *names):
    return {name: row.get(name) for name in names}


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def _expect_table_after(table_name, *routes):
    return lambda college: college.run(*routes).rows(table_name)


def _expect_results_after(*routes):
    def union_result_tables(college):
        college.run(*routes)
        default_row = {
            **{
                c: None for name in NUMERIC_FIELDS for c in COLLEGE_TABLES[name].columns
            },
            "subject_id": "",
        }
        return [
            {**default_row, **row, "table_name": name}
            for name in NUMERIC_FIELDS
            for row in college.rows(name)
        ]

    return union_result_tables


@expects
def mark_attendance(college):
    return college.receive(college.sheets()).rows("attendance_daily")


EXPECTED.update(
    sync_students=_expect_table_after("students", "push/students"),
    sync_faculty=_expect_table_after("faculty", "push/faculty"),
    sync_timetable=_expect_table_after("timetable_slots", "push/timetable_slots"),
    sync_attendance=_expect_table_after("attendance_daily", ATTENDANCE_PUSHES),
    sync_result_subjects=_expect_table_after("result_subjects", *RESULT_PUSHES),
    sync_results_semester=_expect_table_after("results_semester", *RESULT_PUSHES),
    sync_results_bundle=_expect_results_after("push_bundle"),
    sync_generic_students=_expect_table_after("students", "push_generic/students"),
    replay_students=_expect_table_after("students", *STUDENT_WRITES),
    replay_timetable=_expect_table_after(
        "timetable_slots", "push/timetable_slots", "reset_timetable"
    ),
    replay_results=_expect_results_after("push_bundle", *RESULT_PUSHES),
    stream_upsert_attendance=_expect_table_after("attendance_daily", ATTENDANCE_PUSHES),
    stream_upsert_students=_expect_table_after("students", *STUDENT_WRITES),
    stream_mark_attendance=mark_attendance,
    evolve_schema=lambda college: college.run("push_schema").journal["columns"],
    resolve_status=lambda college: college.run("push_generic/students").journal[
        "statuses"
    ],
)


def _as_text(value):
    if isinstance(value, datetime):
        return value.isoformat(timespec="microseconds")
    if isinstance(value, float):
        return str(
            Decimal(repr(value)).quantize(
                Decimal("0.01"), ROUND_HALF_UP, Context(prec=400)
            )
        )
    return (
        None
        if value is None
        else value.decode() if isinstance(value, bytes) else str(value)
    )


@expects
def sync_generic_tables(college):
    college.run(*(f"push_generic/{name}" for name in MASTER_TABLES))
    upserted_keys = set()
    for receipt in college.journal["receipts"]:
        table = COLLEGE_TABLES[receipt["table_name"]]
        for record in parse(receipt["body"]) if receipt["status"] == "accepted" else ():
            upserted_keys.add(
                (
                    table.name,
                    tuple(
                        fit(record[column], table.columns[column])
                        for column in table.key
                    ),
                )
            )
    return [
        {
            "table_name": name,
            "row_key": list(map(str, key)),
            "column_name": column,
            "value": _as_text(value),
        }
        for name, key in upserted_keys
        for column, value in college.tables[name][key].items()
        if column not in COLLEGE_TABLES[name].key
    ]


def _max_last_updated(rows):
    return max(
        (row["last_updated"] for row in rows if row.get("last_updated")), default=None
    )


@expects
def apply_request_log(college):
    college.run_with_sheets()
    tables = {name: college.rows(name) for name in college.tables if name != "users"}
    return [
        {
            "table_name": name,
            "record_count": len(r),
            "latest_sync": _max_last_updated(r),
        }
        for name, r in tables.items()
    ]


@expects
def consolidate_attendance(college):
    writes = [
        w
        for w in college.run_with_sheets(ATTENDANCE_PUSHES).journal["attendance_daily"]
        if w["after"]
    ]
    origins = {
        get_row_key("attendance_daily", w["row"]): (
            "push" if "route" in w["source"] else "sheet"
        )
        for w in writes
    }
    return [
        {**row, "origin": origins.get(key, "stored")}
        for key, row in college.tables["attendance_daily"].items()
    ]


@expects
def poll_attendance_replica(college):
    source = college.tables["attendance_daily"]
    replica, cursor = dict(source), _max_last_updated(source.values())
    for _, pushes in sorted(
        group_rows(
            college.requests(ATTENDANCE_PUSHES), lambda r: r["received_at"].date()
        ).items()
    ):
        college.receive(pushes)
        updates = {
            key: row
            for key, row in source.items()
            if not cursor or (row["last_updated"] or cursor) > cursor
        }
        replica.update(updates)
        cursor = _max_last_updated(updates.values()) or cursor
    return [{**row, "in_sync": row == source[key]} for key, row in replica.items()]


def wire_row(row):
    return {
        name: value.isoformat() if isinstance(value, date) else value
        for name, value in row.items()
    }


@expects
def export_json(college):
    for table in STORED_TABLES:
        rows = college.data[table.name]
        values = [value for row in rows for value in row.values()]
        yield {
            "table_name": table.name,
            "records": len(rows),
            "null_values": values.count(None),
            "fractional_stamps": sum(
                isinstance(value, datetime) and value.microsecond > 0
                for value in values
            ),
            "latest_sync": _max_last_updated(rows)
            and _max_last_updated(rows).isoformat(),
        }


def _cursor(since):
    if not re.fullmatch(
        f"{DATE_PATTERN}|{TIMESTAMP_PATTERN}(Z|[+-][0-9]{{2}}:[0-5][0-9])?", since
    ):
        raise ValueError(since)
    timestamp = datetime.fromisoformat(since)
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


@expects
def feed_cursor(college):
    timestamp_counts = {
        name: Counter(row.get("last_updated") for row in college.data[name])
        for name in COLLEGE_TABLES
    }
    incremental_tables = {
        name
        for name, table in COLLEGE_TABLES.items()
        if "last_updated" in table.columns
    }
    for pull in college.requests("pull", "pull_all"):
        table_names = (
            set(COLLEGE_TABLES) if pull["route"] == "pull_all" else {pull["table_name"]}
        )
        since = (pull["params"] or {}).get("since")
        cursor = since and parse_or_none(_cursor, since)
        response = {
            "request_id": pull["request_id"],
            "record_count": None,
            "latest_sync": None,
        }
        if table_names - set(COLLEGE_TABLES):
            yield {**response, "status": "invalid_table"}
        elif since and not cursor and table_names & incremental_tables:
            yield {**response, "status": "invalid_since"}
        else:
            counts = [
                (name, ts, count)
                for name in table_names
                for ts, count in timestamp_counts[name].items()
            ]
            matched = [
                (ts, count)
                for name, ts, count in counts
                if not cursor or name not in incremental_tables or ts and ts > cursor
            ]
            latest = max((ts for ts, _ in matched if ts), default=None)
            yield {
                **response,
                "status": "success",
                "record_count": sum(n for _, n in matched),
                "latest_sync": latest,
            }


def iter_raw_records(college, *routes):
    for request in college.requests(*routes):
        for position, record in enumerate(
            parse_or_none(objects, parse(request["body"])) or ()
        ):
            yield {**request, "position": position}, record


@expects
def ingest_records(college):
    schema = {"sbrn": "string", "version": "int", "last_updated": "timestamp_ntz"}
    for metadata, record in iter_raw_records(college, "push", "push_generic"):
        yield {
            **pick_columns(metadata, "request_id", "position", "table_name"),
            "field_names": sorted(record),
            "null_fields": sorted(
                name for name, value in record.items() if value is None
            ),
            **{
                name: parse_or_none(fit, record.get(name), data_type)
                for name, data_type in schema.items()
            },
        }


@expects
def clean_results(college):
    for metadata, record in iter_raw_records(college, *RESULT_PUSHES):
        for name in NUMERIC_FIELDS[metadata["table_name"]]:
            value = parse_or_none(fit, record.get(name), "double")
            state = (
                "missing"
                if record.get(name) is None
                else "unparseable" if value is None else "ok"
            )
            yield {
                **pick_columns(metadata, "request_id", "position"),
                "field_name": name,
                "state": state,
                "value": value,
            }


@expects
def schema_drift(college):
    by_table = group_rows(
        iter_raw_records(college, "push", "push_generic"),
        lambda pair: pair[0]["table_name"],
    )
    for name, table in COLLEGE_TABLES.items():
        for field in {field for _, record in by_table[name] for field in record}:
            occurrences = [
                (metadata, record[field])
                for metadata, record in by_table[name]
                if field in record
            ]
            yield {
                "table_name": name,
                "field_name": field,
                "is_column": field in table.columns,
                "present": len(occurrences),
                "null_count": sum(value is None for _, value in occurrences),
                "absent": len(by_table[name]) - len(occurrences),
                "client_count": len(
                    {metadata["client_id"] for metadata, _ in occurrences} - {None}
                ),
                "first_seen": min(
                    metadata["received_at"] for metadata, _ in occurrences
                ),
            }


def _get_record_position(write):
    return {"request_id": write["source"]["request_id"], "position": write["position"]}


def _get_pushed_student(write, *excluded_columns):
    return {
        c: v
        for c, v in write["row"].items()
        if c not in ("sync_pending", "status_locked", *excluded_columns)
    }


@expects
def normalize_students(college):
    return [
        {**_get_record_position(write), **_get_pushed_student(write)}
        for write in college.run("push/students").journal["students"]
    ]


@expects
def drop_stale_students(college):
    records = normalize_students(college)
    fresh_positions = {
        receipt["request_id"]: receipt["fresh"]
        for receipt in college.journal["receipts"]
    }
    return [
        record
        for record in records
        if record["position"] in fresh_positions[record["request_id"]]
    ]


@expects
def normalize_timetable(college):
    payload_columns = [
        column
        for column in college.columns["timetable_slots"]
        if column not in ("id", "sync_pending")
    ]
    writes = college.run("push/timetable_slots").journal["timetable_slots"]
    return [
        {**_get_record_position(write), **pick_columns(write["row"], *payload_columns)}
        for write in writes
    ]


@expects
def student_version_conflicts(college):
    writes = college.run("push/students").journal["students"]
    for (sbrn, version), group in group_rows(
        writes, lambda w: (w["row"]["sbrn"], w["row"]["version"])
    ).items():
        payloads = [_get_pushed_student(write, "last_updated") for write in group]
        differing_columns = sorted(
            column
            for column in payloads[0]
            if len({payload[column] for payload in payloads}) > 1
        )
        if differing_columns:
            yield {
                "sbrn": sbrn,
                "version": version,
                "variants": len({tuple(payload.values()) for payload in payloads}),
                "records": len(group),
                "client_count": len(
                    {write["source"]["client_id"] for write in group} - {None}
                ),
                "differing_columns": differing_columns,
                "first_request_id": group[0]["source"]["request_id"],
                "last_request_id": group[-1]["source"]["request_id"],
            }


@expects
def student_history(college):
    revisions = [({}, row) for row in college.data["students"]]
    revisions += [
        (w["source"], w["after"])
        for w in college.run("push/students").journal["students"]
        if w["after"]
    ]
    for history in group_rows(revisions, lambda pair: pair[1]["sbrn"]).values():
        for revision, (source, row) in enumerate(history, 1):
            yield {
                **pick_columns(
                    row,
                    "sbrn",
                    "name",
                    "department",
                    "semester",
                    "section",
                    "academic_status",
                ),
                **pick_columns(row, "version", "is_deleted"),
                "revision": revision,
                "request_id": source.get("request_id"),
                "valid_from": source.get("received_at"),
                "valid_to": (
                    history[revision][0]["received_at"]
                    if revision < len(history)
                    else None
                ),
            }


@expects
def student_snapshot_diff(college):
    before = dict(college.tables["students"])
    after = college.run(*STUDENT_WRITES).tables["students"]
    for key in before.keys() | after.keys():
        old, new = before.get(key), after.get(key)
        if old != new:
            yield {
                "sbrn": key[0],
                "change_type": (
                    "updated" if old and new else "inserted" if new else "deleted"
                ),
                "changed_columns": (
                    sorted(c for c in old if old[c] != new[c]) if old and new else []
                ),
                "in_feed": bool(
                    new and new["last_updated"] and new["last_updated"] > BASE_TIMESTAMP
                ),
            }


@expects
def conform_columns(college):
    receipts = college.run("push_generic").journal["receipts"]
    return [
        pick_columns(
            r, "request_id", "table_name", "status", "push_columns", "record_count"
        )
        for r in receipts
    ]


@expects
def batch_summary(college):
    college.run(
        "push/faculty", "push/timetable_slots", ATTENDANCE_PUSHES, *RESULT_PUSHES
    )
    return [
        pick_columns(r, "request_id", "table_name", "status", "rows_processed")
        for r in college.journal["receipts"]
    ]


@expects
def student_batch_summary(college):
    receipts = college.run("push/students").journal["receipts"]
    return [
        pick_columns(receipt, "request_id", "status", "rows_processed", "rows_stale")
        for receipt in receipts
    ]


def get_expected_events(college):
    """Yield the expected ``table_updated`` events for the requests and sheets ``college`` has processed."""
    event_tables = ("students", "timetable_slots", "attendance_daily")
    for r in college.journal["receipts"]:
        if r["status"] == "accepted" or (
            r["status"] == "success" and r["table_name"] in event_tables
        ):
            origin = {
                "origin": "request",
                "origin_id": r["request_id"],
                "event_time": r["received_at"],
            }
            yield {**origin, "event": "table_updated", "table_name": r["table_name"]}
    for sheet in college.journal["sheets"]:
        if sheet["status"] == "saved":
            origin = {
                "origin": "sheet",
                "origin_id": sheet["sheet_id"],
                "event_time": sheet["submitted_at"],
            }
            yield {**origin, "event": "table_updated", "table_name": "attendance_daily"}


@expects
def stream_table_updates(college):
    college.receive(college.sheets()).run("push")
    return [
        *get_expected_events(college),
        *get_expected_events(ReferenceDatabase(college.data).run("push_generic")),
    ]


@expects
def attendance_push_effects(college):
    def classify_write(write):
        if write["before"] is None:
            return "inserted"
        if write["after"] is None:
            return "ignored" if write["before"]["last_updated"] else "frozen"
        return (
            "restamped"
            if write["after"]["attended"] == write["before"]["attended"]
            else "corrected"
        )

    writes = college.run(ATTENDANCE_PUSHES).journal["attendance_daily"]
    zero_counts = dict.fromkeys(
        ("inserted", "corrected", "restamped", "frozen", "ignored"), 0
    )
    for batch in group_rows(
        writes, lambda write: write["source"]["request_id"]
    ).values():
        yield {
            **pick_columns(batch[0]["source"], "request_id", "client_id"),
            **zero_counts,
            **Counter(map(classify_write, batch)),
        }


@expects
def stream_changes(college):
    for write in college.run(ATTENDANCE_PUSHES).journal["attendance_daily"]:
        if write["after"]:
            before = write["before"]
            previous = before and before["attended"]
            change = {
                "change_type": "update" if before else "insert",
                "previous_attended": previous,
            }
            yield {**_get_record_position(write), **write["after"], **change}


@expects
def cursor_missed_marks(college):
    writes = college.run(ATTENDANCE_PUSHES).journal["attendance_daily"]
    cursor = None
    output_columns = (*COLLEGE_TABLES["attendance_daily"].key, "last_updated")
    for _, daily_writes in sorted(
        group_rows(writes, lambda write: write["source"]["received_at"].date()).items()
    ):
        for write in daily_writes:
            if cursor and (write["row"]["last_updated"] or cursor) <= cursor:
                yield {
                    **_get_record_position(write),
                    **pick_columns(write["row"], *output_columns),
                    "cursor_at": cursor,
                }
        cursor = _max_last_updated(
            [{"last_updated": cursor}, *(write["row"] for write in daily_writes)]
        )


@expects
def activity_credits(college):
    def get_join_key(row):
        return row["sbrn"], fold(row["semester"])

    marks = group_rows(college.data["attendance_daily"], get_join_key)
    for key, rows in group_rows(
        college.run("push_generic").rows("activity_attendance"), get_join_key
    ).items():
        if key[1] is not None:
            yield {
                "sbrn": key[0],
                "semester": key[1],
                "activities": len(rows),
                "credits": sum(row["weightage"] or 0.0 for row in rows),
                "marks": len(marks[key]),
                "present": sum(mark["attended"] == 1 for mark in marks[key]),
            }


def find_connected_components(keys_by_node):
    """Yield connected components, treating nodes that share a match key as adjacent."""
    inverted_index = group_rows(
        ((key, node) for node in keys_by_node for key in keys_by_node[node]),
        lambda pair: pair[0],
    )
    unvisited = set(keys_by_node)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbors = {
                other
                for key in keys_by_node[node]
                for _, other in inverted_index.pop(key, ())
            } & unvisited
            unvisited -= neighbors
            component.extend(neighbors)
        yield component


@expects
def duplicate_student_clusters(college):
    def get_match_keys(student):
        sync_id, dob, name, mobile = (
            fold(student[column]) for column in ("sync_id", "dob", "name", "mobile_no")
        )
        mobile = mobile if mobile and mobile.strip("0") else None
        return {
            key
            for key in (("id", sync_id), ("name", dob, name), ("mobile", dob, mobile))
            if all(key)
        }

    clusters = find_connected_components(
        {
            student["sbrn"]: get_match_keys(student)
            for student in college.data["students"]
        }
    )
    return [
        {"sbrn": sbrn, "cluster_id": min(c), "cluster_size": len(c)}
        for c in clusters
        for sbrn in c
    ]


@expects
def timetable_planning_groups(college):
    slots = group_rows(
        college.data["timetable_slots"], lambda slot: fold(slot["department"])
    )
    resources = {
        department: {
            (column, fold(slot[column]))
            for slot in department_slots
            for column in ("faculty_id", "room")
            if fold(slot[column])
        }
        for department, department_slots in slots.items()
    }
    for group in find_connected_components(resources):
        totals = {
            "group_id": min(group),
            "group_size": len(group),
            "group_slots": sum(len(slots[d]) for d in group),
        }
        yield from ({"department": department, **totals} for department in group)


@expects
def point_in_time_lookups(college):
    lookups = ReferenceLookups(college)
    for event in college.arrivals():
        college.receive([event])
        if handler := getattr(lookups, event.get("route", "sheet"), None):
            default_row = {
                **dict.fromkeys(RESPONSE_COLUMNS),
                **pick_columns(event, "request_id", "route"),
            }
            yield from (
                {**default_row, **row} for row in handler(event["params"] or {})
            )


@expects
def stream_deletions(college):
    deletions, tombstones = [], {}
    for request in college.requests(
        *STUDENT_WRITES, "push/timetable_slots", "reset_timetable"
    ):
        before = {
            name: dict(college.tables[name]) for name in ("students", "timetable_slots")
        }
        college.receive([request])
        for name, rows in before.items():
            for key in rows.keys() - college.tables[name].keys():
                deletion = {
                    "table_name": name,
                    "row_key": list(map(str, key)),
                    "removed_at": request["received_at"],
                }
                tombstones[name, key] = (
                    deletion
                    | pick_columns(request, "request_id", "reinserted_by")
                    | pick_columns(rows[key], "version")
                )
                deletions.append(tombstones[name, key])
            for key in college.tables[name].keys() - rows.keys():
                tombstones.pop((name, key), {})["reinserted_by"] = request["request_id"]
    return deletions


@expects
def sync_client_tables(college, keys=CLIENT_TABLE_KEYS):
    def parse_typed_rows(request, schema):
        records = objects(parse(request["body"]))
        present_columns = [
            column for column in schema if any(column in record for record in records)
        ]
        return [
            {
                column: fit(record.get(column), schema[column])
                for column in present_columns
            }
            for record in records
        ]

    tables = defaultdict(dict)
    for request in college.requests(
        "push_schema", *(f"push_generic/{name}" for name in keys)
    ):
        if request["route"] == "push_schema":
            college.receive([request])
            continue
        name = request["table_name"]
        rows = (
            parse_or_none(parse_typed_rows, request, college.columns.get(name, {}))
            or []
        )
        keyed_rows = [(tuple(map(row.get, keys[name])), row) for row in rows]
        for key, row in () if any(None in key for key, _ in keyed_rows) else keyed_rows:
            tables[name][key] = request["request_id"], {
                **tables[name].get(key, (None, {}))[1],
                **row,
            }

    for name in college.columns.keys() - {
        *COLLEGE_TABLES,
        "users",
        "pg_stat_statements",
    }:
        value_columns = (
            sorted(college.columns[name].keys() - keys.get(name, ()))
            if tables[name]
            else []
        )
        for key, (request_id, row) in (tables[name] or {(): (None, {})}).items():
            cells = [
                {"column_name": column, "value": _as_text(row.get(column))}
                for column in value_columns
            ]
            yield {
                "table_name": name,
                "row_key": list(map(str, key)),
                "cells": cells,
                "request_id": request_id,
            }
