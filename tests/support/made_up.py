"""Generate a random database with skewed keys, frequent key collisions and many kinds of dirty data.

All names, numbers and malformed bodies here are synthetic test data.
"""

import json
import random
from datetime import date, datetime, timedelta

from rollbook.sources.catalog import COLLEGE_TABLES, LEGACY_ROWS, STORED_TABLES
from tests.support.college import get_row_key
from tests.support.tables import BASE_TIMESTAMP, PARAMETERS

# Skew the data: one student and one class account for about a third of all rows.
STUDENT_NUMBERS = ["2301"] * 12 + [f"22{n:02}" for n in range(20)]
STUDENT_NUMBERS += ["7", "LE23", " 2301", "２３x", "\U0001d7d8a", "o'n\\"]
DAYS = [date(2023, 12, d) for d in (4, 5, 9, 10)] + [
    date(2024, 2, d) for d in (5, 6, 10, 12, 13, 17, 19, 20, 29)
]
# The last timestamp falls in the daylight saving gap of some time zones.
TIMESTAMPS = [
    datetime(2024, 2, 15, 12),
    datetime(2024, 2, 1),
    *(BASE_TIMESTAMP + timedelta(d, 0, 120000) for d in range(6)),
]
TIMESTAMPS += [datetime(2024, 3, 10, 2, 30)]
VALUES = {
    "sbrn": STUDENT_NUMBERS,
    "department": ["CS", "CS", "CS", "cs", " cs", "Décor", "EE", ""],
    "semester": ["2nd", "2nd", "2nd", "2ND", "2nd ", "10th"],
    "section": ["A", "A", "a", "B", "all", "ALL", " all", "", "A,B"],
    "day": ["Mon", "Mon", "Tue", "mon ", "Sat", "Monday", "Thu"],
    "subject_id": ["GEN100", "GEN100", "gen100 ", "CS1", "CS2", "CS3"],
    "subject": ["GEN100", "GEN100", "CS1", " cs1", "Drawing"],
    "academic_status": [
        "ACTIVE",
        "active",
        "REGULAR",
        "STRUCK_OFF",
        "struck_off",
        " ACTIVE",
        "Detained",
        "",
    ],
    "status": ["PASS", "FAIL", " fail", "ABSENT", "withheld"],
    "type": ["THEORY", "PRACTICAL"],
    "name": [
        "Miralda Tovenish",
        "miralda tovenish ",
        "Miralda Tovenich",
        "Ólo Bé",
        "Ka",
        " ",
    ],
    "father_name": ["Pelorin Tovenish", "Pelorin Tovenis", "Ru"],
    "mobile_no": ["0000", "0001", "0002", ""],
    "dob": ["2004-01-02", "02/01/2004", "2005-03-04", ""],
    "sync_id": [*"abcdefghijklmnop", "A "],
    "faculty_id": ["F1", "F1", "f1 ", "F2", "F3", "F4", ""],
    "room": ["R1", "r1", "F1", "R2", ""],
    "version": [-2, -1, 0, 1, 2, 2, 3, 3, 4],
    "status_priority": [-1, 0, 1, 2],
    "period_no": [1, 1, 2, 3, 4],
    "period_len": [-1, 0, 1, 1, 2, 3, 2**31 - 1],
    "attended": [0, 0, 0, 1, 1, 2],
    "attempt": [1, 1, 2, 3],
    "id": [1, 2, 3, 4, 2**40],
}
VALUES_BY_TYPE = {
    "string": ["x", "y", "", " ", "\t", "1.5", "true", "line\nbreak", 'ü"\\', "2021"],
    "int": [0, 0, 1],
    "double": [0.0, 2.5, 2.5, 0.125, 40.0, 100.0, 120.5],
    "date": DAYS,
    "timestamp_ntz": TIMESTAMPS,
}
INVALID_VALUES = [
    *(
        None,
        "",
        " ",
        "x",
        True,
        False,
        [1],
        {"a": 1},
        0,
        0.0,
        0.5,
        2.0,
        -2.7,
        1e30,
        2**31,
        10**25,
        12,
        "+3",
        " 4 ",
    ),
    *(
        "2.7",
        "0",
        "12F",
        "1e2",
        ".5",
        "NaN",
        "3\n",
        "٣",
        "99999999999",
        "2024-02-30",
        "2024-2-5",
        "2024-03-02",
    ),
    *(
        "2024-03-02T24:00:00",
        "2024-03-02T10:00",
        "2024-03-02T10:00:00Z",
        "2024-03-02 10:00:00.1234567",
    ),
]
MALFORMED_BODIES = [
    None,
    "",
    "[]",
    " [ ] ",
    "{}",
    "[{}]",
    '[{"a":',
    "[1]",
    "[null]",
    '"[]"',
    "[] []",
    "[]]",
    "[{'a':1}]",
]
CURSORS = [
    None,
    "",
    "never",
    "2024-02-15",
    "2024-02-15T12:00:00",
    "2024-03-02 05:30:00.12+05:30",
    "2024-02-30",
]
CURSORS += [
    "2024-03-01T00:00:00Z",
    "2024-02-29T23:30:00.12-00:30",
    "2024-02-15Z",
    "2030-01-01",
    "2024-02-15 ",
]
DATE_STRINGS = [
    *map(str, DAYS * 2),
    "2024-2-5",
    "2024-02-30",
    "2024",
    "2024-02-05 ",
    "2024-02-05\n",
    "",
]
DECLARED_TYPE_NAMES = ["TEXT", "integer", "Real", "BLOB", "INT", "INTEGER ", None, 3]
CLIENT_COLUMNS = ["hostel", "fee", "position", "a.b`c", "it's"]
PUSHED_TABLES = ["students"] * 3 + ["attendance_daily", "timetable_slots"] * 2
PUSHED_TABLES += ["faculty", "result_subjects", "results_semester"]
LOOKUPS = ["class_roster", "day_timetable", "subjects_by_date"]
LOOKUPS += ["attendance_exists", "monthly_attendance", "list_semesters"]
ROUTES = (
    ["push"] * 22 + ["push_generic"] * 14 + ["push_bundle", "pull"] * 2 + LOOKUPS * 2
)
ROUTES += ["push_schema", "pull_all", "delete_student", "reset_timetable"]
STORED_ROW_COUNTS = {
    "students": 50,
    "timetable_slots": 120,
    "attendance_daily": 400,
    "result_subjects": 150,
    "holidays": 2,
}


class SyntheticDataGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.one_of = self.random.choice
        self.known = {name: [] for name in COLLEGE_TABLES}

    def rarely(self, probability):
        return self.random.random() < probability

    def row(self, table):
        return {
            column: (
                None
                if column not in table.not_null and self.rarely(0.12)
                else self.one_of(VALUES.get(column) or VALUES_BY_TYPE[dtype])
            )
            for column, dtype in table.columns.items()
        }

    def record(self, table, columns, error_rate):
        row = self.row(table)
        if len(table.key) > 1 and self.known[table.name] and self.rarely(0.7):
            row.update(
                zip(
                    table.key,
                    self.one_of(self.known[table.name][: self.one_of([1, 8, 400])]),
                )
            )
        self.known[table.name].insert(4, get_row_key(table.name, row))
        record = {
            column: row.get(column, self.one_of([7, "8"]))
            for column in columns
            if not self.rarely(error_rate)
        }
        for column, value in record.items():
            is_cleaned_on_ingest = column in (
                "version",
                "session_year",
                "marks_obtained",
                "sgpa",
            )
            if self.rarely(0.1 if is_cleaned_on_ingest else error_rate):
                record[column] = self.one_of(INVALID_VALUES)
            elif isinstance(value, date):
                record[column] = self.one_of([value.isoformat(), str(value)])
            elif isinstance(value, (int, float)) and self.rarely(0.2):
                record[column] = str(value)
        return record

    def records(self, table_name, is_partial=False):
        table = COLLEGE_TABLES.get(table_name, COLLEGE_TABLES["rooms"])
        columns = [
            c
            for c in table.columns
            if not is_partial or c in table.not_null or self.rarely(0.35)
        ]
        columns += [column for column in CLIENT_COLUMNS if self.rarely(0.15)]
        return [
            self.record(table, columns, 0.06 / len(columns))
            for _ in range(self.random.randint(1, 5))
        ]

    def body(self, route, table_name):
        if self.rarely(0.08):
            return self.one_of(MALFORMED_BODIES)
        if route == "push_bundle":
            names = self.random.sample(
                ["result_subjects", "results_semester", "rooms"], 2
            )
            payload = {
                n: (
                    self.one_of([None, "[]", {}])
                    if self.rarely(0.1)
                    else self.records(n)
                )
                for n in names
            }
        elif route == "push_schema":
            names = self.random.sample(
                ["students", "rooms", "timetable_slots", "loans", "../x", "users", ""],
                2,
            )
            column_lists = [
                self.random.sample(
                    [*CLIENT_COLUMNS, "section", ""], self.random.randint(0, 3)
                )
                for _ in names
            ]
            payload = {
                n: {c: self.one_of(DECLARED_TYPE_NAMES) for c in columns} or []
                for n, columns in zip(names, column_lists)
            }
        else:
            payload = self.records(table_name, route == "push_generic")
        return json.dumps(
            payload, ensure_ascii=self.rarely(0.5), indent=self.one_of([None, 1])
        )

    def params(self):
        month_choices = {"month": [2, 2, 12, 13], "year": [2024, 2024, 2023, 0]}
        choices = {**VALUES, **month_choices, "date": DATE_STRINGS, "since": CURSORS}
        return {
            name: None if self.rarely(0.05) else self.one_of(choices[name])
            for name in PARAMETERS
        }

    def requests(self, count):
        log, received_at = [], BASE_TIMESTAMP
        for index in range(count):
            received_at += timedelta(minutes=self.one_of([0, 5, 10, 30]))
            route = self.one_of(ROUTES)
            all_tables = [
                *COLLEGE_TABLES,
                *["students"] * 6,
                "users",
                "Rooms",
                "loans",
                None,
            ]
            table_name = self.one_of(
                {
                    "push": PUSHED_TABLES,
                    "push_generic": all_tables,
                    "pull": all_tables,
                }.get(route, [None])
            )
            request = {
                "client_id": self.one_of(["desk-1", "desk-1", "desk-2", None]),
                "route": route,
                "table_name": table_name,
                "params": (
                    None
                    if route.startswith("push") or self.rarely(0.03)
                    else self.params()
                ),
                "body": (
                    self.body(route, table_name) if route.startswith("push") else None
                ),
            }
            request = self.one_of(log) if log and self.rarely(0.05) else request
            log.append(
                {
                    **request,
                    "request_id": 1000 * index - 5000,
                    "received_at": received_at,
                }
            )
        return self.random.sample(log, len(log))

    def sheets(self, count, timestamps):
        submission_times = self.random.sample(timestamps, min(len(timestamps), 40))
        sheets = [
            {
                "sheet_id": index - 3,
                "submitted_at": self.one_of(
                    [*submission_times, BASE_TIMESTAMP - timedelta(1)]
                ),
                **{
                    name: self.one_of(VALUES[name])
                    for name in ("department", "semester", "section", "subject")
                },
                "date": self.one_of([*DATE_STRINGS, *["2024-02-05"] * 20]),
                "attendance": [
                    {
                        "sbrn": self.one_of([*STUDENT_NUMBERS, None]),
                        "present": self.one_of([True, True, False, None]),
                    }
                    for _ in range(self.random.randint(0, 7))
                ]
                + [None] * self.rarely(0.1),
            }
            for index in range(count)
        ]
        resubmitted = [
            {**s, "sheet_id": count + n, "attendance": s["attendance"][::-1]}
            for n, s in enumerate(sheets[::4])
        ]
        delivered = sheets + resubmitted + sheets[::7]
        return self.random.sample(delivered, len(delivered))

    def legacy_row(self, index):
        row = {
            column: self.one_of([*VALUES.get(column, "xy"), None])
            for column in LEGACY_ROWS.columns
        }
        return {
            **row,
            "row_id": -index,
            "source_table": self.one_of(
                ["students", "subjects", "subject_semester_map"]
            ),
        }


def generate_tables(seed, num_requests=900):
    """Generate rows for every table in the database, keyed by table name."""
    generator = SyntheticDataGenerator(seed)
    tables = {}
    for table in STORED_TABLES:
        generated_rows = [
            generator.row(table) for _ in range(STORED_ROW_COUNTS.get(table.name, 12))
        ]
        rows_by_key = {get_row_key(table.name, row): row for row in generated_rows}
        tables[table.name], generator.known[table.name] = list(
            rows_by_key.values()
        ), list(rows_by_key)
    for slot_id, slot in enumerate(tables["timetable_slots"]):
        slot["id"] = slot_id
    for date_range in tables["semester_dates"]:
        date_range.update(
            {name: None for name in ("start_date", "end_date") if generator.rarely(0.6)}
        )
    for result, mark in zip(tables["result_subjects"], ["nan", "inf", "-inf"] * 3):
        result["marks_obtained"] = float(mark)
    tables["results_semester"][0].update(
        total_marks=float("nan"), percentage=float("nan")
    )
    log = generator.requests(num_requests)
    sheets = generator.sheets(160, [request["received_at"] for request in log])
    legacy_rows = [generator.legacy_row(index) for index in range(90)]
    return {
        **tables,
        "api_requests": log,
        "attendance_sheets": sheets,
        "legacy_rows": legacy_rows,
    }
