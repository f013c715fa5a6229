"""In-memory, record-at-a-time reference implementation of the college database, used to verify Spark results."""

from collections import defaultdict

from rollbook.sources.catalog import COLLEGE_TABLES
from tests.support.reading import (
    NUMERIC_FIELDS,
    bundled_rows,
    parse_generic_push,
    parse_or_none,
    parse,
    pushed_rows,
    parse_date_input,
)

DEFAULTS = {
    "version": 1,
    "weightage": 1.0,
    "sync_pending": 0,
    "is_deleted": 0,
    "status_locked": 0,
    "academic_status": "REGULAR",
}
PRESERVED_COLUMNS = {
    "students": ("sync_id", "sync_pending", "status_locked"),
    "faculty": (),
    "timetable_slots": ("id", "sync_pending"),
    "attendance_daily": ("subject",),
    "result_subjects": ("id", "version"),
    "results_semester": ("id", "created_at", "version"),
}


def get_row_key(table_name, row):
    return tuple(row[column] for column in COLLEGE_TABLES[table_name].key)


def fold(text):
    return None if text is None else text.strip(" ").lower()


def _should_overwrite(table_name, row, current):
    sequence_col = "last_updated" if table_name == "attendance_daily" else "version"
    if table_name in NUMERIC_FIELDS:
        return True
    if row[sequence_col] is None or current[sequence_col] is None:
        return False
    if table_name == "students":
        return (row[sequence_col], row["status_priority"] or 0) > (
            current[sequence_col],
            current["status_priority"] or 0,
        )
    return (
        row[sequence_col] > current[sequence_col]
        if table_name == "attendance_daily"
        else row[sequence_col] >= current[sequence_col]
    )


class ReferenceDatabase:
    """In-memory college tables with a journal of writes and request outcomes."""

    def __init__(self, data):
        self.data = data
        self.columns = {
            name: dict(table.columns) for name, table in COLLEGE_TABLES.items()
        }
        self.tables = {
            name: {get_row_key(name, row): row for row in data[name]}
            for name in COLLEGE_TABLES
        }
        self.journal = defaultdict(list)

    def requests(self, *routes):
        """Return requests ordered by ID, optionally filtered by route or ``route/table`` pair."""
        log = sorted(
            self.data["api_requests"], key=lambda request: request["request_id"]
        )
        return [
            r
            for r in log
            if not routes
            or r["route"] in routes
            or f"{r['route']}/{r['table_name']}" in routes
        ]

    def sheets(self):
        sheets_by_id = {
            sheet["sheet_id"]: sheet for sheet in self.data["attendance_sheets"]
        }
        return sorted(
            sheets_by_id.values(),
            key=lambda sheet: (sheet["submitted_at"], sheet["sheet_id"]),
        )

    def rows(self, table_name):
        return [
            {column: row.get(column) for column in self.columns[table_name]}
            for row in self.tables[table_name].values()
        ]

    def run(self, *routes):
        return self.receive(self.requests(*routes))

    def run_with_sheets(self, *routes):
        return self.receive(self.arrivals(*routes))

    def arrivals(self, *routes):
        events = [
            (r["received_at"], 0, r["request_id"], r) for r in self.requests(*routes)
        ]
        events += [(s["submitted_at"], 1, s["sheet_id"], s) for s in self.sheets()]
        return [event[-1] for event in sorted(events, key=lambda event: event[:3])]

    def receive(self, events):
        for event in events:
            getattr(self, f"_{event.get('route', 'sheet')}", lambda _: None)(event)
        return self

    def _offer(self, table_name, row, source, position, preserved_columns):
        key = get_row_key(table_name, row)
        before = self.tables[table_name].get(key)
        if before is None:
            after = None if table_name == "students" and row["version"] < 0 else row
        elif _should_overwrite(table_name, row, before):
            locked_columns = (
                ("academic_status",) if before.get("status_locked") == 1 else ()
            )
            after = {
                **before,
                **{
                    column: value
                    for column, value in row.items()
                    if column not in preserved_columns + locked_columns
                },
            }
        else:
            after = None
        if after is not None:
            self.tables[table_name][key] = after
        write = {"source": source, "position": position, "row": row}
        self.journal[table_name].append({**write, "before": before, "after": after})

    def _push(self, request):
        table_name = request["table_name"]
        if table_name not in PRESERVED_COLUMNS:
            return
        rows = parse_or_none(pushed_rows, request)
        fresh_rows = rows or {}
        if table_name == "students":
            stored_versions = {
                pos: self.tables[table_name].get((row["sbrn"],), {}).get("version")
                for pos, row in fresh_rows.items()
            }
            fresh_rows = {
                pos: row
                for pos, row in fresh_rows.items()
                if row["version"] >= (stored_versions[pos] or 0)
            }
        for position, row in (rows or {}).items():
            self._offer(
                table_name, row, request, position, PRESERVED_COLUMNS[table_name]
            )
        if table_name == "timetable_slots" and rows:
            self._complete_catalog()
        if rows is None:
            status = "rejected"
        elif not rows:
            status = "no_valid_records" if parse(request["body"]) else "no_data"
        else:
            status = "success" if fresh_rows else "up_to_date"
        counts = {
            "rows_processed": len(fresh_rows),
            "rows_stale": len(rows or []) - len(fresh_rows),
        }
        self.journal["receipts"].append(
            {**request, "status": status, "fresh": set(fresh_rows), **counts}
        )

    def _complete_catalog(self):
        types_by_subject = defaultdict(list)
        for slot in self.tables["timetable_slots"].values():
            if slot["subject_id"] is not None:
                types_by_subject[
                    slot["subject_id"], slot["semester"], slot["department"]
                ].append(slot["type"])
        for key in types_by_subject.keys() - self.tables["subjects"].keys():
            min_type = min(
                (
                    slot_type
                    for slot_type in types_by_subject[key]
                    if slot_type is not None
                ),
                default=None,
            )
            key_fields = dict(zip(COLLEGE_TABLES["subjects"].key, key))
            self.tables["subjects"][key] = {
                **key_fields,
                "subject_name": key[0],
                "type": min_type,
            }

    def _push_bundle(self, request):
        for table_name, rows in (parse_or_none(bundled_rows, request) or {}).items():
            for position, row in enumerate(rows):
                self._offer(table_name, row, request, position, ("id", "created_at"))

    def _push_generic(self, request):
        table_name = request["table_name"]
        status, rows = parse_generic_push(request, self.columns)
        outcome = {
            "status": status,
            "push_columns": rows and sorted(rows[0]),
            "record_count": rows and len(rows),
        }
        self.journal["receipts"].append({**request, **outcome})
        if table_name == "students" and rows:
            rows = [
                {**row, "academic_status": self._status(request, i, row)}
                for i, row in enumerate(rows)
            ]
        for row in rows or []:
            defaults = {**DEFAULTS, "last_updated": request["received_at"]}
            default_row = {
                column: defaults.get(column)
                for column in COLLEGE_TABLES[table_name].columns
            }
            self.tables[table_name][get_row_key(table_name, row)] = {
                **self.tables[table_name].get(
                    get_row_key(table_name, row), default_row
                ),
                **row,
            }

    def _status(self, request, position, row):
        student = self.tables["students"].get((row["sbrn"],))
        previous = (
            student
            and student["academic_status"]
            and student["academic_status"].upper()
        )
        incoming = (row["academic_status"] or "").upper() or None
        if previous == "STRUCK_OFF" and incoming != "ACTIVE":
            resolved = previous
        else:
            resolved = incoming or (previous if student else "REGULAR")
        metadata = {
            "request_id": request["request_id"],
            "position": position,
            "sbrn": row["sbrn"],
        }
        self.journal["statuses"].append(
            {
                **metadata,
                "previous_status": previous,
                "sent_status": incoming,
                "new_status": resolved,
            }
        )
        return resolved

    def _push_schema(self, request):
        manifest = parse(request["body"])
        for table_name, schema in (
            manifest.items() if isinstance(manifest, dict) else ()
        ):
            is_new = table_name not in self.columns
            for column, data_type in (
                schema.items() if table_name and isinstance(schema, dict) else ()
            ):
                if column and column not in self.columns.get(table_name, ()):
                    data_type = {
                        "INTEGER": "int",
                        "REAL": "double",
                        "BLOB": "binary",
                    }.get(str(data_type).upper(), "string")
                    self.columns.setdefault(table_name, {})[column] = data_type
                    self.tables.setdefault(table_name, {})
                    added_column = {
                        "table_name": table_name,
                        "column_name": column,
                        "data_type": data_type,
                        "table_created": is_new,
                    }
                    self.journal["columns"].append(
                        {**added_column, "request_id": request["request_id"]}
                    )

    def _delete_student(self, request):
        self.tables["students"].pop(((request["params"] or {}).get("sbrn"),), None)

    def _reset_timetable(self, request):
        filter_values = [
            (request["params"] or {}).get(name) for name in ("department", "semester")
        ]
        if None not in filter_values:
            reset_key = (filter_values[0].lower(), filter_values[1].lower())
            slots = self.tables["timetable_slots"]
            self.tables["timetable_slots"] = {
                k: s
                for k, s in slots.items()
                if (k[0].lower(), k[1].lower()) != reset_key
            }

    def is_working(self, sheet, day):
        lookup_key = (sheet["department"].lower(), sheet["semester"].lower())
        matching_keys = [
            key
            for key in self.tables["semester_dates"]
            if (key[0].lower(), key[1].lower()) == lookup_key
        ]
        bounds = self.tables["semester_dates"].get(min(matching_keys, default=None), {})
        is_closed = day.isoweekday() == 7 or (
            day.isoweekday() == 6 and (day.day - 1) // 7 == 1
        )
        in_semester = (
            (bounds.get("start_date") or day) <= day <= (bounds.get("end_date") or day)
        )
        return in_semester and not is_closed and (day,) not in self.tables["holidays"]

    def _has_period(self, sheet, day):
        filters = {
            "department": sheet["department"],
            "semester": sheet["semester"],
            "day": f"{day:%a}",
        }
        if sheet["section"].lower() != "all":
            filters["section"] = sheet["section"]
        subject = fold(sheet["subject"])
        subject_slots = (
            slot
            for slot in self.tables["timetable_slots"].values()
            if fold(slot["subject_id"]) == subject
        )
        return any(
            all(fold(slot[column]) == fold(value) for column, value in filters.items())
            for slot in subject_slots
        )

    def _sheet(self, sheet):
        day = parse_date_input(sheet["date"])
        if day is None:
            status = "invalid_date"
        elif not self.is_working(sheet, day):
            status = "holiday"
        else:
            status = "saved" if self._has_period(sheet, day) else "no_period"
        self.journal["sheets"].append({**sheet, "status": status})
        common_fields = {
            name: sheet[name] for name in ("subject", "semester", "section")
        }
        common_fields.update(
            subject_id=sheet["subject"],
            class_date=day,
            last_updated=sheet["submitted_at"],
        )
        for position, entry in enumerate(
            sheet["attendance"] if status == "saved" else ()
        ):
            if entry is not None and None not in entry.values():
                mark = {
                    **common_fields,
                    "sbrn": entry["sbrn"],
                    "attended": int(entry["present"]),
                }
                self._offer(
                    "attendance_daily",
                    mark,
                    sheet,
                    position,
                    PRESERVED_COLUMNS["attendance_daily"],
                )
