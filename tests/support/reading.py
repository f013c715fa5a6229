"""Pure-Python reference implementation of request body parsing and validation."""

import json
import re
from datetime import date, datetime

from rollbook.sources.catalog import COLLEGE_TABLES

DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP_PATTERN = DATE_PATTERN + r"[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
NUMERIC_FIELDS = {
    "result_subjects": ("marks_obtained", "max_marks"),
    "results_semester": ("total_marks", "percentage", "sgpa"),
}


class RejectedError(ValueError):
    pass


def fit(value, kind):
    """Cast ``value`` to the column type ``kind``, raising ``ValueError`` if it is invalid."""
    is_string = isinstance(value, str)
    is_integer = type(value) is int
    if value is None:
        return None
    if kind == "string" and (is_string or is_integer):
        return str(value)
    if kind == "binary" and is_string:
        return value.encode()
    if kind in ("int", "bigint") and (
        is_integer or is_string and re.fullmatch("[+-]?[0-9]+", value)
    ):
        bound = 2**31 if kind == "int" else 2**63
        if -bound <= int(value) < bound:
            return int(value)
    if kind == "double" and (
        type(value) in (int, float) or is_string and re.fullmatch(NUMBER_PATTERN, value)
    ):
        return float(value)
    if kind == "date" and is_string and re.fullmatch(DATE_PATTERN, value):
        return date.fromisoformat(value)
    if kind == "timestamp_ntz" and is_string and re.fullmatch(TIMESTAMP_PATTERN, value):
        return datetime.fromisoformat(value)
    raise RejectedError(value)


def parse_or_none(parser, *args):
    try:
        return parser(*args)
    except ValueError:
        return None


def parse(body):
    return parse_or_none(json.loads, body or "")


def objects(value):
    if not isinstance(value, list) or not all(
        isinstance(element, dict) for element in value
    ):
        raise RejectedError(value)
    return value


def parse_date_input(text):
    match = re.fullmatch("([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", text or "")
    return match and parse_or_none(date, *map(int, match.groups()))


def _cast_record(record, table_name):
    table = COLLEGE_TABLES[table_name]
    row = {
        column: fit(record.get(column), kind) for column, kind in table.columns.items()
    }
    if any(row[column] is None for column in table.not_null):
        raise RejectedError(record)
    return row


def _fill_last_updated(record, request):
    is_blank = record.get("last_updated") is None or record["last_updated"] == ""
    return (
        {**record, "last_updated": request["received_at"].isoformat()}
        if is_blank
        else record
    )


def _clean_student_record(record):
    version = record.get("version")
    year = record.get("session_year")
    sbrn = fit(record["sbrn"], "string")
    is_nonzero_number = type(version) in (int, float) and version != 0
    is_integer_string = isinstance(version, str) and re.fullmatch(
        " *[+-]?[0-9]+ *", version
    )
    if len(sbrn) > 1 and (year is None or isinstance(year, str) and not year.strip()):
        year = "20" + sbrn[:2] if re.match("[0-9]{2}", sbrn) else None
    cleaned = {
        "version": int(version) if is_nonzero_number or is_integer_string else 1,
        "session_year": year,
    }
    return {
        "academic_status": "REGULAR",
        "is_deleted": 0,
        **record,
        **cleaned,
        "sync_pending": 0,
        "status_locked": 0,
    }


def pushed_rows(request):
    """Parse a push to a table-specific route into rows, keyed by position in the body."""
    table_name, records = request["table_name"], objects(parse(request["body"]))
    positions = range(len(records))
    if table_name == "students":
        positions = [
            position
            for position in positions
            if records[position].get("sbrn") not in (None, "")
        ]
        records = [
            _fill_last_updated(_clean_student_record(records[position]), request)
            for position in positions
        ]
    elif table_name == "timetable_slots":
        records = [
            {
                "version": 1,
                **_fill_last_updated(record, request),
                "id": None,
                "sync_pending": 0,
            }
            for record in records
        ]
    elif table_name in NUMERIC_FIELDS:
        records = [
            {
                **r,
                **{
                    c: parse_or_none(fit, r.get(c), "double")
                    for c in NUMERIC_FIELDS[table_name]
                },
                "version": 1,
            }
            for r in records
        ]
    elif any(
        set(COLLEGE_TABLES[table_name].columns) - set(record) for record in records
    ):
        raise RejectedError(records)
    return {
        position: _cast_record(record, table_name)
        for position, record in zip(positions, records)
    }


def bundled_rows(request):
    """Parse a bundle push into rows, keyed by table name."""
    bundle = parse(request["body"])
    if not isinstance(bundle, dict):
        raise RejectedError(bundle)
    return {
        name: [
            _cast_record({"version": 1, **r, "id": None, "created_at": None}, name)
            for r in objects(bundle.get(name, []))
        ]
        for name in NUMERIC_FIELDS
    }


def parse_generic_push(request, schemas):
    """Return a generic push's status and, if accepted, its rows. ``schemas`` maps each table to its column types."""
    table_name = request["table_name"]
    records = parse_or_none(objects, parse(request["body"]))
    if table_name not in COLLEGE_TABLES:
        return "invalid_table", None
    if not records:
        return "malformed" if records is None else "no_data", None
    valid_columns = {
        column
        for record in records
        for column in record
        if column in schemas[table_name]
    }
    valid_columns |= {"academic_status"} if table_name == "students" else set()
    if not valid_columns:
        return "no_valid_columns", None
    rows = parse_or_none(
        lambda: [
            {c: fit(r.get(c), schemas[table_name][c]) for c in valid_columns}
            for r in records
        ]
    )
    if rows is None or any(
        row.get(column) is None
        for row in rows
        for column in COLLEGE_TABLES[table_name].not_null
    ):
        return "rejected", None
    return "accepted", rows
