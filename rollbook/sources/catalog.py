"""Schemas, primary keys and column defaults for the college database and its input tables."""

from collections.abc import Mapping
from dataclasses import dataclass

# SQL defaults for columns omitted from an insert. ``last_updated`` defaults to the insert timestamp.
COLUMN_DEFAULTS = {
    "academic_status": "'REGULAR'",
    "version": "1",
    "weightage": "1",
    "sync_pending": "0",
    "is_deleted": "0",
    "status_locked": "0",
}

# User accounts and server statistics are never synced to clients, even if a client declares a table of the same name.
SYNC_EXCLUDED_TABLES = frozenset({"users", "pg_stat_statements"})


@dataclass(frozen=True)
class Table:
    """A table schema. ``columns`` maps names to Spark types; ``key`` and ``required`` columns are non-nullable."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()

    @property
    def not_null(self) -> tuple[str, ...]:
        return self.key + self.required

    def default(self, column: str, now_sql: str) -> str:
        """Return SQL for the column's default in a row inserted at ``now_sql``. Client columns default to null."""
        is_built_in = (
            self.name in COLLEGE_TABLES and column in COLLEGE_TABLES[self.name].columns
        )
        value = (
            {**COLUMN_DEFAULTS, "last_updated": now_sql}.get(column, "NULL")
            if is_built_in
            else "NULL"
        )
        return f"CAST({value} AS {self.columns[column]})"


def _parse_columns(ddl: str) -> dict[str, str]:
    """Parse a column list such as ``"a, b int"`` into a name-to-type mapping. The default type is string."""
    parts = (column.strip().partition(" ") for column in ddl.split(","))
    return {name: data_type or "string" for name, _, data_type in parts}


STUDENTS = Table(
    "students",
    _parse_columns(
        """sbrn, sync_id, name, department, semester, section, session_year, mobile_no, father_name, district,
        photo, dob, address, state, pincode, gender, sr_no, course, batch, admission_date, year_semester,
        academic_status, last_updated timestamp_ntz, version int, sync_pending int, is_deleted int,
        deleted_at timestamp_ntz, status_locked int, status_priority int"""
    ),
    key=("sbrn",),
)
FACULTY = Table(
    "faculty",
    _parse_columns(
        """faculty_id, name, department, mobile, email, designation, last_updated timestamp_ntz, version int,
        is_deleted int"""
    ),
    key=("faculty_id",),
)
SUBJECTS = Table(
    "subjects",
    _parse_columns("subject_id, subject_name, department, semester, type"),
    key=("subject_id", "semester", "department"),
    required=("subject_name",),
)
TIMETABLE = Table(
    "timetable_slots",
    _parse_columns(
        """id bigint, department, semester, section, day, period_no int, period_len int, type, subject_id,
        faculty_id, room, last_updated timestamp_ntz, version int, sync_pending int"""
    ),
    key=("department", "semester", "section", "day", "period_no"),
)
SEMESTER_DATES = Table(
    "semester_dates",
    _parse_columns("department, semester, start_date date, end_date date"),
    key=("department", "semester"),
)
HOLIDAYS = Table("holidays", _parse_columns("date date, description"), key=("date",))
ATTENDANCE = Table(
    "attendance_daily",
    _parse_columns(
        "sbrn, subject_id, subject, semester, section, class_date date, attended int, last_updated timestamp_ntz"
    ),
    key=("sbrn", "subject_id", "semester", "section", "class_date"),
    required=("subject", "attended"),
)
RESULT_SUBJECTS = Table(
    "result_subjects",
    _parse_columns(
        """id bigint, sbrn, semester, subject_id, attempt int, marks_obtained double, max_marks double, grade,
        status, last_updated timestamp_ntz, version int"""
    ),
    key=("sbrn", "semester", "subject_id", "attempt"),
)
RESULTS_SEMESTER = Table(
    "results_semester",
    _parse_columns(
        """id bigint, sbrn, semester, attempt int, total_marks double, percentage double, result_status,
        sgpa double, created_at timestamp_ntz, last_updated timestamp_ntz, version int"""
    ),
    key=("sbrn", "semester", "attempt"),
)
ROOMS = Table(
    "rooms",
    _parse_columns("room_id, room_name, capacity int, last_updated timestamp_ntz"),
    key=("room_id",),
)
DEPARTMENTS = Table(
    "departments",
    _parse_columns("id bigint, name, last_updated timestamp_ntz"),
    key=("id",),
)
FACULTY_SUBJECT_MAP = Table(
    "faculty_subject_map",
    _parse_columns(
        "faculty_id, subject_id, department, semester, section, last_updated timestamp_ntz"
    ),
    key=("faculty_id", "subject_id", "semester", "department", "section"),
)
ACTIVITY_ATTENDANCE = Table(
    "activity_attendance",
    _parse_columns(
        """id bigint, sbrn, activity_type, activity_name, date date, weightage double, semester, section,
        last_updated timestamp_ntz, version int, sync_pending int"""
    ),
    key=("id",),
    required=("sbrn",),
)

REQUESTS = Table(
    "api_requests",
    {
        **_parse_columns(
            "request_id bigint, received_at timestamp_ntz, client_id, route, table_name"
        ),
        "params": "struct<department:string,semester:string,section:string,subject:string,day:string,"
        "date:string,month:int,year:int,sbrn:string,since:string>",
        "body": "string",
    },
)
SHEETS = Table(
    "attendance_sheets",
    {
        **_parse_columns(
            "sheet_id bigint, submitted_at timestamp_ntz, department, semester, section, subject, date"
        ),
        "attendance": "array<struct<sbrn:string,present:boolean>>",
    },
)
LEGACY_ROWS = Table(
    "legacy_rows",
    _parse_columns(
        "row_id bigint, source_table, sbrn, name, department, semester, section, subject_id, subject_name, type"
    ),
)

# Every database has files for the stored tables. Optional tables are empty until a client populates them.
STORED_TABLES = (
    STUDENTS,
    FACULTY,
    SUBJECTS,
    TIMETABLE,
    SEMESTER_DATES,
    HOLIDAYS,
    ATTENDANCE,
    RESULT_SUBJECTS,
    RESULTS_SEMESTER,
)
OPTIONAL_TABLES = (ROOMS, DEPARTMENTS, FACULTY_SUBJECT_MAP, ACTIVITY_ATTENDANCE)
INPUT_TABLES = (REQUESTS, SHEETS, LEGACY_ROWS)
COLLEGE_TABLES = {table.name: table for table in STORED_TABLES + OPTIONAL_TABLES}
