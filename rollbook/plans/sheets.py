"""Validate roll-call sheets against the calendar and timetable, and convert them to attendance marks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rollbook.functions.dates import parse_date
from rollbook.functions.sql import with_exprs
from rollbook.operators.merge import split_affected_rows, without
from rollbook.operators.ordering import RunningAggregate, aggregate_as_of
from rollbook.plans.audit import EVENTS, QUARANTINED_SHEETS, SHEET_RECEIPTS
from rollbook.plans.calendar import Calendar, CalendarHistory
from rollbook.sources.catalog import ATTENDANCE, SHEETS, TIMETABLE
from rollbook.sources.database import Database
from rollbook.sources.scratch import stage

SHEET_STATUS = """CASE WHEN class_date IS NULL THEN 'invalid_date' WHEN reason != 'working' THEN 'holiday'
                       WHEN is_scheduled THEN 'saved' ELSE 'no_period' END"""
SHEET_ARRIVAL_ORDER = ("last_updated", "sheet_id", "position")
# Sentinel for all sections of a class. It cannot collide with a real section, because normalization trims spaces.
ANY_SECTION = "' '"
SHEETS_PER_FILE = 8000


def _build_lesson_join_key(subject: str, day: str, section: str) -> dict[str, str]:
    key_exprs = {
        "_department": "department",
        "_semester": "semester",
        "_subject": subject,
        "_day": day,
    }
    return {
        **{name: f"lower(trim({expr}))" for name, expr in key_exprs.items()},
        "_section": section,
    }


# A timetable slot matches roll calls for its own section and for the whole class.
SCHEDULED_LESSON_KEY = _build_lesson_join_key(
    "subject_id", "day", f"explode(array(lower(trim(section)), {ANY_SECTION}))"
)
REQUESTED_LESSON_KEY = _build_lesson_join_key(
    "subject",
    "dayname(class_date)",
    f"IF(lower(section) = 'all', {ANY_SECTION}, lower(trim(section)))",
)
LESSON_KEY = list(REQUESTED_LESSON_KEY)


def with_lesson_checks(
    df: DataFrame, slots: DataFrame, calendar: Calendar
) -> DataFrame:
    """Add the calendar's ``reason`` and ``is_scheduled`` for a class, section, ``subject`` and ``class_date``."""
    scheduled = with_exprs(slots, **SCHEDULED_LESSON_KEY).select(*LESSON_KEY).distinct()
    requested = with_exprs(calendar.with_reason(df), **REQUESTED_LESSON_KEY)
    joined = requested.join(
        with_exprs(scheduled, is_scheduled="true"), LESSON_KEY, "left"
    ).drop(*LESSON_KEY)
    return with_exprs(joined, is_scheduled="is_scheduled IS TRUE")


def with_sheet_status(sheets: DataFrame, database: Database) -> DataFrame:
    """Add each sheet's ``class_date`` and ``status``: ``invalid_date``, ``holiday``, ``no_period`` or ``saved``."""
    dated_sheets = sheets.withColumn("class_date", parse_date("date"))
    checked_sheets = with_lesson_checks(
        dated_sheets, database.read(TIMETABLE.name), Calendar.of(database)
    )
    return checked_sheets.selectExpr(
        *sheets.columns, "class_date", f"{SHEET_STATUS} AS status"
    )


def with_calendar_on_arrival(
    headers: DataFrame, requests: DataFrame, calendar: CalendarHistory
) -> DataFrame:
    """Add ``class_date``, the last preceding request ID (``seen``) and the calendar's ``reason`` to sheet headers.

    The calendar is evaluated as of each sheet's submission time. The result is staged.
    """
    dated_headers = headers.withColumn("class_date", parse_date("date"))
    with_last_request = stage(
        aggregate_as_of(
            dated_headers,
            requests,
            [],
            "submitted_at",
            "received_at",
            {"seen": RunningAggregate("max", "request_id")},
        )
    )
    return stage(calendar.with_reason(with_last_request, "seen"))


def with_sheet_status_on_arrival(
    sheets: DataFrame, headers: DataFrame, slot_history: DataFrame
) -> DataFrame:
    """Like ``with_sheet_status``, for the deduplicated sheets with ``headers`` from ``with_calendar_on_arrival``.

    The timetable is evaluated as of each submission. Student lists are joined only after statuses are computed.
    """
    validity_aggs = {
        "open_ended": RunningAggregate("max", "valid_to IS NULL"),
        "offered_until": RunningAggregate("max", "valid_to"),
    }
    requested = with_exprs(headers, **REQUESTED_LESSON_KEY)
    scheduled = with_exprs(slot_history, **SCHEDULED_LESSON_KEY)
    with_validity = aggregate_as_of(
        requested, scheduled, LESSON_KEY, "seen", "request_id", validity_aggs
    )
    is_scheduled = "open_ended OR offered_until > seen OR (seen IS NULL AND offered_until IS NOT NULL)"
    statuses = with_exprs(
        with_exprs(with_validity, is_scheduled=is_scheduled), status=SHEET_STATUS
    )
    return deduplicate_sheets(
        _filter_by_sheet_id_range(sheets, headers).join(
            statuses.select("sheet_id", "class_date", "status"), "sheet_id"
        )
    )


def _filter_by_sheet_id_range(df: DataFrame, batch: DataFrame) -> DataFrame:
    """Filter to the batch's ``sheet_id`` range. IDs increase over time, so a scan can skip nearly all older files."""
    return df.filter(
        col("sheet_id").between(
            *batch.agg(F.min("sheet_id"), F.max("sheet_id")).first()
        )
    )


def stage_sheets(validated_sheets: DataFrame) -> DataFrame:
    """Stage sheets in small files, of which each task reads only a few.

    A mark takes only a few bytes in its sheet, so a normal-sized partition would hold more marks than a task can sort.
    """
    return stage(validated_sheets, options={"maxRecordsPerFile": str(SHEETS_PER_FILE)})


def extract_sheet_marks(validated_sheets: DataFrame) -> DataFrame:
    """Explode saved sheets into one attendance mark per valid entry, with its ``sheet_id`` and array ``position``."""
    entries = validated_sheets.filter("status = 'saved'").selectExpr(
        "*", "posexplode(attendance) AS (position, entry)"
    )
    return entries.filter(
        "entry.sbrn IS NOT NULL AND entry.present IS NOT NULL"
    ).selectExpr(
        "entry.sbrn",
        "subject AS subject_id",
        "subject",
        "semester",
        "section",
        "class_date",
        "CAST(entry.present AS int) AS attended",
        "submitted_at AS last_updated",
        "sheet_id",
        "position",
    )


def deduplicate_sheets(sheets: DataFrame) -> DataFrame:
    """Drop redelivered sheets, which are exact duplicates."""
    return sheets.distinct()


def get_unprocessed_sheets(database: Database, sheets: DataFrame) -> DataFrame:
    """Return distinct sheets that a resumable job has no receipt for. Out-of-order arrival rules out a cursor."""
    if not database.progress:
        return deduplicate_sheets(sheets)
    existing_receipts, _ = split_affected_rows(
        _filter_by_sheet_id_range(database.read(SHEET_RECEIPTS), sheets),
        sheets,
        ["sheet_id"],
    )
    return without(deduplicate_sheets(sheets), existing_receipts, ["sheet_id"])


def sheet_receipts(validated_sheets: DataFrame) -> DataFrame:
    """Return the receipts that report each sheet's status to the app."""
    return validated_sheets.select("sheet_id", "submitted_at", "status")


def build_sheet_update_events(validated_sheets: DataFrame) -> DataFrame:
    """Build one ``table_updated`` event per saved sheet."""
    return validated_sheets.filter("status = 'saved'").selectExpr(
        "'sheet' AS origin",
        "sheet_id AS origin_id",
        "'table_updated' AS event",
        f"'{ATTENDANCE.name}' AS table_name",
        "submitted_at AS event_time",
    )


def build_sheet_audit_logs(validated_sheets: DataFrame) -> dict[str, DataFrame]:
    """Build the audit logs for validated sheets, keyed by dataset. Rejected sheets are quarantined in full, with status."""
    logs = {
        SHEET_RECEIPTS: sheet_receipts(validated_sheets),
        QUARANTINED_SHEETS: validated_sheets.filter("status != 'saved'").select(
            *SHEETS.columns, "status"
        ),
        EVENTS: build_sheet_update_events(validated_sheets),
    }
    return {name: df.hint("rebalance") for name, df in logs.items()}
