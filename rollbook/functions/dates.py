"""Date, weekday and cursor helpers. All are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, lit, pmod, sequence, weekday, when

from rollbook.functions.sql import literal

# Accepted formats. Spark's cast also accepts a bare year or trailing text, so values are validated before casting.
ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
LENIENT_DATE_PATTERN = r"(?!0000)\d{4}-\d\d?-\d\d?"
ISO_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
UTC_OFFSET_PATTERN = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")


def cast_if_matching(expr: str, pattern: str, data_type: str) -> str:
    """Build SQL that casts ``expr`` to ``data_type`` if it fully matches ``pattern`` and yields null otherwise."""
    return (
        rf"IF({expr} RLIKE r'\A(?:{pattern})\z', try_cast({expr} AS {data_type}), NULL)"
    )


def day(date_str: str) -> Column:
    """Return a DATE literal."""
    return F.expr(f"DATE {literal(date_str)}")


def utc_now() -> str:
    """Return the current UTC time as a timestamp string without a time zone."""
    return datetime.now(UTC).replace(tzinfo=None).isoformat(" ")


def timestamp_ntz_literal(timestamp_str: str) -> Column:
    """Return a TIMESTAMP_NTZ literal."""
    return F.expr(f"TIMESTAMP_NTZ {literal(timestamp_str)}")


def parse_date(column: str) -> Column:
    """Parse a user-entered year-month-day date, returning null if it is invalid."""
    return F.expr(cast_if_matching(column, LENIENT_DATE_PATTERN, "date"))


def parse_cursor(expr: str) -> Column:
    """Parse a client cursor (a date, or a timestamp with an optional offset) to UTC, returning null if invalid."""
    is_valid = rf"{expr} RLIKE r'\A{ISO_DATE_PATTERN}(?:[T ]{ISO_TIME_PATTERN}(?:Z|{UTC_OFFSET_PATTERN})?)?\z'"
    local_ts = rf"try_cast(regexp_replace({expr}, r'(?:Z|{UTC_OFFSET_PATTERN})\z', '') AS timestamp_ntz)"
    offset = rf"coalesce(regexp_substr({expr}, r'{UTC_OFFSET_PATTERN}\z'), '00:00')"
    return F.expr(
        f"IF({is_valid}, {local_ts} - CAST({offset} AS INTERVAL HOUR TO MINUTE), NULL)"
    )


def weekday_name(column: str) -> Column:
    """Return a date's weekday in the normalized timetable format: ``mon``, ``tue`` and so on."""
    return F.expr(f"lower(dayname({column}))")


def dates_on_weekday(
    weekday_column: str, start_date: Column, end_date: Column
) -> Column:
    """Return the dates in the inclusive range that fall on a normalized weekday, or null if there are none."""
    weekday_index = F.expr(
        f"nullif(find_in_set({weekday_column}, '{','.join(WEEKDAYS)}'), 0) - 1"
    )
    first_match = date_add(
        start_date, pmod(weekday_index - weekday(start_date), lit(7))
    )
    return when(
        first_match <= end_date,
        sequence(first_match, end_date, F.expr("INTERVAL 7 DAYS")),
    )


def seconds_between(start_ts: str, end_ts: str) -> Column:
    """Return the elapsed time between two timestamps in fractional seconds."""
    return F.expr(f"CAST(CAST({end_ts} - {start_ts} AS decimal(18, 6)) AS double)")
