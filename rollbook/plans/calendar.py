"""Teaching calendar: semester bounds, holidays and working days."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from rollbook.functions.sql import named_exprs, with_exprs
from rollbook.operators.merge import first_per_key
from rollbook.operators.ordering import RunningAggregate, aggregate_as_of
from rollbook.sources.catalog import HOLIDAYS, SEMESTER_DATES
from rollbook.sources.database import Database

# The class join key is case-insensitive but whitespace-sensitive.
CLASS_KEY = {"_department": "lower(department)", "_semester": "lower(semester)"}

# Reason a class does not meet on ``class_date``. A null bound is open-ended, and reversed bounds exclude every date.
DAY_REASON = """CASE WHEN weekday(class_date) = 6 THEN 'sunday'
                     WHEN weekday(class_date) = 5 AND day(class_date) BETWEEN 8 AND 14 THEN 'second_saturday'
                     WHEN class_date < start_date OR class_date > end_date THEN 'outside_semester'
                     WHEN is_holiday THEN 'holiday'
                     ELSE 'working' END"""


def with_semester_bounds(df: DataFrame, semester_dates: DataFrame) -> DataFrame:
    """Add ``start_date`` and ``end_date`` for each row's class, using the case variant of its key that sorts first."""
    keyed_dates = with_exprs(
        semester_dates.select(*SEMESTER_DATES.columns), **CLASS_KEY
    )
    bounds = first_per_key(keyed_dates, list(CLASS_KEY), SEMESTER_DATES.key).drop(
        *SEMESTER_DATES.key
    )
    return (
        with_exprs(df, **CLASS_KEY)
        .join(bounds, list(CLASS_KEY), "left")
        .drop(*CLASS_KEY)
    )


@dataclass(frozen=True)
class Calendar:
    """Per-class semester bounds and college-wide holidays."""

    semester_dates: DataFrame
    holidays: DataFrame

    @classmethod
    def of(cls, database: Database) -> "Calendar":
        return cls(database.read(SEMESTER_DATES.name), database.read(HOLIDAYS.name))

    def with_reason(self, df: DataFrame) -> DataFrame:
        """Add ``reason`` for each row's department, semester and ``class_date``: ``working`` or a day-off reason."""
        holidays = self.holidays.selectExpr("date AS class_date", "true AS is_holiday")
        days = with_semester_bounds(df, self.semester_dates).join(
            holidays, "class_date", "left"
        )
        return with_exprs(days, reason=DAY_REASON).drop(
            "start_date", "end_date", "is_holiday"
        )

    def working(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``class_date`` is a working day for their department and semester."""
        return self.with_reason(df).filter("reason = 'working'").drop("reason")


@dataclass(frozen=True)
class CalendarHistory:
    """History of semester bounds and holidays, with the ``request_id`` of each write (null for existing rows)."""

    bound_states: DataFrame
    holidays: DataFrame

    def with_reason(self, df: DataFrame, as_of_column: str) -> DataFrame:
        """Like ``Calendar.with_reason``, but use the calendar state just after the request in ``as_of_column``."""
        # Use the latest state of whichever case variant of the class key sorts first.
        state = "struct(department, semester, request_id IS NULL, ~request_id, ~position, start_date, end_date)"
        classes = with_exprs(df, **CLASS_KEY)
        bounds = with_exprs(self.bound_states, **CLASS_KEY)
        with_bounds = aggregate_as_of(
            classes,
            bounds,
            list(CLASS_KEY),
            as_of_column,
            "request_id",
            {"bounds": RunningAggregate("min", state)},
        )
        first_holiday_writes = self.holidays.groupBy(
            *named_exprs(class_date="date")
        ).agg(*named_exprs(holiday="min(struct(request_id))"))
        days = with_exprs(
            with_bounds.join(first_holiday_writes, "class_date", "left"),
            start_date="bounds.start_date",
            end_date="bounds.end_date",
            is_holiday=f"holiday <= struct({as_of_column} AS request_id)",
        )
        return days.selectExpr(*df.columns, f"{DAY_REASON} AS reason")
