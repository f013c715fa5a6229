"""Rules for attendance marks: the latest timestamp wins, and ties keep the earlier mark."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, greatest

from rollbook.functions.sql import named_exprs, with_exprs
from rollbook.functions.text import normalize_text
from rollbook.operators.merge import ARRIVAL_ORDER, ConflictRule
from rollbook.operators.ordering import Ordering, RunningAggregate
from rollbook.operators.replay import WriteLog, resolve_write_conflicts
from rollbook.plans.pushes import PushRoute
from rollbook.plans.schemas import WorkingCopy
from rollbook.sources.catalog import ATTENDANCE
from rollbook.sources.database import Database
from rollbook.sources.segments import BY_CLASS_WEEK

LATEST_TIMESTAMP_WINS = ConflictRule(
    guards={"last_updated": "last_updated"}, ties_overwrite=False, keeps=("subject",)
)
ATTENDANCE_PUSH = PushRoute(
    ATTENDANCE, LATEST_TIMESTAMP_WINS, names_all=True, notifies=True, is_busy=True
)

# Sort order for combined pushes and sheets. Pushes sort first when timestamps are equal.
MIXED_ARRIVAL_ORDER = ("arrived_at", "from_sheet", "origin_id", "position")
MARK_CHANGE_COLUMNS = {
    "request_id": "bigint",
    "position": "int",
    "change_type": "string",
    **ATTENDANCE.columns,
    "previous_attended": "int",
}


def open_week_partitions(
    database: Database, marks: DataFrame, **private_columns: str
) -> WorkingCopy:
    """Open the weekly attendance partitions that cover ``marks``. All attendance writers partition by week."""
    return WorkingCopy.of_segments(
        database, ATTENDANCE.name, BY_CLASS_WEEK, marks, **private_columns
    )


def with_push_arrival_order(writes: DataFrame) -> DataFrame:
    """Add the ``MIXED_ARRIVAL_ORDER`` columns to pushed records or edits."""
    return with_exprs(
        writes, arrived_at="received_at", from_sheet="0", origin_id="request_id"
    )


def with_sheet_arrival_order(sheet_marks: DataFrame) -> DataFrame:
    """Add the ``MIXED_ARRIVAL_ORDER`` columns to sheet marks."""
    return with_exprs(
        sheet_marks, arrived_at="last_updated", from_sheet="1", origin_id="sheet_id"
    )


def union_pushed_and_sheet_marks(
    records: DataFrame, sheet_marks: DataFrame
) -> DataFrame:
    """Union pushed records and sheet marks into one batch with the ``MIXED_ARRIVAL_ORDER`` columns."""
    columns = [*ATTENDANCE.columns, *MIXED_ARRIVAL_ORDER]
    return (
        with_push_arrival_order(records)
        .select(*columns)
        .union(with_sheet_arrival_order(sheet_marks).select(*columns))
    )


def build_attendance_write_log(
    existing: DataFrame,
    records: DataFrame,
    arrival_order: Sequence[str] = ARRIVAL_ORDER,
) -> WriteLog:
    """Build a write log by resolving each record against the preceding state of its key."""
    return resolve_write_conflicts(
        existing.select(*ATTENDANCE.columns),
        ATTENDANCE.key,
        LATEST_TIMESTAMP_WINS,
        records,
        arrival=arrival_order,
    )[0]


def get_mark_changes(
    existing: DataFrame,
    records: DataFrame,
    arrival_order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Return one row per record that inserted or updated a mark, with the mark's resulting state."""
    revisions = build_attendance_write_log(existing, records, arrival_order).revisions(
        "subject", "attended"
    )
    return revisions.filter("request_id IS NOT NULL").selectExpr(
        *arrival_order,
        "IF(inserts, 'insert', 'update') AS change_type",
        *ATTENDANCE.columns,
        "previous_attended"
    )


def with_nightly_cursor(
    marks: DataFrame, initial_cursor: Column | None = None
) -> DataFrame:
    """Add ``cursor_at``, the cursor that a client polling every midnight holds on each mark's ``received_on`` date."""
    daily_max = marks.groupBy("received_on").agg(F.max("last_updated").alias("newest"))
    # There is one row per calendar day, so the window needs no slicing and the result can be broadcast.
    cursors = (
        Ordering((), ("received_on",))
        .before(daily_max, cursor_at=RunningAggregate("max", "newest"))
        .drop("newest")
    )
    if initial_cursor is not None:
        cursors = cursors.withColumn("cursor_at", greatest("cursor_at", initial_cursor))
    return marks.join(broadcast(cursors), "received_on")


def build_attendance_aggregates() -> list[Column]:
    """Build the ``marks`` and ``present`` aggregates. Any code other than 1 counts as an absence."""
    return named_exprs(marks="count(*)", present="count_if(attended = 1)")


def with_semester_attendance(df: DataFrame, attendance: DataFrame) -> DataFrame:
    """Add ``marks`` and ``present`` counts, joining on student and normalized semester."""
    counts = attendance.groupBy(
        "sbrn", normalize_text("semester").alias("_semester")
    ).agg(*build_attendance_aggregates())
    joined = df.withColumn("_semester", normalize_text("semester")).join(
        counts, ["sbrn", "_semester"], "left"
    )
    return joined.selectExpr(
        *df.columns, "coalesce(marks, 0) AS marks", "coalesce(present, 0) AS present"
    )
