"""A desktop's attendance replica, synced incrementally by polling with a timestamp cursor."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, to_date

from rollbook.functions.sql import named_exprs, struct_of, with_exprs
from rollbook.operators.merge import ARRIVAL_ORDER, rewrite_affected_rows
from rollbook.plans.attendance import get_mark_changes, with_nightly_cursor
from rollbook.sources.catalog import ATTENDANCE
from rollbook.sources.scratch import stage

DAILY_ARRIVAL_ORDER = ("received_on", *ARRIVAL_ORDER)
MARK_STRUCT = struct_of(
    name for name in ATTENDANCE.columns if name not in ATTENDANCE.key
)


@dataclass(frozen=True)
class Replica:
    """Replica state: ``marks`` with an ``in_sync`` flag, ``missed`` server rows, and the ``cursor`` as a string.

    The server table is the union of the in-sync marks and the missed rows, so it need not be stored separately.
    """

    marks: DataFrame
    missed: DataFrame
    cursor: str | None

    @classmethod
    def copy_of(cls, attendance: DataFrame) -> "Replica":
        marks = attendance.select(*ATTENDANCE.columns)
        cursor = marks.selectExpr("CAST(max(last_updated) AS string)").first()[0]
        return cls(with_exprs(marks, in_sync="true"), marks.limit(0), cursor)

    def after_nightly_polls(self, records: DataFrame) -> "Replica":
        """Return the replica after the server applies each day's pushed ``records`` and is polled that night.

        All days are computed in one pass. A mark's timestamp never decreases, so each night's cursor is a running
        maximum, and a poll returns that day's changes with a timestamp greater than the cursor.
        """
        server_marks = self.marks.filter("in_sync").drop("in_sync").union(self.missed)
        dated_records = records.withColumn("received_on", to_date("received_at"))
        changes = stage(
            get_mark_changes(server_marks, dated_records, DAILY_ARRIVAL_ORDER)
        )
        saved_cursor = lit(self.cursor).cast("timestamp_ntz")
        poll_results = stage(self._outcomes(with_nightly_cursor(changes, saved_cursor)))
        return Replica(
            marks=rewrite_affected_rows(
                self.marks,
                poll_results,
                ATTENDANCE.key,
                lambda df: _with_sync_status(df, poll_results),
            ),
            missed=poll_results.filter("NOT newest <=> pulled")
            .select("*", "newest.*")
            .select(*ATTENDANCE.columns),
            cursor=changes.select(
                greatest(F.max("last_updated"), saved_cursor).cast("string")
            ).first()[0],
        )

    def _outcomes(self, changes: DataFrame) -> DataFrame:
        """Return the ``newest`` and last ``pulled`` version of each changed or previously missed mark."""
        arrival_order = struct_of(DAILY_ARRIVAL_ORDER)
        is_delivered = (
            "request_id IS NOT NULL AND (cursor_at IS NULL OR last_updated > cursor_at)"
        )
        versions = changes.unionByName(self.missed, allowMissingColumns=True)
        return versions.groupBy(*ATTENDANCE.key).agg(
            *named_exprs(
                newest=f"max_by({MARK_STRUCT}, {arrival_order})",
                pulled=f"max_by({MARK_STRUCT}, IF({is_delivered}, {arrival_order}, NULL))",
            )
        )


def _with_sync_status(marks: DataFrame, poll_results: DataFrame) -> DataFrame:
    joined = marks.selectExpr(*ATTENDANCE.key, f"{MARK_STRUCT} AS held").join(
        poll_results, list(ATTENDANCE.key), "full"
    )
    current = with_exprs(
        joined, held="coalesce(pulled, held)", in_sync="newest <=> pulled"
    ).filter("held IS NOT NULL")
    return current.select("*", "held.*").select(*ATTENDANCE.columns, "in_sync")
