"""Incrementally update the whole database from the request log and roll-call sheets."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rollbook.functions.dates import timestamp_ntz_literal
from rollbook.operators.replay import apply_edits, replay_writes, union_writes
from rollbook.plans import attendance, audit, results, sheets, students, timetable
from rollbook.plans.backlog import PUSH_ROUTES, Backlog
from rollbook.plans.feeds import summarize_feeds
from rollbook.session import run_concurrently
from rollbook.sources.catalog import (
    ATTENDANCE,
    REQUESTS,
    SHEETS,
    STUDENTS,
    SUBJECTS,
    TIMETABLE,
)
from rollbook.sources.database import Database, dataset_name, resume_database
from rollbook.sources.releases import Release, to_append_writes
from rollbook.sources.scratch import new_scratch_location, short_lived_scratch, stage

TEACHING_TABLES = {TIMETABLE.name, SUBJECTS.name, ATTENDANCE.name}


def apply_request_log(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    until: str | None = None,
) -> DataFrame:
    """Apply all manifests, pushes, bundles, sheets, deletes and resets received by ``until``, in arrival order.

    Each request sees the state left by earlier ones: a generic push can populate a column once a manifest has added
    it, and a sheet is validated against the calendar and timetable as of its arrival. Only affected tables and
    weekly attendance partitions are written. They are committed in one release with the audit logs and a request
    checkpoint, so the next run with the same ``output`` processes only new data. Returns each table's row count and
    maximum ``last_updated``.
    """
    database = resume_database(spark, source, output, "apply_request_log").sized_for(
        REQUESTS.name
    )
    is_pending, last_request_id = _pending_requests(database, until)
    is_submitted = (
        lit(True)
        if until is None
        else col("submitted_at") <= timestamp_ntz_literal(until)
    )
    output = output or new_scratch_location(spark, "output")
    with short_lived_scratch(spark):
        release = _BacklogReplayer(
            Backlog(database, is_pending, is_submitted), output
        ).write()
    published_db = release.commit(last_request_id=last_request_id)
    synced_tables = published_db.synced_tables
    return summarize_feeds(
        {name: published_db.read(dataset_name(name)) for name in synced_tables},
        synced_tables,
    )


def _pending_requests(
    database: Database, until: str | None
) -> tuple[Column, int | None]:
    """Return a filter for pending requests and the request id to checkpoint after applying them."""
    checkpoint_id = database.progress.get("last_request_id")
    is_new = lit(True) if checkpoint_id is None else col("request_id") > checkpoint_id
    new_requests = database.requests().filter(
        is_new
        if until is None
        else is_new & (col("received_at") <= timestamp_ntz_literal(until))
    )
    max_request_id = new_requests.agg(F.max("request_id")).first()[0]
    return is_new & (col("request_id") <= lit(max_request_id)), (
        checkpoint_id if max_request_id is None else max_request_id
    )


class _BacklogReplayer:
    """Replay a backlog and write its changes to a single release.

    Only sheets and the subject catalog depend on another table, so tables are replayed concurrently.
    """

    def __init__(self, backlog: Backlog, output: str | None):
        self.backlog = backlog
        self.spark = backlog.database.spark
        self.release = Release(backlog.database, output)

    def write(self) -> Release:
        """Write the affected tables and all audit logs."""
        independent_tables = sorted(
            self.backlog.touched - TEACHING_TABLES,
            key=lambda name: (name != STUDENTS.name, name),
        )
        actions = {
            name: partial(self._write_table, name) for name in independent_tables
        }
        run_concurrently(self.spark, {TIMETABLE.name: self._write_teaching, **actions})
        return self.release

    def _write_table(self, name: str, extra_edits: DataFrame | None = None) -> None:
        backlog = self.backlog
        table = self.backlog.open(name)
        if name in results.BUNDLE_ROUTES:
            extra_edits = results.build_bundle_edits(backlog.bundles, name)
        if name == STUDENTS.name:
            merged_df = students.replay_student_writes(
                table.rows, *backlog.student_writes()
            ).table
        elif name in PUSH_ROUTES:
            edits = backlog.edits(table, extra_edits)
            merged_df = replay_writes(
                table.rows,
                backlog.records(name),
                edits,
                table.key,
                PUSH_ROUTES[name].rule,
            )
        else:
            merged_df = apply_edits(
                table.rows, backlog.edits(table, extra_edits), table.key
            )
        self.release.write(table.writes(merged_df))

    def _write_teaching(self) -> None:
        """Write the timetable and the outputs that depend on its history: subjects, attendance and audit logs."""
        backlog = self.backlog
        input_actions = {
            "slots": backlog.slot_states,
            "sheets": backlog.dated_headers,
            "pushes": self._student_pushes,
        }
        slot_states, headers, student_pushes = run_concurrently(
            self.spark, input_actions
        ).values()
        actions = {
            SHEETS.name: partial(
                self._write_marks_and_logs, headers, slot_states, student_pushes
            )
        }
        if TIMETABLE.name in backlog.touched:
            timetable_writes = backlog.open(TIMETABLE.name).writes(
                timetable.get_current_slots(slot_states)
            )
            actions[TIMETABLE.name] = partial(self.release.write, timetable_writes)
            actions[SUBJECTS.name] = lambda: self._write_table(
                SUBJECTS.name, backlog.derived_subjects(slot_states)
            )
        elif SUBJECTS.name in backlog.touched:
            actions[SUBJECTS.name] = partial(self._write_table, SUBJECTS.name)
        run_concurrently(self.spark, actions)

    def _student_pushes(self) -> DataFrame:
        """Return the student pushes with stale record counts."""
        pushes = self.backlog.pushes[STUDENTS.name]
        if STUDENTS.name not in self.backlog.touched:
            return pushes
        _, edits, deletes = self.backlog.student_writes()
        stale_records = students.find_stale_records(
            pushes, self.backlog.open(STUDENTS.name).rows, edits, deletes
        )
        return stage(students.with_stale_counts(pushes, stale_records))

    def _write_marks_and_logs(
        self, headers: DataFrame, slot_states: DataFrame, student_pushes: DataFrame
    ) -> None:
        validated_sheets = stage(
            sheets.with_sheet_status_on_arrival(
                self.backlog.submitted, headers, slot_states
            )
        )
        actions = {
            ATTENDANCE.name: partial(self._write_attendance, validated_sheets),
            audit.RECEIPTS: partial(self._write_logs, validated_sheets, student_pushes),
        }
        run_concurrently(self.spark, actions)

    def _write_attendance(self, validated_sheets: DataFrame) -> None:
        backlog = self.backlog
        sheet_marks = sheets.extract_sheet_marks(validated_sheets)
        if ATTENDANCE.name not in backlog.touched and sheet_marks.isEmpty():
            return
        marks = attendance.union_pushed_and_sheet_marks(
            backlog.records(ATTENDANCE.name), sheet_marks
        )
        edits = backlog.edits(backlog.open(ATTENDANCE.name))
        edits = None if edits is None else attendance.with_push_arrival_order(edits)
        table = attendance.open_week_partitions(
            backlog.database, union_writes(None, marks, edits)
        )
        merged_df = replay_writes(
            table.rows,
            marks,
            edits,
            ATTENDANCE.key,
            attendance.LATEST_TIMESTAMP_WINS,
            attendance.MIXED_ARRIVAL_ORDER,
        )
        self.release.write(table.writes(merged_df))

    def _write_logs(
        self, validated_sheets: DataFrame, student_pushes: DataFrame
    ) -> None:
        backlog = self.backlog
        pushes = {**self.backlog.pushes, STUDENTS.name: student_pushes}
        notifying_requests = audit.union_validated_requests(
            backlog.generic,
            *(pushes[name] for name, route in PUSH_ROUTES.items() if route.notifies)
        )
        logs = audit.build_audit_logs(
            audit.union_validated_requests(
                backlog.manifests, backlog.generic, backlog.bundles, *pushes.values()
            )
        )
        logs.update(sheets.build_sheet_audit_logs(validated_sheets))
        logs[audit.EVENTS] = (
            audit.build_table_update_events(notifying_requests)
            .hint("rebalance")
            .union(logs[audit.EVENTS])
        )
        self.release.write(to_append_writes(logs))
