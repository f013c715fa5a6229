"""A range of the request log and the sheets submitted during it, each read and validated once."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from rollbook.functions.sql import with_exprs
from rollbook.operators.history import unmodified_row_history
from rollbook.operators.merge import ARRIVAL_ORDER, ConflictRule
from rollbook.operators.ordering import Ordering
from rollbook.operators.replay import WriteLog, as_edits, union_writes
from rollbook.operators.sizing import is_small
from rollbook.plans import (
    attendance,
    audit,
    generic,
    results,
    schemas,
    sheets,
    students,
    timetable,
)
from rollbook.plans.calendar import CalendarHistory
from rollbook.plans.faculty import FACULTY_PUSH
from rollbook.plans.schemas import WorkingCopy
from rollbook.sources.catalog import (
    ATTENDANCE,
    FACULTY,
    HOLIDAYS,
    SEMESTER_DATES,
    SHEETS,
    STUDENTS,
    SUBJECTS,
    TIMETABLE,
)
from rollbook.sources.database import Database
from rollbook.sources.scratch import stage, stage_all

PUSH_ROUTES = {
    ATTENDANCE.name: attendance.ATTENDANCE_PUSH,
    STUDENTS.name: students.STUDENT_PUSH,
    FACULTY.name: FACULTY_PUSH,
    TIMETABLE.name: timetable.TIMETABLE_PUSH,
    **results.RESULT_PUSHES,
}
DELETE_ROUTES = {"delete_student": STUDENTS.name, "reset_timetable": TIMETABLE.name}


def _split_by_route(requests: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Return a source DataFrame for each table's dedicated push route, and one for all other requests.

    A large log is staged with one partition per source so that each route avoids scanning every request body.
    """
    if is_small(requests):
        return dict.fromkeys(PUSH_ROUTES, requests), requests
    partition_key = when(
        (col("route") == "push") & col("table_name").isin(*PUSH_ROUTES),
        col("table_name"),
    )
    partitioned = stage(
        requests.withColumn("folder", partition_key),
        partition_by="folder",
        options={"compression": "zstd"},
    )
    return {
        name: partitioned.filter(col("folder") == name) for name in PUSH_ROUTES
    }, partitioned.filter("folder IS NULL")


class Backlog:
    """Pending requests, plus submitted sheets that have no receipt yet.

    ``database`` has the schema changes from pending manifests applied, but its rows are unchanged. ``touched`` holds
    the names of the tables affected by at least one request.
    """

    def __init__(self, database: Database, is_pending: Column, is_submitted: Column):
        requests_by_table, self.others = _split_by_route(
            database.requests().filter(is_pending)
        )
        self.manifests = schemas.read_manifests(self.others)
        additions = schemas.collect_additions(
            schemas.added_columns(self.manifests, database.tables)
        )
        self.database = schemas.evolve_schemas(database, additions)
        self.requests = self.database.requests().filter(is_pending)
        if self.database.spark is not database.spark:
            # The new columns require a separate session, and everything merged with them must use it too.
            requests_by_table, self.others = _split_by_route(self.requests)

        self.submitted = self.database.read(SHEETS.name).filter(is_submitted)
        *pushes, self.bundles, self.generic, self._headers = stage_all(
            *(
                route.read(requests_by_table[name])
                for name, route in PUSH_ROUTES.items()
            ),
            results.read_bundles(self.others),
            generic.read_generic_pushes(
                self.others,
                self.database.tables,
                schemas.map_columns_to_request_ids(additions),
            ),
            sheets.get_unprocessed_sheets(
                self.database, self.submitted.drop("attendance")
            ),
        )
        self.pushes = dict(zip(PUSH_ROUTES, pushes))
        route_table_pairs = self._addressed_tables()
        self.touched = {name for _, name in route_table_pairs}
        self._edited = {
            name for route, name in route_table_pairs if route == generic.ROUTE
        }

    def _addressed_tables(self) -> list[tuple[str, str]]:
        """Collect the distinct (route, table) pairs of the requests that take effect."""
        applied = [
            pushes.filter(audit.IS_APPLIED)
            for pushes in (self.generic, *self.pushes.values())
        ]
        other_requests = [
            (self.bundles.filter(f"size({name}) > 0"), name)
            for name in results.BUNDLE_ROUTES
        ]
        other_requests += [
            (self.others.filter(col("route") == route), name)
            for route, name in DELETE_ROUTES.items()
        ]
        pairs = [df.select("route", "table_name") for df in applied]
        pairs += [df.select("route", lit(name)) for df, name in other_requests]
        return reduce(DataFrame.union, pairs).distinct().collect()

    def open(self, table_name: str) -> WorkingCopy:
        """Open a working copy of a table in its state before the backlog."""
        return WorkingCopy.of(self.database, table_name)

    def records(self, table_name: str) -> DataFrame:
        """Return the accepted records from a table's dedicated push route."""
        return PUSH_ROUTES[table_name].records(self.pushes[table_name])

    def edits(
        self, working_copy: WorkingCopy, extra_edits: DataFrame | None = None
    ) -> DataFrame | None:
        """Union a table's generic edits with ``extra_edits``. Return None if neither is present."""
        if working_copy.table.name not in self._edited:
            return extra_edits
        edits = working_copy.edits(self.generic)
        return (
            edits
            if extra_edits is None
            else edits.unionByName(extra_edits, allowMissingColumns=True)
        )

    def student_writes(self) -> students.StudentWrites:
        edits = self.open(STUDENTS.name).edits(self.generic)
        return students.StudentWrites(
            self.records(STUDENTS.name),
            edits,
            students.get_student_deletes(self.others),
        )

    def slot_states(self) -> DataFrame:
        """Return the full state history of the timetable slots, suitable for repeated reads."""
        slots = self.open(TIMETABLE.name)
        resets = timetable.get_class_resets(self.others)
        if TIMETABLE.name not in self.touched:
            return unmodified_row_history(slots.rows)
        return stage(
            timetable.slot_states(
                slots.rows, self.records(TIMETABLE.name), self.edits(slots), resets
            )
        )

    def derived_subjects(self, slot_states: DataFrame) -> DataFrame:
        """Return edits that add missing subjects from timetable pushes to the catalog."""
        pushes = self.pushes[TIMETABLE.name]
        catalog = self.open(SUBJECTS.name).rows
        new_subjects = timetable.derive_new_subjects(slot_states, pushes, catalog)
        return as_edits(with_exprs(new_subjects, position="0"), [])

    def calendar(self) -> CalendarHistory:
        bounds = self.open(SEMESTER_DATES.name)
        holidays = self.open(HOLIDAYS.name)
        edits = bounds.edits(self.generic)
        ordering = Ordering.of(edits, SEMESTER_DATES.key, ARRIVAL_ORDER)
        write_log = WriteLog.judge(
            union_writes(bounds.rows, None, edits), ordering, ConflictRule()
        )
        holiday_writes = union_writes(holidays.rows, None, holidays.edits(self.generic))
        return CalendarHistory(
            write_log.revisions("start_date", "end_date"), holiday_writes
        )

    def dated_headers(self) -> DataFrame:
        """Return sheet headers checked against the calendar as of each sheet's arrival."""
        return sheets.with_calendar_on_arrival(
            self._headers, self.requests, self.calendar()
        )
