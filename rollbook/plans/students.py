"""Rules for students: versioned pushes, generic edits with a sticky struck-off status, deletes and rosters."""

from dataclasses import replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from rollbook.functions.sql import named_exprs, with_exprs
from rollbook.operators.history import DeleteRequests, build_row_history
from rollbook.operators.merge import ARRIVAL_ORDER, ConflictRule
from rollbook.operators.ordering import RunningAggregate
from rollbook.operators.replay import (
    IS_EDIT,
    IS_RECORD,
    WriteLog,
    resolve_write_conflicts,
)
from rollbook.plans.audit import union_validated_requests
from rollbook.plans.generic import read_generic_pushes
from rollbook.plans.pushes import (
    PushRoute,
    CleaningRule,
    received_at_if_blank,
    default_if_absent,
    get_record_field,
)
from rollbook.plans.schemas import WorkingCopy
from rollbook.sources.catalog import COLUMN_DEFAULTS, STUDENTS
from rollbook.sources.scratch import stage_all


def _build_version_rule() -> CleaningRule:
    """Normalize inconsistent desktop versions: truncate numbers, parse integer strings, map numeric 0 or junk to 1."""
    json_field = get_record_field("version")
    number = f"try_cast({json_field.text} AS double)"
    return CleaningRule(rf"""CASE WHEN {json_field.is_string}
                  THEN IF({json_field.text} RLIKE r'\A *[+-]?\d+ *\z', try_cast({json_field.text} AS int), 1)
                  WHEN {number} != 0 THEN try_cast({number} AS int) ELSE 1 END""")


def _build_session_year_rule() -> CleaningRule:
    """Fill a blank session year from the student number, which starts with the year of admission."""
    json_field = get_record_field("session_year")
    sbrn = get_record_field("sbrn").text
    is_blank = (
        rf"coalesce({json_field.text}, '') RLIKE r'(?U)\A\s*\z' AND length({sbrn}) > 1"
    )
    admission_year = rf"'20' || regexp_substr({sbrn}, r'\A\d\d')"
    return CleaningRule(
        f"IF({is_blank}, {admission_year}, {json_field.typed('string')})",
        forgiven=is_blank,
    )


STUDENT_PUSH = PushRoute(
    STUDENTS,
    ConflictRule(
        guards={
            "version": "version",
            "status_priority": "coalesce(status_priority, 0)",
        },
        ties_overwrite=False,
        keeps=("sync_id", "sync_pending", "status_locked"),
        locks={"academic_status": "status_locked"},
        admits="version >= 0",
    ),
    repairs={
        "version": _build_version_rule(),
        "session_year": _build_session_year_rule(),
        "academic_status": default_if_absent(STUDENTS, "academic_status"),
        "is_deleted": default_if_absent(STUDENTS, "is_deleted"),
        "last_updated": received_at_if_blank("last_updated"),
    },
    ignores=("sync_pending", "status_locked"),
    skips=f"coalesce({get_record_field('sbrn').text}, '') = ''",
    notifies=True,
    is_busy=True,
)
# Minimal conflict rule for tracking only the version column.
HIGHEST_VERSION_WINS = ConflictRule(
    guards={"version": "version"}, admits=STUDENT_PUSH.rule.admits
)

IS_STUDENT_WRITE = "route = 'delete_student' OR (route IN ('push', 'push_generic') AND table_name = 'students')"
DELETION_SCOPE = {"sbrn": "sbrn"}
ROSTER_KEY = ["roster_department", "roster_semester", "roster_section"]


def find_stale_records(
    pushes: DataFrame,
    target: DataFrame,
    edits: DataFrame | None = None,
    deletes: DataFrame | None = None,
) -> DataFrame:
    """Return the ``request_id`` and ``position`` of records whose version is below the student's pre-push version.

    A missing row or null version counts as 0. Processing each push in version order avoids comparing a record
    with a higher version from the same push, and does not change the student's final version.
    """
    version_columns = ["sbrn", "version"]
    records = STUDENT_PUSH.records(pushes).selectExpr(
        *ARRIVAL_ORDER, *version_columns, "version AS turn"
    )
    edits = (
        None
        if edits is None
        else edits.select(*ARRIVAL_ORDER, *version_columns, "sets")
    )
    order_by = ("request_id", "turn", "position")
    log, _ = resolve_write_conflicts(
        target.select(*version_columns),
        STUDENTS.key,
        HIGHEST_VERSION_WINS,
        records,
        edits,
        deletes,
        order_by,
    )
    is_stale = f"{IS_RECORD} AND version < coalesce(previous_version, 0)"
    return log.with_previous("version").rows.filter(is_stale).select(*ARRIVAL_ORDER)


def with_stale_counts(pushes: DataFrame, stale_records: DataFrame) -> DataFrame:
    """Count each student push's stale records as ``rows_stale``. If all are stale, mark the push ``up_to_date``."""
    return with_exprs(
        pushes.drop("records").join(
            stale_records.groupBy("request_id").count(), "request_id", "left"
        ),
        status="IF(count = rows_processed, 'up_to_date', status)",
        rows_processed="rows_processed - coalesce(count, 0)",
        rows_stale="coalesce(count, 0)",
    ).drop("count")


def get_student_deletes(requests: DataFrame) -> DataFrame:
    """Return the ``request_id`` and ``sbrn`` of every request to hard-delete a student."""
    return requests.filter(
        "route = 'delete_student' AND params.sbrn IS NOT NULL"
    ).select("request_id", "params.sbrn")


def resolve_statuses(log: WriteLog) -> WriteLog:
    """Add ``sent_status``, ``previous_status`` and the resolved ``academic_status`` to every edit.

    A student stays struck off until an edit sets ``ACTIVE`` or a versioned record overwrites the status. The status
    before an edit is therefore ``STRUCK_OFF`` if it was set and not since cleared, and otherwise the last explicit
    status. Records in the same push are resolved independently, and only the last one affects later pushes.
    """
    ordering = log.ordering
    df = ordering.after(log.rows, _next_request=RunningAggregate("min", "request_id"))
    df = with_exprs(df, sent_status="nullif(upper(academic_status), '')")
    is_last_in_push = "_next_request IS DISTINCT FROM request_id"

    def get_latest_status(edit_condition: str) -> RunningAggregate:
        condition = f"IF({IS_EDIT}, {is_last_in_push} AND {edit_condition}, {log.writes_to('academic_status')})"
        return ordering.latest("upper(academic_status)", condition)

    df = ordering.before(
        df,
        _stated=get_latest_status("sent_status IS NOT NULL"),
        _decisive=get_latest_status("sent_status IN ('ACTIVE', 'STRUCK_OFF')"),
        _known=RunningAggregate("max", f"IF({IS_EDIT}, {is_last_in_push}, applies)"),
    )
    default_status = COLUMN_DEFAULTS["academic_status"]
    previous_status = f"""CASE WHEN _decisive.value = 'STRUCK_OFF' THEN 'STRUCK_OFF'
                        WHEN _stated IS NOT NULL THEN _stated.value WHEN _known THEN {default_status} END"""
    resolved_status = f"""CASE WHEN NOT {IS_EDIT} THEN academic_status
                        WHEN previous_status = 'STRUCK_OFF' AND NOT sent_status <=> 'ACTIVE' THEN 'STRUCK_OFF'
                        ELSE coalesce(sent_status, IF(_known, previous_status, {default_status})) END"""
    return replace(
        log,
        rows=with_exprs(
            with_exprs(df, previous_status=previous_status),
            academic_status=resolved_status,
        ),
    )


class ReplayResult(NamedTuple):
    """The affected student rows ``before`` and ``after`` a replay, and the remaining ``untouched`` rows."""

    before: DataFrame
    after: DataFrame
    untouched: DataFrame

    @property
    def table(self) -> DataFrame:
        return self.untouched.unionByName(self.after)


def replay_student_writes(
    target: DataFrame,
    records: DataFrame | None,
    edits: DataFrame,
    deletes: DataFrame | None = None,
) -> ReplayResult:
    """Apply versioned records, generic edits and hard deletes to ``target`` in arrival order."""
    log, split = resolve_write_conflicts(
        target, STUDENTS.key, STUDENT_PUSH.rule, records, edits, deletes, narrow=True
    )
    if deletes is not None:
        log = log.since_last_delete()
    return ReplayResult(
        split.addressed, resolve_statuses(log).final_rows(target.columns), split.others
    )


class StudentWrites(NamedTuple):
    """The writes requested through the three student routes: versioned records, generic edits and deletes."""

    records: DataFrame
    edits: DataFrame
    deletes: DataFrame

    @property
    def keys(self) -> DataFrame:
        return reduce(
            DataFrame.union, (writes.select(*STUDENTS.key) for writes in self)
        )


def read_student_requests(
    students: WorkingCopy, requests: DataFrame
) -> tuple[StudentWrites, DataFrame]:
    """Return the accepted student writes in ``requests`` and the validated pushes."""
    generic_pushes = read_generic_pushes(
        requests.filter(f"table_name = '{STUDENTS.name}'"),
        {STUDENTS.name: students.table},
    )
    versioned_pushes, generic_pushes = stage_all(
        STUDENT_PUSH.read(requests), generic_pushes
    )
    writes = StudentWrites(
        STUDENT_PUSH.records(versioned_pushes),
        students.edits(generic_pushes),
        get_student_deletes(requests),
    )
    return writes, union_validated_requests(versioned_pushes, generic_pushes)


def build_student_states(
    target: DataFrame, writes: StudentWrites, *columns: str
) -> DataFrame:
    """Build student row history across all three routes, tracking ``columns`` and those the conflict rule needs."""
    rule = STUDENT_PUSH.rule
    deletes = DeleteRequests(writes.deletes, DELETION_SCOPE)
    projected = target.select(
        *STUDENTS.key, *rule.guards, *rule.locks, *rule.locks.values(), *columns
    )
    return build_row_history(
        projected,
        STUDENTS.key,
        rule,
        writes.records,
        writes.edits,
        deletes,
        amend=resolve_statuses,
    )


def build_roster_entries(students: DataFrame) -> DataFrame:
    """Return one row per active, unlocked student and roster: one for their section and one for the whole class."""
    active_students = students.filter(
        "coalesce(status_locked, 0) = 0 AND upper(coalesce(academic_status, 'ACTIVE')) = 'ACTIVE'"
    )
    return active_students.selectExpr(
        "*",
        "lower(coalesce(department, '')) AS roster_department",
        "lower(coalesce(semester, '')) AS roster_semester",
        "explode(array_distinct(array(lower(coalesce(section, '')), 'all'))) AS roster_section",
    )


def with_roster_key(df: DataFrame, prefix: str = "") -> DataFrame:
    """Add the roster join key, derived from each row's lowercased department, semester and section."""
    key_exprs = {
        name: f"lower({prefix}{name.removeprefix('roster_')})" for name in ROSTER_KEY
    }
    return df.select("*", *named_exprs(**key_exprs))
