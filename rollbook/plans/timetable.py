"""Rules for the weekly timetable and the subject catalog derived from it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.sql import named_exprs, with_exprs
from rollbook.operators.history import DeleteRequests, build_row_history
from rollbook.operators.merge import ConflictRule, first_per_key, without
from rollbook.operators.ordering import RunningAggregate, aggregate_as_of
from rollbook.plans.audit import IS_APPLIED
from rollbook.plans.calendar import CLASS_KEY
from rollbook.plans.pushes import PushRoute, received_at_if_blank, default_if_absent
from rollbook.sources.catalog import SUBJECTS, TIMETABLE

TIMETABLE_PUSH = PushRoute(
    TIMETABLE,
    ConflictRule(guards={"version": "version"}, keeps=("id", "sync_pending")),
    repairs={
        "last_updated": received_at_if_blank("last_updated"),
        "version": default_if_absent(TIMETABLE, "version"),
    },
    ignores=("id", "sync_pending"),
    notifies=True,
)

CATALOG_KEY = {f"_{name}": f"lower(trim({name}))" for name in SUBJECTS.key}
CATALOG_ENTRY = {**CATALOG_KEY, "catalog_name": "subject_name", "catalog_type": "type"}


def with_catalog_entries(slots: DataFrame, subjects: DataFrame) -> DataFrame:
    """Left join the subject catalog to add ``catalog_name`` and ``catalog_type``.

    Join keys are trimmed and lowercased, so a slot yields one row per matching spelling in the catalog.
    """
    entries = subjects.select(*named_exprs(**CATALOG_ENTRY))
    return (
        with_exprs(slots, **CATALOG_KEY)
        .join(entries, list(CATALOG_KEY), "left")
        .drop(*CATALOG_KEY)
    )


def derive_subjects_from_slots(slots: DataFrame) -> DataFrame:
    """Build one catalog row per subject in ``slots``, using its ID as the name and the minimum slot type."""
    subjects = (
        slots.filter("subject_id IS NOT NULL")
        .groupBy(*SUBJECTS.key)
        .agg(F.min("type").alias("type"))
    )
    return with_exprs(subjects, subject_name="subject_id")


def get_class_resets(requests: DataFrame) -> DataFrame:
    """Return the ``request_id`` and class key of each timetable reset request."""
    resets = requests.filter("route = 'reset_timetable'").select(
        "request_id", "params.department", "params.semester"
    )
    return resets.select("request_id", *named_exprs(**CLASS_KEY)).dropna()


def exclude_reset_classes(slots: DataFrame, resets: DataFrame) -> DataFrame:
    """Filter out slots whose class appears in ``resets``."""
    return without(
        with_exprs(slots, **CLASS_KEY), resets.select(*CLASS_KEY).distinct(), CLASS_KEY
    ).drop(*CLASS_KEY)


def slot_states(
    stored: DataFrame,
    records: DataFrame,
    edits: DataFrame | None = None,
    resets: DataFrame | None = None,
) -> DataFrame:
    """Build the timetable's row history from pushes, generic edits and resets. See ``build_row_history``."""
    deletes = None if resets is None else DeleteRequests(resets, CLASS_KEY)
    return build_row_history(
        stored, TIMETABLE.key, TIMETABLE_PUSH.rule, records, edits, deletes
    )


def get_current_slots(history: DataFrame) -> DataFrame:
    """Return the current timetable rows from the history built by ``slot_states``."""
    return history.filter("valid_to IS NULL").drop("request_id", "valid_to")


def derive_new_subjects(
    history: DataFrame, pushes: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Derive a catalog row for each timetable subject missing from ``catalog``.

    Equivalent to running ``derive_subjects_from_slots`` after every push and keeping the first row per subject, so
    subjects whose slots were later replaced or deleted are included. ``request_id`` is the push that added the row.
    """
    slots = history.filter("subject_id IS NOT NULL").selectExpr(
        *SUBJECTS.key, "type", "request_id AS since", "valid_to"
    )
    slots = without(slots, catalog.select(*SUBJECTS.key), SUBJECTS.key)
    next_push = {"request_id": RunningAggregate("min", "request_id")}
    with_next_push = aggregate_as_of(
        slots,
        pushes.filter(IS_APPLIED),
        [],
        "since",
        "request_id",
        next_push,
        forward=True,
    )
    valid_at_push = with_next_push.filter(
        "request_id IS NOT NULL AND (request_id >= valid_to) IS NOT TRUE"
    ).drop("since", "valid_to")
    new_subjects = first_per_key(
        valid_at_push, SUBJECTS.key, ["request_id", "type IS NULL", "type"]
    )
    return with_exprs(new_subjects, subject_name="subject_id")
