"""Jobs that write the timetable and the subject catalog."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.merge import insert_missing
from rollbook.plans.audit import build_audit_logs
from rollbook.plans.schemas import WorkingCopy
from rollbook.plans.timetable import (
    TIMETABLE_PUSH,
    get_class_resets,
    slot_states,
    get_current_slots,
    derive_new_subjects,
    derive_subjects_from_slots,
    exclude_reset_classes,
)
from rollbook.sources.catalog import SUBJECTS, TIMETABLE
from rollbook.sources.database import Database, open_database
from rollbook.sources.releases import publish
from rollbook.sources.scratch import stage


def _apply_pushes(
    database: Database, output: str | None, resets: DataFrame | None
) -> DataFrame:
    slots = WorkingCopy.of(database, TIMETABLE.name)
    subjects = WorkingCopy.of(database, SUBJECTS.name)
    pushes = stage(TIMETABLE_PUSH.read(database.requests()))
    states = stage(
        slot_states(slots.rows, TIMETABLE_PUSH.records(pushes), resets=resets)
    )
    new_subjects = derive_new_subjects(states, pushes, subjects.rows)
    catalog = subjects.rows.unionByName(new_subjects, allowMissingColumns=True)
    table_writes = {
        **slots.writes(get_current_slots(states)),
        **subjects.writes(catalog),
    }
    return publish(
        database, output, {**table_writes, **build_audit_logs(pushes, notify=True)}
    ).read(TIMETABLE.name)


def sync_timetable(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert pushed slots by version, and add subjects present in the timetable after any push to the catalog."""
    return _apply_pushes(open_database(spark, source), output, None)


def replay_timetable(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rebuild the timetable from interleaved pushes and resets, e.g. when a client resets a class and resends it."""
    database = open_database(spark, source)
    return _apply_pushes(database, output, get_class_resets(database.requests()))


def reset_timetable(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Delete all slots for classes with a reset request, matching class names case-insensitively."""
    database = open_database(spark, source)
    slots = WorkingCopy.of(database, TIMETABLE.name)
    remaining_df = slots.restore(
        exclude_reset_classes(slots.rows, get_class_resets(database.requests()))
    )
    return publish(database, output, {TIMETABLE.name: remaining_df}).read(
        TIMETABLE.name
    )


def derive_subjects(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Insert timetable subjects that are missing from the catalog; ``added`` flags the new rows."""
    database = open_database(spark, source)
    subjects = WorkingCopy.of(database, SUBJECTS.name)
    catalog = insert_missing(
        subjects.rows,
        derive_subjects_from_slots(database.read(TIMETABLE.name)),
        SUBJECTS.key,
    )
    publish(database, output, {SUBJECTS.name: subjects.restore(catalog)})
    return catalog.select(*SUBJECTS.columns, "added")
