"""Schema evolution and migration jobs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.dates import utc_now
from rollbook.plans.audit import build_audit_logs
from rollbook.plans.schemas import (
    added_columns,
    collect_additions,
    evolve_schemas,
    read_manifests,
    read_with_defaults,
    with_keys,
)
from rollbook.sources.catalog import STUDENTS
from rollbook.sources.database import dataset_name, open_database
from rollbook.sources.releases import Release, publish
from rollbook.sources.scratch import stage

ADDED_COLUMNS = "added_columns"


def evolve_schema(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    keys: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Evolve table schemas from client manifests and return the added columns. Nothing is ever dropped.

    New tables are created empty. Existing tables are published with the extended schema without rewriting their
    files, so the cost of adding a column is independent of table size. Manifests do not define primary keys, so
    ``keys`` supplies them for new tables that need to accept generic pushes.
    """
    database = open_database(spark, source)
    manifests = stage(read_manifests(database.requests()))
    release = Release(database, output)
    release.write(
        {
            ADDED_COLUMNS: added_columns(manifests, database.tables),
            **build_audit_logs(manifests),
        }
    )
    additions = collect_additions(release.database.read(ADDED_COLUMNS))
    release.database = with_keys(
        evolve_schemas(release.database, additions), keys or {}
    )
    new_datasets = {
        dataset_name(row.table_name) for row in additions if row.table_created
    }
    return (
        release.write({name: release.database.read(name) for name in new_datasets})
        .commit()
        .read(ADDED_COLUMNS)
    )


def upgrade_student_table(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    upgraded_at: str | None = None,
) -> DataFrame:
    """Rewrite a students table whose files mix old and current schemas using the current schema.

    Columns missing from a file get their defaults; a missing ``last_updated`` gets ``upgraded_at`` (default: now).
    Existing nulls are preserved.
    """
    database = open_database(spark, source)
    dataset = database.datasets[STUDENTS.name]
    upgraded_df = read_with_defaults(
        database.spark,
        dataset.paths,
        database.tables[STUDENTS.name],
        upgraded_at or utc_now(),
    )
    return publish(database, output, {STUDENTS.name: upgraded_df}).read(STUDENTS.name)
