"""Jobs that write both result tables in one release."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.merge import upsert
from rollbook.operators.replay import replay_writes
from rollbook.plans.audit import build_audit_logs, union_validated_requests
from rollbook.plans.results import (
    BUNDLE_ROUTES,
    RESULT_PUSHES,
    union_result_tables,
    build_bundle_edits,
    read_bundles,
    skipped_tables,
)
from rollbook.plans.schemas import WorkingCopy
from rollbook.sources.database import open_database
from rollbook.sources.releases import publish
from rollbook.sources.scratch import stage, stage_all

SKIPPED_TABLES = "skipped_tables"


def sync_results_bundle(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert multi-table bundles into both result tables, applying each bundle atomically.

    Bundle entries for other tables are skipped and listed in ``skipped_tables``.
    """
    database = open_database(spark, source)
    bundles = stage(read_bundles(database.requests()))
    writes = {SKIPPED_TABLES: skipped_tables(bundles), **build_audit_logs(bundles)}
    for name, route in BUNDLE_ROUTES.items():
        table = WorkingCopy.of(database, name)
        writes[name] = table.restore(
            upsert(
                table.rows, route.records(bundles, name), route.table.key, route.rule
            )
        )
    published_db = publish(database, output, writes)
    return union_result_tables(
        {name: published_db.read(name) for name in BUNDLE_ROUTES}
    )


def replay_results(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rebuild both result tables from single-table pushes and bundles; only bundles can change a version."""
    database = open_database(spark, source)
    requests = database.requests()
    bundles, *pushes = stage_all(
        read_bundles(requests),
        *(route.read(requests) for route in RESULT_PUSHES.values())
    )
    writes = {
        SKIPPED_TABLES: skipped_tables(bundles),
        **build_audit_logs(union_validated_requests(bundles, *pushes)),
    }
    for (name, route), table_pushes in zip(RESULT_PUSHES.items(), pushes):
        table = WorkingCopy.of(database, name)
        merged_df = replay_writes(
            table.rows,
            route.records(table_pushes),
            build_bundle_edits(bundles, name),
            route.table.key,
            route.rule,
        )
        writes[name] = table.restore(merged_df)
    published_db = publish(database, output, writes)
    return union_result_tables(
        {name: published_db.read(name) for name in RESULT_PUSHES}
    )
