"""Jobs that upsert generic pushes into any keyed table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from rollbook.functions.sql import named_exprs, literal
from rollbook.functions.wire import (
    ROW_IDENTIFIER_COLUMNS,
    format_as_text,
    row_identifier_exprs,
)
from rollbook.operators.replay import apply_edits
from rollbook.plans import schemas
from rollbook.plans.audit import (
    EVENTS,
    IS_APPLIED,
    build_audit_logs,
    build_table_update_events,
    union_validated_requests,
)
from rollbook.plans.generic import read_generic_pushes
from rollbook.plans.schemas import WorkingCopy
from rollbook.plans.students import replay_student_writes
from rollbook.sources.catalog import (
    COLLEGE_TABLES,
    DEPARTMENTS,
    FACULTY,
    HOLIDAYS,
    SYNC_EXCLUDED_TABLES,
    OPTIONAL_TABLES,
    SEMESTER_DATES,
    STUDENTS,
    SUBJECTS,
)
from rollbook.sources.database import Database, Dataset, dataset_name, open_database
from rollbook.sources.releases import publish
from rollbook.sources.scratch import stage

# Tables maintained primarily through generic pushes.
MASTER_TABLES = tuple(
    table.name
    for table in (FACULTY, SUBJECTS, SEMESTER_DATES, HOLIDAYS, *OPTIONAL_TABLES)
)
DUPLICATE_DEPARTMENT_NAMES = "shared_department_names"


def sync_generic_tables(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tables: Sequence[str] | None = None,
) -> DataFrame:
    """Apply generic pushes to ``tables`` in arrival order, using last-write-wins on the columns in each push.

    Defaults to the master tables and client-created keyed tables. Each modified table is published in full with typed
    columns. Pushes for unknown, keyless or sync-excluded tables are quarantined, and those for other keyed tables are
    deferred to another run. The result lists, as strings, the final values of every row targeted by a push.
    """
    database = open_database(spark, source)
    keyed_tables = {name for name, table in database.synced_tables.items() if table.key}
    tables = (
        [*MASTER_TABLES, *sorted(keyed_tables - set(COLLEGE_TABLES))]
        if tables is None
        else tables
    )
    invalid_tables = sorted(set(tables) - keyed_tables)
    if invalid_tables or not tables:
        raise ValueError(f"expected keyed, synced tables, but got {invalid_tables}")
    is_deferred = col("table_name").isin(sorted(keyed_tables - set(tables)))
    pushes = stage(
        read_generic_pushes(
            database.requests().filter(~is_deferred.eqNullSafe(True)), database.tables
        )
    )
    writes, affected_keys = _apply_generic_pushes(database, pushes)
    if DEPARTMENTS.name in tables:
        writes[DUPLICATE_DEPARTMENT_NAMES] = _find_duplicate_names(
            writes.get(DEPARTMENTS.name, database.read(DEPARTMENTS.name))
        )

    published = publish(
        database, output, {**writes, **build_audit_logs(pushes, notify=True)}
    )
    cells_df = _to_cell_maps(
        published, [name for name in tables if dataset_name(name) in writes]
    )
    affected_df = cells_df.join(
        affected_keys.select(*ROW_IDENTIFIER_COLUMNS).distinct(),
        list(ROW_IDENTIFIER_COLUMNS),
        "left_semi",
    )
    return affected_df.selectExpr(
        *ROW_IDENTIFIER_COLUMNS, "explode(cells) AS (column_name, value)"
    )


def sync_client_tables(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    keys: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Create the tables defined in client manifests, assign the declared ``keys``, and upsert generic pushes.

    A push can use only columns added by earlier manifests, and is rejected until all its table's key columns exist.
    Tables are published with their column types and keys. The result lists each final row with its non-key values as
    string ``cells``, sorted by column name, and the last push that targeted it. An empty table yields one placeholder row.
    """
    database = open_database(spark, source)
    manifests = stage(schemas.read_manifests(database.requests()))
    is_college_table = col("table_name").isin(*COLLEGE_TABLES).eqNullSafe(True)
    new_columns_df = schemas.added_columns(manifests, database.tables)
    additions = schemas.collect_additions(
        new_columns_df.filter(
            ~is_college_table & ~col("table_name").isin(*SYNC_EXCLUDED_TABLES)
        )
    )
    database = schemas.evolve_schemas(database, additions)
    client_schemas = {
        name: table.columns
        for name, table in database.synced_tables.items()
        if name not in COLLEGE_TABLES
    }
    valid_keys = {
        name: key
        for name, key in (keys or {}).items()
        if set(key) <= set(client_schemas.get(name, ()))
    }
    database = schemas.with_keys(database, valid_keys)

    requests = database.requests().filter(~is_college_table)
    pushes = stage(
        read_generic_pushes(
            requests, database.tables, schemas.map_columns_to_request_ids(additions)
        )
    )
    writes, affected_keys = _apply_generic_pushes(database, pushes)
    unwritten_datasets = [
        name
        for name in map(dataset_name, client_schemas)
        if not database.datasets[name].paths
    ]
    logs = {
        **build_audit_logs(union_validated_requests(manifests, pushes)),
        EVENTS: build_table_update_events(pushes).hint("rebalance"),
    }
    published = publish(
        database,
        output,
        {
            **{name: database.read(name) for name in unwritten_datasets},
            **writes,
            **logs,
        },
    )

    latest_pushes = affected_keys.groupBy(*ROW_IDENTIFIER_COLUMNS).agg(
        F.max("request_id").alias("request_id")
    )
    cells_df = _to_cell_maps(
        published, [name for name in client_schemas if published.tables[name].key]
    )
    table_names_df = published.spark.range(1).select(
        explode(lit(list(client_schemas)).cast("array<string>")).alias("table_name")
    )
    empty_tables_df = table_names_df.join(
        cells_df.select("table_name").distinct(), "table_name", "left_anti"
    )
    result_df = cells_df.join(
        latest_pushes, list(ROW_IDENTIFIER_COLUMNS), "left"
    ).unionByName(empty_tables_df, allowMissingColumns=True)
    cells_expr = "transform(sort_array(map_entries(cells)), cell -> struct(cell.key AS column_name, cell.value AS value))"
    output_exprs = named_exprs(
        row_key="coalesce(row_key, array())", cells=f"coalesce({cells_expr}, array())"
    )
    return result_df.select("table_name", *output_exprs, "request_id")


def _apply_generic_pushes(
    database: Database, pushes: DataFrame
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Apply validated pushes. Return updated tables by dataset name, and each edit's row identifier and request id."""
    writes = {}
    affected_keys = Dataset({**ROW_IDENTIFIER_COLUMNS, "request_id": "bigint"}).read(
        database.spark
    )
    for (name,) in pushes.filter(IS_APPLIED).select("table_name").distinct().collect():
        working_copy = WorkingCopy.of(database, name)
        edits = working_copy.edits(pushes)
        if name == STUDENTS.name:
            merged = replay_student_writes(working_copy.rows, None, edits).table
        else:
            merged = apply_edits(working_copy.rows, edits, working_copy.key)
        writes[dataset_name(name)] = working_copy.restore(merged)
        affected_keys = affected_keys.union(
            edits.selectExpr(
                *row_identifier_exprs(name, working_copy.key), "request_id"
            )
        )
    return writes, affected_keys


def _find_duplicate_names(departments: DataFrame) -> DataFrame:
    """Find department names with multiple ids, which occur when two desktops each create the same department."""
    grouped = departments.filter("name IS NOT NULL").groupBy("name")
    return grouped.agg(
        *named_exprs(ids="count(*)", lowest_id="min(id)", highest_id="max(id)")
    ).filter("ids > 1")


def _to_cell_maps(database: Database, table_names: Sequence[str]) -> DataFrame:
    """Union the given tables, collecting each row's non-key columns into a ``cells`` map."""
    cells_df = Dataset({**ROW_IDENTIFIER_COLUMNS, "cells": "map<string,string>"}).read(
        database.spark
    )
    tables = database.tables
    for table in map(tables.get, table_names):
        map_entries = [
            f"{literal(c)}, {format_as_text(c, t)}"
            for c, t in table.columns.items()
            if c not in table.key
        ]
        output_exprs = [
            *row_identifier_exprs(table.name, table.key),
            f"map({', '.join(map_entries)}) AS cells",
        ]
        cells_df = cells_df.union(
            database.read(dataset_name(table.name)).selectExpr(*output_exprs)
        )
    return cells_df
