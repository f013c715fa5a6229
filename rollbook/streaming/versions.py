"""State helpers for streams that only need to track a table's keys and versions."""

from dataclasses import replace

from pyspark.sql import DataFrame

from rollbook.sources.catalog import Table
from rollbook.sources.database import Database
from rollbook.sources.segments import Segments


def get_versions_dataset_name(table: Table) -> str:
    """Return the name of the state dataset that stores a table's row versions."""
    return f"{table.name}_versions"


def reopen_versions(
    database: Database, table: Table, partition_expr: str, batch: DataFrame
) -> Segments:
    """Return the version segments affected by ``batch``, falling back to the base table until versions are written."""
    dataset = database.datasets.get(
        get_versions_dataset_name(table), database.datasets[table.name]
    )
    columns = {name: table.columns[name] for name in (*table.key, "version")}
    return Segments.touched_by(batch, replace(dataset, columns=columns), partition_expr)
