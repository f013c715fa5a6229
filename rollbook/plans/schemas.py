"""Schema evolution: apply client manifests and read files written before a column existed."""

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructField, StructType

from rollbook.functions.json_values import parse_json_strict
from rollbook.functions.sql import named_exprs, literal, with_exprs
from rollbook.plans.audit import judged
from rollbook.plans.generic import AddedBy, build_generic_edits
from rollbook.sources.catalog import COLLEGE_TABLES, COLUMN_DEFAULTS, Table
from rollbook.sources.database import Database, Dataset, dataset_name
from rollbook.sources.releases import Write
from rollbook.sources.segments import ReplaceSegments, Segments

# Maps the types that desktops declare to Spark types. Any other type maps to string.
DECLARED_TYPES = {"INTEGER": "int", "REAL": "double", "BLOB": "binary"}
# Distinguishes a job's internal columns from client-added columns in a table's files.
PRIVATE_PREFIX = "_rollbook_private_"


def read_manifests(requests: DataFrame) -> DataFrame:
    """Return manifests as validated requests, with ``declare`` mapping each table to its column names and types."""
    pushes = requests.filter("route = 'push_schema'")
    parsed = with_exprs(
        pushes, declare=parse_json_strict("body", "map<string,map<string,string>>")
    )
    reason = """CASE WHEN declare IS NULL THEN 'body is not a JSON object'
                     WHEN size(declare) = 0 THEN 'empty manifest' END"""
    return judged(
        with_exprs(parsed, reason=reason),
        "IF(reason IS NULL, 'success', 'rejected')",
        "0",
        "declare",
    )


def added_columns(manifests: DataFrame, tables: Mapping[str, Table]) -> DataFrame:
    """Return one row per column that the manifests add to ``tables``, using its earliest declaration."""
    declared_tables = manifests.selectExpr(
        "request_id", "explode(declare) AS (table_name, columns)"
    )
    declared_columns = declared_tables.selectExpr(
        "request_id", "table_name", "explode(columns) AS (column_name, declared)"
    )
    valid_columns = declared_columns.filter("table_name != '' AND column_name != ''")
    when_clauses = " ".join(
        f"WHEN '{name}' THEN '{data_type}'"
        for name, data_type in DECLARED_TYPES.items()
    )
    data_type = (
        f"CASE upper(min_by(declared, request_id)) {when_clauses} ELSE 'string' END"
    )
    first_declarations = valid_columns.groupBy("table_name", "column_name").agg(
        *named_exprs(data_type=data_type, request_id="min(request_id)")
    )
    first_table_requests = valid_columns.groupBy("table_name").agg(
        *named_exprs(first_request_id="min(request_id)")
    )

    schemas_json = literal(
        json.dumps({name: list(table.columns) for name, table in tables.items()})
    )
    existing_columns = (
        f"from_json({schemas_json}, 'map<string,array<string>>')[table_name]"
    )
    additions = first_declarations.filter(
        f"array_contains({existing_columns}, column_name) IS NOT TRUE"
    ).join(first_table_requests, "table_name")
    return additions.selectExpr(
        *first_declarations.columns,
        f"{existing_columns} IS NULL AND request_id = first_request_id AS table_created",
    )


def collect_additions(additions: DataFrame) -> list[Row]:
    """Collect all ``added_columns`` rows in the order they apply. The driver needs the schemas to build plans."""
    return sorted(
        additions.collect(),
        key=lambda row: (row.request_id, row.table_name, row.column_name),
    )


def evolve_schemas(database: Database, additions: Sequence[Row]) -> Database:
    """Add columns and empty tables to ``database``. Only metadata changes: new columns read as null in old files."""
    new_columns = defaultdict(dict)
    for row in additions:
        new_columns[dataset_name(row.table_name)][row.column_name] = row.data_type
    datasets = {name: database.datasets.get(name, Dataset({})) for name in new_columns}
    return database.with_datasets(
        {
            n: replace(d, columns={**d.columns, **new_columns[n]})
            for n, d in datasets.items()
        }
    )


def with_keys(database: Database, keys: Mapping[str, Sequence[str]]) -> Database:
    """Set primary keys on client-created tables so they accept generic pushes. A key cannot be changed once set."""
    tables = database.tables
    for name, key in keys.items():
        if name not in tables or not key or not set(key) <= set(tables[name].columns):
            raise ValueError(
                f"the key {list(key)} does not name columns of a table {name!r}"
            )
        if tables[name].key not in ((), tuple(key)):
            raise ValueError(f"{name!r} already has the key {list(tables[name].key)}")
    keys_by_dataset = {dataset_name(name): tuple(key) for name, key in keys.items()}
    return database.with_datasets(
        {
            name: replace(database.datasets[name], key=key)
            for name, key in keys_by_dataset.items()
        }
    )


def map_columns_to_request_ids(additions: Sequence[Row]) -> AddedBy:
    """Map each table's added columns to the IDs of the requests that added them."""
    added_by = defaultdict(dict)
    for row in additions:
        added_by[row.table_name][row.column_name] = row.request_id
    return added_by


@dataclass(frozen=True)
class WorkingCopy:
    """A table, or some of its ``segments``, loaded for a merge with client-added columns under safe aliases.

    Client column names are arbitrary, including ``position``, ``a.b`` or ``Name`` alongside ``name``. ``aliases``
    maps the column names in the files to those in ``rows``.
    """

    table: Table
    aliases: Mapping[str, str]
    rows: DataFrame
    segments: Segments | None = None

    @classmethod
    def of(cls, database: Database, name: str, **private_columns: str) -> "WorkingCopy":
        """Load a table. ``private_columns`` gives the types of stored, job-internal columns hidden from readers."""
        table = database.tables[name]
        dataset = database.datasets[dataset_name(name)]
        builtin_columns = COLLEGE_TABLES[name].columns if name in COLLEGE_TABLES else ()
        aliases = {
            column: column if column in builtin_columns else f"_added_{i}"
            for i, column in enumerate(table.columns)
        }
        aliases |= {PRIVATE_PREFIX + column: column for column in private_columns}
        physical_dataset = replace(
            dataset,
            columns=dict(
                zip(aliases, [*table.columns.values(), *private_columns.values()])
            ),
        )
        return cls(
            table,
            aliases,
            physical_dataset.read(database.spark).toDF(*aliases.values()),
        )

    @classmethod
    def of_segments(
        cls,
        database: Database,
        name: str,
        layout: str,
        batch: DataFrame,
        **private_columns: str,
    ) -> "WorkingCopy":
        """Load only the segments of a college table that ``batch`` affects.

        A batch may affect every row in those segments, so they are read in a session sized to shuffle them.
        """
        segments = Segments.touched_by(batch, database.datasets[name], layout)
        pruned_database = database.with_datasets({name: segments.reopened}).sized_for(
            name
        )
        return replace(
            cls.of(pruned_database, name, **private_columns), segments=segments
        )

    @property
    def key(self) -> list[str]:
        """The table's primary key columns, as aliased in ``rows``."""
        return [self.aliases[column] for column in self.table.key]

    def edits(self, generic_pushes: DataFrame) -> DataFrame:
        """Return this table's accepted generic records as edits."""
        return build_generic_edits(generic_pushes, self.table, self.aliases)

    def restore(self, merged: DataFrame) -> DataFrame:
        """Select the table's columns from ``merged`` in schema order and restore their original names."""
        return merged.selectExpr(*self.aliases.values()).toDF(*self.aliases)

    def writes(self, merged: DataFrame) -> dict[str, Write]:
        """Build the writes that replace ``rows`` with ``merged`` when published."""
        restored = self.restore(merged)
        private_columns = self.aliases.keys() - self.table.columns.keys()
        write = (
            ReplaceSegments(restored, self.segments, private_columns)
            if self.segments
            else restored
        )
        return {dataset_name(self.table.name): write}


def read_with_defaults(
    spark: SparkSession, paths: Sequence[str], table: Table, now: str
) -> DataFrame:
    """Read Parquet files with mixed schemas, filling missing columns with defaults and preserving stored nulls.

    Uses Spark's existence defaults, which each task applies based on the schema of the file it reads.
    """
    defaults = {**COLUMN_DEFAULTS, "last_updated": f"TIMESTAMP_NTZ {literal(now)}"}
    fields = [
        StructField(
            f.name,
            f.dataType,
            metadata=(
                {"EXISTS_DEFAULT": defaults[f.name]} if f.name in defaults else None
            ),
        )
        for f in StructType.fromDDL(Dataset(table.columns).schema)
    ]
    df = (
        spark.read.schema(StructType(fields))
        .option("recursiveFileLookup", "true")
        .parquet(*paths)
    )
    return df.select(
        *(df[i].alias(name, metadata={}) for i, name in enumerate(table.columns))
    )
