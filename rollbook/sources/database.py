"""Read a database from a directory of ``<table>.parquet`` datasets or from the latest published release."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollbook.functions.sql import quoted
from rollbook.operators.sizing import size_shuffle_partitions
from rollbook.session import prepare_session, get_session_with_settings
from rollbook.sources.catalog import (
    COLLEGE_TABLES,
    INPUT_TABLES,
    SYNC_EXCLUDED_TABLES,
    OPTIONAL_TABLES,
    REQUESTS,
    STORED_TABLES,
    Table,
)
from rollbook.sources.files import Folder

RELEASE_PREFIX = "release-"
CONTENTS_FILE = "contents.json"
# Clients choose their own table names, so namespace them to avoid collisions with inputs and logs.
CLIENT_TABLE_PREFIX = "client/"
# Compression codec for the largest tables. It produces much smaller files than Spark's default.
DENSE_COMPRESSION = "zstd"


@dataclass(frozen=True)
class Dataset:
    """The schema and storage paths of a table or log. Columns missing from the files are read as null.

    ``key`` is the primary key of a client-created table, ``layout`` is the partition expression that maps rows to
    paths, and ``appends`` is the number of appends to a log.
    """

    columns: Mapping[str, str]
    paths: Sequence[str] = ()
    format: str = "parquet"
    key: Sequence[str] = ()
    layout: str | None = None
    appends: int = 0

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{quoted(name)} {data_type}" for name, data_type in self.columns.items()
        )

    def read(self, spark: SparkSession) -> DataFrame:
        if not self.paths:
            null_exprs = [
                f"CAST(NULL AS {data_type}) AS {quoted(name)}"
                for name, data_type in self.columns.items()
            ]
            return spark.range(1).limit(0).selectExpr(*null_exprs)
        df = spark.read.load(
            list(self.paths), self.format, self.schema, mode="FAILFAST"
        )
        return df.selectExpr(*map(quoted, self.columns))


def dataset_name(table: str) -> str:
    """Return the dataset name for a table, adding the prefix for client-created tables."""
    return table if table in COLLEGE_TABLES else CLIENT_TABLE_PREFIX + table


@dataclass(frozen=True)
class Database:
    """An immutable snapshot of all tables. ``progress`` is the checkpoint of the resumable ``job`` that wrote it."""

    spark: SparkSession
    datasets: Mapping[str, Dataset]
    progress: Mapping[str, Any] = field(default_factory=dict)
    job: str | None = None

    def __post_init__(self):
        if any(
            len({name.lower() for name in d.columns}) < len(d.columns)
            for d in self.datasets.values()
        ):
            # A client has added a column that differs from another only in case, which Spark rejects by default.
            object.__setattr__(
                self,
                "spark",
                get_session_with_settings(
                    self.spark, {"spark.sql.caseSensitive": "true"}
                ),
            )

    def read(self, name: str) -> DataFrame:
        """Read a college table, input table or log by name."""
        return self.datasets[name].read(self.spark)

    def requests(self, *routes: str) -> DataFrame:
        """Read the request log, optionally filtered to the given routes."""
        request_log = self.read(REQUESTS.name)
        return request_log.filter(col("route").isin(*routes)) if routes else request_log

    @property
    def tables(self) -> dict[str, Table]:
        """The college and client-created tables, with their current schemas."""
        tables = {
            name: replace(table, columns=self.datasets[name].columns)
            for name, table in COLLEGE_TABLES.items()
        }
        for qualified_name, dataset in self.datasets.items():
            if qualified_name.startswith(CLIENT_TABLE_PREFIX):
                name = qualified_name.removeprefix(CLIENT_TABLE_PREFIX)
                tables[name] = Table(name, dataset.columns, tuple(dataset.key))
        return tables

    @property
    def synced_tables(self) -> dict[str, Table]:
        """The tables that clients may download."""
        return {
            name: table
            for name, table in self.tables.items()
            if name not in SYNC_EXCLUDED_TABLES
        }

    def sized_for(self, *tables: str | DataFrame) -> "Database":
        """Return a copy with enough shuffle partitions to bound task size for these tables or staged DataFrames."""
        dfs = [
            self.read(table) if isinstance(table, str) else table for table in tables
        ]
        return replace(self, spark=size_shuffle_partitions(self.spark, dfs))

    def with_datasets(self, datasets: Mapping[str, Dataset]) -> "Database":
        return replace(self, datasets={**self.datasets, **datasets})

    def without_logs(self) -> "Database":
        """Return a copy with only the tables and inputs, dropping the run logs of earlier jobs."""
        retained_names = {
            *map(dataset_name, self.tables),
            *(table.name for table in INPUT_TABLES),
        }
        return replace(
            self,
            datasets={
                name: dataset
                for name, dataset in self.datasets.items()
                if name in retained_names
            },
        )


def latest_release(spark: SparkSession, location: str) -> Database | None:
    """Return the latest committed release under ``location``, if any, skipping output from interrupted runs."""
    folder = Folder(spark, location)
    for name in reversed(folder.names(RELEASE_PREFIX)):
        if folder.has(f"{name}/{CONTENTS_FILE}"):
            manifest = json.loads(folder.read_text(f"{name}/{CONTENTS_FILE}"))
            datasets = {
                qualified_name: Dataset(**entry)
                for qualified_name, entry in manifest["datasets"].items()
            }
            return Database(
                prepare_session(spark), datasets, manifest["progress"], manifest["job"]
            )
    return None


def open_database(spark: SparkSession, location: str) -> Database:
    """Open the database at ``location``, which may be another job's output."""
    release = latest_release(spark, location)
    if release is not None:
        return replace(release, progress={}, job=None)
    folder = Folder(spark, location)
    existing_tables = [
        *STORED_TABLES,
        *INPUT_TABLES,
        *(t for t in OPTIONAL_TABLES if folder.has(f"{t.name}.parquet")),
    ]
    datasets = {table.name: Dataset(table.columns) for table in OPTIONAL_TABLES}
    datasets.update(
        {
            t.name: Dataset(t.columns, [f"{folder.uri}/{t.name}.parquet"])
            for t in existing_tables
        }
    )
    return Database(prepare_session(spark), datasets)


def resume_database(
    spark: SparkSession, source: str, output: str | None, job: str
) -> Database:
    """Open the job's latest release with the inputs from ``source``, or start from ``source`` if there is none."""
    source_database = replace(open_database(spark, source).without_logs(), job=job)
    release = latest_release(spark, output) if output else None
    if release is None:
        return source_database
    if release.job != job:
        raise ValueError(
            f"{job} cannot resume from {output}, where another job published last"
        )
    return release.with_datasets(
        {table.name: source_database.datasets[table.name] for table in INPUT_TABLES}
    )
