"""Publish multiple datasets atomically.

Each run writes to its own directory, then commits a small manifest listing the paths of every dataset. Readers
ignore directories without a manifest, so an interrupted run exposes no partial output and is safe to retry. Data is
never overwritten, and unchanged tables are referenced rather than copied.
"""

import json
import re
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from functools import partial
from hashlib import sha256
from threading import Lock
from typing import Any, ClassVar
from uuid import uuid4

from pyspark.sql import DataFrame

from rollbook.functions.wire import json_column_exprs
from rollbook.session import run_concurrently
from rollbook.sources.database import CONTENTS_FILE, RELEASE_PREFIX, Database, Dataset
from rollbook.sources.files import Folder
from rollbook.sources.scratch import new_scratch_location
from rollbook.sources.segments import ReplaceSegments

PARTS_PER_MERGE = 16
FOLDER_NAME_LENGTH = 48


@dataclass(frozen=True)
class Replace:
    """Replace an entire dataset. This is the default write mode for a plain DataFrame."""

    rows: DataFrame
    compression: str | None = None

    def write(self, location: str, previous: Dataset | None) -> Dataset:
        self.rows.write.parquet(location, compression=self.compression)
        return Dataset(
            dict(self.rows.dtypes), [location], key=previous.key if previous else ()
        )


@dataclass(frozen=True)
class Append:
    """Append rows to a log, with tiered compaction.

    Every ``PARTS_PER_MERGE`` parts in a tier are compacted into one part in the next, so the part count and write
    amplification grow only logarithmically with the number of batches.
    """

    rows: DataFrame

    def write(self, location: str, previous: Dataset | None) -> Dataset:
        log = previous or Dataset(dict(self.rows.dtypes))
        num_retained = len(log.paths)
        counter = log.appends + 1
        while counter % PARTS_PER_MERGE == 0:
            num_retained = num_retained - (PARTS_PER_MERGE - 1)
            counter = counter // PARTS_PER_MERGE
        to_compact = replace(log, paths=log.paths[num_retained:])
        df = (
            to_compact.read(self.rows.sparkSession).union(self.rows)
            if to_compact.paths
            else self.rows
        )
        df.write.parquet(location)
        return replace(
            log, paths=[*log.paths[:num_retained], location], appends=log.appends + 1
        )


@dataclass(frozen=True)
class ExportJson:
    """Write JSON Lines with explicit nulls and ISO dates and timestamps, preserving row order."""

    rows: DataFrame
    compression: ClassVar[str | None] = None

    def write(self, location: str, previous: Dataset | None) -> Dataset:
        formatted = self.rows.selectExpr(*json_column_exprs(self.rows))
        formatted.write.json(
            location, compression=self.compression, ignoreNullFields=False
        )
        return Dataset(dict(self.rows.dtypes), [location], "json")


class ExportGzippedJson(ExportJson):
    """Write gzip-compressed JSON Lines (``.json.gz``) files."""

    compression = "gzip"


Write = DataFrame | Replace | Append | ReplaceSegments | ExportJson


def to_append_writes(logs: Mapping[str, DataFrame]) -> dict[str, Write]:
    """Wrap each log's DataFrame in an ``Append`` write."""
    return {name: Append(df) for name, df in logs.items()}


def _make_folder_name(name: str) -> str:
    """Sanitize a possibly client-supplied dataset name into a short directory name. The manifest keeps the original."""
    slug = re.sub("[^a-z0-9_]+", "-", name).strip("_-")[:FOLDER_NAME_LENGTH]
    return (
        slug
        if slug == name
        else f"{slug or 'table'}-{sha256(name.encode()).hexdigest()[:32]}"
    )


class Release:
    """A pending snapshot of ``database``, written under ``output``, or to scratch storage if no output is given."""

    def __init__(self, database: Database, output: str | None):
        self.database = database if database.job else database.without_logs()
        self._lock = Lock()
        parent = Folder(
            database.spark, output or new_scratch_location(database.spark, "output")
        )
        version = 1 + max(
            (int(name.split("-")[1]) for name in parent.names(RELEASE_PREFIX)),
            default=0,
        )
        self._folder = Folder(
            database.spark,
            f"{parent.uri}/{RELEASE_PREFIX}{version:08d}-{uuid4().hex[:8]}",
        )

    def write(self, writes: Mapping[str, Write]) -> "Release":
        """Write datasets concurrently. Thread-safe; writes are visible only through ``self.database`` until commit."""
        actions = {}
        for name, write in writes.items():
            writer = Replace(write) if isinstance(write, DataFrame) else write
            location = f"{self._folder.uri}/{_make_folder_name(name)}"
            actions[name] = partial(
                writer.write, location, self.database.datasets.get(name)
            )
        written_datasets = run_concurrently(self.database.spark, actions)
        with self._lock:
            self.database = self.database.with_datasets(written_datasets)
        return self

    def commit(self, **progress: Any) -> Database:
        """Write the manifest to atomically publish all datasets together with the job's progress."""
        datasets = {
            name: asdict(dataset) for name, dataset in self.database.datasets.items()
        }
        manifest = {
            "job": self.database.job,
            "progress": progress,
            "datasets": datasets,
        }
        self._folder.create_text(CONTENTS_FILE, json.dumps(manifest, indent=1))
        return replace(self.database, progress=progress)


def publish(
    database: Database, output: str | None, writes: Mapping[str, Write], **progress: Any
) -> Database:
    """Write and commit one release."""
    return Release(database, output).write(writes).commit(**progress)
