"""Stage intermediate results on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rollbook.session import run_concurrently
from rollbook.sources.files import Folder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_scoped_scratch_folder: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rollbook-"))
    return sc.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> str:
    shared_dir = get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = Folder(spark, shared_dir).create_temporary(
            f"rollbook-{uuid4().hex}"
        )
    return _application_folders[cache_key]


def new_scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, deleted when the enclosing ``short_lived_scratch`` (if any) or the application exits."""
    return f"{_scoped_scratch_folder.get() or _get_application_folder(spark)}/{prefix}-{uuid4().hex}"


def stage(
    rows: DataFrame,
    spark: SparkSession | None = None,
    partition_by: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Materialize ``rows`` as Parquet and read them back, using ``spark`` if given. ``options`` go to the writer.

    This truncates the lineage like a checkpoint, but also allows column pruning and gives the planner accurate
    size statistics.
    """
    spark = spark or rows.sparkSession
    location = new_scratch_location(spark, "stage")
    rows.write.options(**(options or {})).parquet(location, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(location)


def stage_all(*dfs: DataFrame) -> list[DataFrame]:
    """Stage independent DataFrames concurrently."""
    actions = {str(index): partial(stage, df) for index, df in enumerate(dfs)}
    return list(run_concurrently(dfs[0].sparkSession, actions).values())


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Delete data staged in this context on exit. Yields a ``stage`` function for results that must outlive it."""
    outer_context = copy_context()
    with Folder(spark, _get_application_folder(spark)).short_lived(
        f"work-{uuid4().hex}"
    ) as scratch_dir:
        token = _scoped_scratch_folder.set(scratch_dir)
        try:
            yield partial(outer_context.run, stage)
        finally:
            _scoped_scratch_folder.reset(token)
