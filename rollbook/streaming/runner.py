"""Run streams with exactly-once micro-batch processing.

Spark's checkpoint tracks the files in each batch and replays an unfinished batch after a restart. Each release
records its batch ID, so a batch that was already published is detected and skipped.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rollbook.session import scoped_settings
from rollbook.sources.database import Database, Dataset
from rollbook.sources.files import Folder
from rollbook.sources.releases import Replace, Write, publish
from rollbook.sources.scratch import new_scratch_location, short_lived_scratch

CHECKPOINT_FOLDER = "_checkpoint"
# Store keyed state on executor disks, with bounded memory usage and changelog checkpointing.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@dataclass(frozen=True)
class BatchResult:
    """The writes to publish for a micro-batch and the progress metadata to pass to the next one."""

    writes: Mapping[str, Write]
    progress: Mapping[str, Any] = field(default_factory=dict)


def read_stream(
    database: Database, table_name: str, files_per_batch: int | None
) -> DataFrame:
    """Read an input table as a file stream, oldest file first. Without a limit, a batch includes all new files."""
    dataset = database.datasets[table_name]
    reader = database.spark.readStream.schema(dataset.schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a plain path to a single file, but a glob can match either a file or a folder.
    patterns = (
        f"{folder}/{{{basename}}}"
        for folder, _, basename in (path.rpartition("/") for path in dataset.paths)
    )
    return reduce(DataFrame.union, map(reader.parquet, patterns))


def create_checkpointed_writer(
    stream: DataFrame, folder: str, poll_seconds: float | None
) -> DataStreamWriter:
    """Create a writer checkpointed under ``folder`` that triggers every ``poll_seconds`` (``availableNow`` if None)."""
    writer = stream.writeStream.option(
        "checkpointLocation", f"{folder}/{CHECKPOINT_FOLDER}"
    )
    if poll_seconds is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{round(1000 * poll_seconds)} milliseconds")


def run_stream(
    database: Database,
    output: str | None,
    stream: DataFrame,
    process_batch: Callable[[Database, DataFrame], BatchResult],
    poll_seconds: float | None = None,
    after_commit: Callable[[Database], None] = lambda _: None,
) -> Database:
    """Process micro-batches until the stream terminates, and return the resulting database.

    A batch's staged data is cleaned up once the batch is published, and then ``after_commit`` runs. It must be
    idempotent: it also runs on resume, in case the stream stopped between the commit and the callback.
    """
    spark = database.spark
    folder = Folder(spark, output or new_scratch_location(spark, "output"))
    if "batch_id" in database.progress:
        if not folder.has(CHECKPOINT_FOLDER):
            raise RuntimeError(
                f"{folder.uri} has releases but no checkpoint, so new input cannot be told from old"
            )
        after_commit(database)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal database
        if (
            "batch_id" in database.progress
            and batch_id <= database.progress["batch_id"]
        ):
            # Stateful operators only commit their state if the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
            return
        with short_lived_scratch(spark):
            result = process_batch(database, batch)
            database = publish(
                database,
                folder.uri,
                result.writes,
                **{**result.progress, "batch_id": batch_id},
            )
        after_commit(database)

    with scoped_settings(stream.sparkSession, ROCKSDB_STATE_SETTINGS):
        query = (
            create_checkpointed_writer(stream, folder.uri, poll_seconds)
            .outputMode("update")
            .foreachBatch(on_batch)
            .start()
        )
    query.awaitTermination()
    if "batch_id" not in database.progress:
        on_batch(Dataset(dict(stream.dtypes)).read(spark), -1)
    return database


def stage_batch(database: Database, batch: DataFrame) -> tuple[Database, DataFrame]:
    """Materialize a batch, and return the database and the batch in a session sized for shuffling it."""
    staged_dataset = Replace(batch).write(
        new_scratch_location(database.spark, "batch"), None
    )
    sized_db = database.sized_for(staged_dataset.read(database.spark))
    return sized_db, staged_dataset.read(sized_db.spark)


def validate_log_order(
    database: Database, requests: DataFrame
) -> dict[str, int | None]:
    """Check that all request IDs are greater than the last applied ID, and return the updated progress metadata."""
    last_applied_id = database.progress.get("last_request_id")
    min_id, max_id = requests.agg(F.min("request_id"), F.max("request_id")).first()
    if min_id is not None and last_applied_id is not None and min_id <= last_applied_id:
        raise ValueError(
            f"request {min_id} was delivered after request {last_applied_id}; log files must arrive in order"
        )
    return {"last_request_id": last_applied_id if max_id is None else max_id}


def get_state_dataset(database: Database, name: str, template: DataFrame) -> Dataset:
    """Return the named state dataset, or an empty one with the schema of ``template`` before the first batch."""
    return database.datasets.get(name, Dataset(dict(template.dtypes)))
