"""Size-based heuristics for partitioning and broadcasting."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from rollbook.session import get_session_with_settings

# Session settings and their defaults.
LIMITS = {
    # An input with fewer bytes than this per core is small: shuffling it costs less than leaving cores idle.
    "spark.rollbook.smallInput.bytesPerCore": 2 << 20,
    # Maximum number of eight-byte key hashes, or words of a key filter, to broadcast for a batch.
    "spark.rollbook.broadcastKeys.maxRows": 4_000_000,
    # Maximum row count for broadcasting a narrow lookup table.
    "spark.rollbook.broadcastTable.maxRows": 200_000,
    # A group of up to this many rows is never split across tasks.
    "spark.rollbook.slice.minRows": 250_000,
    # Number of segments that streaming jobs use for a table accessed by key.
    "spark.rollbook.keySegments": 32,
    # Input file bytes per initial partition for a job that shuffles a whole table.
    "spark.rollbook.shuffle.bytesPerPartition": 2 << 20,
    # A full export is gzipped if its tables' files exceed this many bytes.
    "spark.rollbook.plainExport.maxBytes": 16 << 20,
}
TINY_BYTES = 1 << 20
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def limit(spark: SparkSession, name: str) -> int:
    """Return the session's value for ``spark.rollbook.<name>``, or its default."""
    config_key = f"spark.rollbook.{name}"
    return int(spark.conf.get(config_key, str(LIMITS[config_key])))


def _estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``, based on input file sizes. Does not trigger a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(rows: DataFrame) -> bool:
    """Return whether the input files of ``rows`` are too small to keep every core busy."""
    spark = rows.sparkSession
    return _estimated_bytes(rows) < spark.sparkContext.defaultParallelism * limit(
        spark, "smallInput.bytesPerCore"
    )


def fits_one_task(rows: DataFrame) -> bool:
    """Return whether the input files of ``rows`` are too small for partitioning to matter."""
    return _estimated_bytes(rows) < limit(rows.sparkSession, "smallInput.bytesPerCore")


def exceeds_size_limit(tables: Collection[DataFrame], limit_name: str) -> bool:
    """Return whether the total input size of ``tables`` exceeds ``spark.rollbook.<limit_name>`` bytes."""
    total_bytes = sum(map(_estimated_bytes, tables))
    return any(total_bytes > limit(rows.sparkSession, limit_name) for rows in tables)


def size_shuffle_partitions(
    spark: SparkSession, tables: Collection[DataFrame]
) -> SparkSession:
    """Return a session with enough shuffle partitions for the largest of ``tables``, keeping task size bounded."""
    required_partitions = max(map(_estimated_bytes, tables)) // limit(
        spark, "shuffle.bytesPerPartition"
    )
    configured_partitions = int(
        spark.conf.get(INITIAL_PARTITIONS, None) or spark.conf.get(SHUFFLE_PARTITIONS)
    )
    if required_partitions <= configured_partitions:
        return spark
    return get_session_with_settings(
        spark,
        dict.fromkeys(
            (INITIAL_PARTITIONS, SHUFFLE_PARTITIONS), str(required_partitions)
        ),
    )


def repartition_if_small(rows: DataFrame, *columns: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Skip large and tiny inputs."""
    if is_small(rows) and _estimated_bytes(rows) > TINY_BYTES:
        return rows.repartition(
            rows.sparkSession.sparkContext.defaultParallelism, *columns
        )
    return rows


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Count a narrow table and add a broadcast hint if it is within the row limit. Otherwise a join shuffles it."""
    return (
        rows.hint("broadcast")
        if rows.count() <= limit(rows.sparkSession, "broadcastTable.maxRows")
        else rows
    )
