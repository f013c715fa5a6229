"""A uniformly random shuffle into shards of exact sizes.

In a uniform permutation, the row counts sent from each input partition to each output range follow a multivariate
hypergeometric distribution. Sampling that communication matrix first, permuting each partition, exchanging rows and
permuting each range gives such a permutation with one shuffle and no global sort (Gustedt, "Efficient sampling of
random permutations").
"""

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    xxhash64,
)

from rollbook.functions.sql import with_exprs
from rollbook.sources.scratch import stage

# Using several ranges per task reduces skew from hash partitioning.
RANGES_PER_TASK = 4
# monotonically_increasing_id stores a row's position within its partition in this many low bits.
POSITION_BITS = 33


def assign_shards(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Shuffle ``df`` and add a 0-based ``shard`` and a consecutive, 0-based ``slot`` within each shard.

    Shard sizes differ by at most one row, with the larger shards first. Each shard is split into ranges no larger
    than an average input partition, so no task has to hold a whole shard. The permuted partitions are staged so that
    a retried task reads the same rows. The result is deterministic for the same seed, files and settings.

    Assignment ignores column values: nulls, empty or long texts, ties and duplicates get no special handling and
    cannot cause key skew. Empty input gives empty output. Input columns named ``shard`` or ``slot`` are replaced.
    """
    if shards < 1 or seed < 0:
        raise ValueError("shards must be positive and the seed must not be negative")
    permuted = df.select(struct("*").alias("row"))
    permuted = permuted.sortWithinPartitions(
        xxhash64(lit(seed), monotonically_increasing_id())
    )
    position = f"monotonically_increasing_id() % {1 << POSITION_BITS}"
    permuted = stage(
        with_exprs(permuted, part="spark_partition_id()", position=position)
    )

    row_counts = dict(permuted.groupBy("part").count().collect())
    partition_sizes = np.array(
        [
            row_counts.get(partition_id, 0)
            for partition_id in range(max(row_counts, default=0) + 1)
        ]
    )
    total_rows = int(partition_sizes.sum())
    num_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges_per_shard = math.ceil(
        max(len(partition_sizes), RANGES_PER_TASK * num_tasks) / shards
    )

    @arrow_udf("long")
    def assign_range(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        range_sizes = _range_sizes(total_rows, shards, ranges_per_shard)
        get_bounds = lru_cache(2)(
            lambda partition_id: np.cumsum(
                sample_transfer_counts(partition_sizes, range_sizes, partition_id, seed)
            )
        )
        for partition_ids, positions in batches:
            partition_ids = partition_ids.to_numpy()
            positions = positions.to_numpy()
            range_ids = np.empty(len(partition_ids), np.int64)
            for partition_id in np.unique(partition_ids).tolist():
                range_ids[partition_ids == partition_id] = np.searchsorted(
                    get_bounds(partition_id),
                    positions[partition_ids == partition_id],
                    side="right",
                )
            yield pa.array(range_ids)

    assigned = permuted.withColumn("stretch", assign_range("part", "position"))
    shard = f"int(stretch DIV {ranges_per_shard})"
    first_slot = f"({total_rows}L + {shards - 1} - {shard}) DIV {shards} * (stretch % {ranges_per_shard}) DIV {ranges_per_shard}"
    range_window = Window.partitionBy("stretch").orderBy(
        xxhash64(lit(seed), "part", "position"), "part", "position"
    )
    return assigned.select(
        *(
            col("row")[name].alias(name)
            for name in df.columns
            if name.lower() not in ("shard", "slot")
        ),
        expr(shard).alias("shard"),
        (expr(first_slot) + row_number().over(range_window) - 1).alias("slot"),
    )


def write_shards(df: DataFrame, path: str, shards: int, seed: int = 0) -> None:
    """Write shuffled rows to a new ``path`` as Parquet, partitioned by shard with each file sorted by slot."""
    assign_shards(df, shards, seed).sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )


def _range_sizes(total_rows: int, shards: int, ranges_per_shard: int) -> np.ndarray:
    shard_sizes = (total_rows + shards - 1 - np.arange(shards)) // shards
    return np.diff(
        shard_sizes[:, None] * np.arange(ranges_per_shard + 1) // ranges_per_shard
    ).ravel()


def sample_transfer_counts(
    partition_sizes: np.ndarray, range_sizes: np.ndarray, partition_id: int, seed: int
) -> np.ndarray:
    """Sample how many rows a partition sends to each range, as one row of a matrix with the given marginals.

    The partitions are bisected repeatedly, and each split samples the left half's counts with its own seed. All
    tasks therefore agree on one matrix, although each computes only its own row and none materializes the whole.
    """
    low, high = 0, len(partition_sizes)
    while high - low > 1:
        middle = (low + high) // 2
        left_counts = sample_hypergeometric(
            np.random.default_rng([seed, low, high]),
            range_sizes,
            partition_sizes[low:middle].sum(),
        )
        low, high, range_sizes = (
            (low, middle, left_counts)
            if partition_id < middle
            else (middle, high, range_sizes - left_counts)
        )
    return range_sizes


def sample_hypergeometric(
    rng: np.random.Generator, population: np.ndarray, sample_size: int
) -> np.ndarray:
    """Draw ``sample_size`` items without replacement and return the count for each category.

    NumPy's own sampler is limited to a billion items. This one runs a Bernoulli trial per item, then adds or removes
    items the same way until the size matches. Every step treats all items alike, so the sample is exactly uniform.
    """
    counts = np.zeros_like(population)
    while deficit := sample_size - counts.sum():
        pool = population - counts if deficit > 0 else counts
        counts = counts + np.sign(deficit) * rng.binomial(
            pool, abs(deficit) / pool.sum()
        )
    return counts
