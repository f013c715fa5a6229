"""Exact top-k vector search, pruned by segment statistics.

Split two vectors into segments of m components. Within a segment their squared distance is at least
m * ((difference of means)^2 + (difference of standard deviations)^2), and narrower segments give a tighter bound
(Hwang, Han and Ahn, "A fast nearest neighbor search algorithm by nonlinear embedding"). A candidate is pruned at the
first resolution whose bound rules it out of the query's top k, and only the remaining ones are scored exactly.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from rollbook.llm.arrays import run_lengths, run_starts

METRICS = ("inner_product", "squared_distance")
MAX_CHUNK_WIDTH = 512
# Above this fraction of unpruned pairs, a dense matrix product is cheaper than gathering them.
DENSE_FRACTION = 0.02
ROUNDING_TOLERANCE = 1e-9
MAX_LONG = 2**63 - 1


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: str = "inner_product",
    segment_widths: Sequence[int] = (16, 8, 4),
    query_block: int = 2048,
    candidate_block: int = 8192,
) -> DataFrame:
    """Return the exact top ``k`` candidates per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The best score is the highest inner
    product or the lowest squared distance, and ties go to the smaller id. Scores are exact longs, clamped on
    overflow, if both inputs hold integers, and doubles otherwise. Each pair of query block and candidate block is
    processed in one task, so nothing is broadcast and task memory is independent of input size.

    A query never matches a row with its own id. Rows with a null id, a null vector, or a null or non-finite component
    are dropped, and short vectors are zero-padded. Queries are deduplicated, but a duplicate candidate can occupy
    several ranks. With fewer than ``k`` candidates all are returned; with none, the result is empty.
    """
    if metric not in METRICS or k < 1:
        raise ValueError(f"k must be positive and the metric one of {METRICS}")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    number = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, candidates = _select_valid_vectors(
        queries, number
    ).distinct(), _select_valid_vectors(candidates, number)
    num_query_blocks = max(math.ceil(queries.count() / query_block), 1)
    num_candidate_blocks = max(math.ceil(candidates.count() / candidate_block), 1)

    queries = queries.withColumn("query_key", xxhash64("vec_id", "embedding"))
    query_df = queries.withColumn(
        "across", pmod("query_key", num_query_blocks).cast("int")
    )
    query_df = query_df.withColumn(
        "down", explode(sequence(lit(0), lit(num_candidate_blocks - 1)))
    )
    # At most k copies of a row can be returned. Collapsing duplicates into a count keeps them from skewing a block.
    candidate_df = candidates.groupBy("vec_id", "embedding").agg(
        least(count("*"), lit(k)).alias("repeats")
    )
    candidate_df = candidate_df.withColumn(
        "down", pmod(xxhash64("vec_id", "embedding"), num_candidate_blocks).cast("int")
    )
    candidate_df = candidate_df.withColumn(
        "across", explode(sequence(lit(0), lit(num_query_blocks - 1)))
    )

    def search(query_table: pa.Table, block: pa.Table) -> pa.Table:
        return _search_block(
            query_table, block, k, metric == "squared_distance", segment_widths
        )

    query_id_type, vec_id_type = (
        dict(df.dtypes)["vec_id"] for df in (queries, candidates)
    )
    block_pairs = query_df.groupBy("across", "down").cogroup(
        candidate_df.groupBy("across", "down")
    )
    matches = block_pairs.applyInArrow(
        search,
        f"query_id {query_id_type}, query_key long, vec_id {vec_id_type}, score {number}",
    )
    score_order = desc("score") if metric == "inner_product" else asc("score")
    rank = row_number().over(
        Window.partitionBy("query_id", "query_key").orderBy(score_order, "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _select_valid_vectors(vectors: DataFrame, number: str) -> DataFrame:
    is_finite = "forall(embedding, x -> abs(double(x)) < double('infinity'))"
    valid_df = vectors.filter(f"vec_id IS NOT NULL AND {is_finite}")
    return valid_df.selectExpr(
        "vec_id AS vec_id", f"CAST(embedding AS array<{number}>) AS embedding"
    )


def segment_statistics(vectors: np.ndarray, width: int) -> np.ndarray:
    """Return each segment's mean and standard deviation, scaled to preserve norms and lower-bound distances."""
    padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % width)))
    segments = padded.reshape(len(vectors), padded.shape[1] // width, width)
    return math.sqrt(width) * np.hstack([segments.mean(axis=2), segments.std(axis=2)])


class _VectorBlock:
    """A block of vectors as a matrix, with their squared norms and coarse-to-fine segment statistics."""

    def __init__(self, vectors: pa.ChunkedArray, dimension: int, widths: Sequence[int]):
        components = pc.list_flatten(vectors).to_numpy()
        self.exact = np.zeros((len(vectors), dimension), components.dtype)
        self.exact[
            np.arange(dimension) < pc.list_value_length(vectors).to_numpy()[:, None]
        ] = components
        self.values = self.exact.astype(np.float64)
        self.norms = np.einsum("ij,ij->i", self.values, self.values)
        self.levels = [
            segment_statistics(self.values, width)
            for width in sorted(widths, reverse=True)
        ]


def _search_block(
    query_table: pa.Table,
    block: pa.Table,
    k: int,
    by_distance: bool,
    widths: Sequence[int],
) -> pa.Table:
    """Return each query's top ``k`` within one candidate block. A gain is a score signed so that higher is better."""
    block = block.take(
        np.repeat(np.arange(block.num_rows), block["repeats"].to_numpy())
    ).sort_by("vec_id")
    dimension = max(
        pc.max(pc.list_value_length(table["embedding"])).as_py() or 1
        for table in (query_table, block)
    )
    queries, candidates = (
        _VectorBlock(table["embedding"], dimension, widths)
        for table in (query_table, block)
    )
    query_ids = query_table["vec_id"].to_numpy()
    candidate_ids = block["vec_id"].to_numpy()

    best = [
        np.empty(0, np.int64),
        np.empty(0, np.int64),
        np.empty(0, queries.exact.dtype),
    ]
    kth_gain = np.full(query_table.num_rows, -np.inf)
    for chunk in _chunks(block.num_rows, k):
        norms = queries.norms[:, None] + candidates.norms[chunk]
        # The largest squared distance (norms - 2 * product) at which a candidate ties or beats the current k-th best.
        radius = ROUNDING_TOLERANCE * norms + (
            -kth_gain[:, None] if by_distance else norms - 2 * kth_gain[:, None]
        )
        alive = query_ids[:, None] != candidate_ids[chunk]
        for left, right in zip(
            [*queries.levels, queries.values], [*candidates.levels, candidates.values]
        ):
            alive &= ~(norms - 2 * _products(left, right[chunk], alive) > radius)
        query, candidate = np.nonzero(alive)
        candidate = candidate + chunk.start
        matches = (
            query,
            candidate,
            _score_pairs(queries, candidates, query, candidate, by_distance),
        )
        best, ranks = _top_k_per_query(*map(np.concatenate, zip(best, matches)), k)
        kth_gain[best[0][ranks == k - 1]] = best[2][ranks == k - 1]

    query, candidate, gain = best
    columns = {
        "query_id": query_table["vec_id"].take(query),
        "query_key": query_table["query_key"].take(query),
    }
    return pa.table(
        {
            **columns,
            "vec_id": block["vec_id"].take(candidate),
            "score": -gain if by_distance else gain,
        }
    )


def _chunks(total: int, k: int) -> Iterator[slice]:
    """Yield candidate slices, starting small so that a k-th best score is available for pruning early."""
    start = 0
    while start < total:
        width = min(max(start, 4 * k), MAX_CHUNK_WIDTH)
        yield slice(start, start + width)
        start += width


def _products(left: np.ndarray, right: np.ndarray, alive: np.ndarray) -> np.ndarray:
    """Compute inner products for the pairs selected by the ``alive`` mask. Other entries are unspecified."""
    if np.count_nonzero(alive) > DENSE_FRACTION * alive.size:
        return left @ right.T
    rows, columns = np.nonzero(alive)
    products = np.zeros(alive.shape)
    products[rows, columns] = np.einsum("ij,ij->i", left[rows], right[columns])
    return products


def _score_pairs(
    queries: _VectorBlock,
    candidates: _VectorBlock,
    query: np.ndarray,
    candidate: np.ndarray,
    by_distance: bool,
) -> np.ndarray:
    """Compute exact gains for the given pairs, one component at a time to avoid materializing a matrix of pairs."""

    def compute_gains(pairs: np.ndarray | slice, dtype: type) -> np.ndarray:
        query_values = (
            component[query[pairs]].astype(dtype) for component in queries.exact.T
        )
        candidate_values = (
            component[candidate[pairs]].astype(dtype)
            for component in candidates.exact.T
        )
        return sum(
            -((x - y) ** 2) if by_distance else x * y
            for x, y in zip(query_values, candidate_values)
        )

    gains = compute_gains(slice(None), queries.exact.dtype.type)
    if gains.dtype == np.int64:
        may_overflow = np.flatnonzero(
            queries.norms[query] + candidates.norms[candidate] > MAX_LONG / 4
        )
        gains[may_overflow] = np.clip(
            compute_gains(may_overflow, object), -MAX_LONG, MAX_LONG
        )
    return gains


def _top_k_per_query(
    query: np.ndarray, candidate: np.ndarray, gain: np.ndarray, k: int
) -> tuple[list[np.ndarray], np.ndarray]:
    order = np.lexsort((candidate, -gain, query))
    starts = run_starts(query[order])
    ranks = np.arange(len(order)) - np.repeat(starts, run_lengths(starts, len(order)))
    return [column[order[ranks < k]] for column in (query, candidate, gain)], ranks[
        ranks < k
    ]
