"""Near-duplicate clustering: texts that share a weighted MinHash LSH band and are verified to be similar.

Candidate pairs within a bucket are never materialised as rows. Texts are grouped into tiles of bounded size, in which
one task verifies the candidates that are not yet connected and emits only the resulting cluster labels.

1. Each text is grouped by its ``home``, the smallest node (least distinctive text) with which it shares a band. Each
   group is split into tiles, and the clusters found in the tiles are merged recursively, so a group of duplicates of
   any size collapses in linear work.
2. In a bucket that still holds several clusters, the texts outside its largest cluster are compared with all others,
   tile by tile. So every candidate pair is either verified or already connected, and no bucket is capped.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from rollbook.functions.sql import named_exprs, unique_column_name, with_exprs
from rollbook.llm.arrays import flatten_bytes, lengths_to_offsets
from rollbook.llm.frames import DOCUMENT_KEY, LARGE_VALUE_PARQUET_OPTIONS, workspace
from rollbook.llm.weighted_minhash import (
    ROUNDING_TOLERANCE,
    SimilarityConfig,
    sketch_documents,
)
from rollbook.operators.components import connected_components
from rollbook.operators.groups import with_group_aggregates
from rollbook.operators.merge import rewrite_affected_rows
from rollbook.sources.scratch import stage

TEXTS_PER_TILE = 256
# A text takes one extra slot in a tile for every this many bytes of shingles.
BYTES_PER_SLOT = 16 << 10
# Tiles are split into batches of this size, so that any subset of a batch fits in a 64-bit mask.
PROBE_BATCH_SIZE = 64


def cluster_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_texts: int = TEXTS_PER_TILE,
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``class_size`` for each row of ``documents`` (``doc_id``, ``text``).

    Texts are linked if the weighted Jaccard similarity of their lowercased TF-IDF word shingles reaches the
    threshold. A cluster is a connected component, identified by its smallest ``doc_id``. Rare shingles weigh more than
    common ones, so boilerplate contributes less to similarity than distinctive content does.

    A text shorter than a shingle is one shingle. Null, empty and blank texts form one cluster, and long texts are not
    truncated. Duplicate rows and rows with a null id count like any other; a cluster with only null ids has a null
    ``class_id``. Other columns are ignored, and empty input returns no rows.
    """
    clusters = _assign_clusters(documents, similarity, tile_texts)
    return clusters.selectExpr("key.doc_id", "keeper.doc_id AS class_id", "class_size")


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_texts: int = TEXTS_PER_TILE,
) -> DataFrame:
    """Keep exactly one row with the smallest id per cluster of ``cluster_near_duplicates``, with all its columns.

    Documents without duplicates are not shuffled, as long as the keys of the others are few enough to broadcast.
    """
    key = unique_column_name(documents, "document")
    duplicates = (
        _assign_clusters(documents, similarity, tile_texts)
        .filter("class_size > 1")
        .withColumnRenamed("key", key)
    )
    keys_to_drop = duplicates.filter(col(key) != col("keeper")).select(key).distinct()

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.dropDuplicates([key]).join(
            keys_to_drop.hint("merge"), key, "left_anti"
        )

    return rewrite_affected_rows(
        documents.withColumn(key, expr(DOCUMENT_KEY)), duplicates, [key], deduplicate
    ).drop(key)


def _assign_clusters(
    documents: DataFrame, similarity: SimilarityConfig, tile_texts: int
) -> DataFrame:
    """Stage and return each row's ``key``, the smallest key in its cluster (``keeper``) and the ``class_size``."""
    with workspace(documents.sparkSession) as stage_result:
        sketches = sketch_documents(documents, similarity)
        candidates = sketches.filter("node IS NOT NULL")
        vectors = stage(
            candidates.drop("key").dropDuplicates(["node"]),
            options=LARGE_VALUE_PARQUET_OPTIONS,
        )
        labels = _ClusterBuilder(vectors, similarity.threshold, tile_texts).labels()
        members = stage(
            candidates.join(labels, "node", "left").selectExpr(
                "key", "coalesce(label, node) AS label"
            )
        )
        clustered = with_group_aggregates(
            members, ["label"], "key", keeper="min(key)", class_size="count(*)"
        )
        singletons = sketches.filter("node IS NULL").selectExpr(
            "key", "key AS keeper", "1L AS class_size"
        )
        return stage_result(clustered.drop("label").unionByName(singletons))


class _ClusterBuilder:
    """Clusters distinct sketched texts. A cluster's ``label`` is one of its nodes."""

    def __init__(self, vectors: DataFrame, threshold: float, tile_texts: int):
        self._vectors = vectors
        self._threshold = threshold
        self._tile_texts = tile_texts

    def labels(self) -> DataFrame:
        """Return the staged ``label`` of every ``node`` that shares a bucket with another."""
        slots_expr = f"1 + length(shingles) DIV {BYTES_PER_SLOT} AS places"
        entries = self._vectors.selectExpr("node", slots_expr, "bands").selectExpr(
            "*", "explode(bands) AS bucket"
        )
        aggregates = {"members": "count(*)", "leader": "min(node)"}
        buckets = stage(
            with_group_aggregates(
                entries.drop("bands"),
                ["bucket"],
                "node",
                having="members > 1",
                **aggregates,
            )
        )
        clusters = self._merge_at_home(
            buckets.groupBy("node", "places").agg(F.min("leader").alias("home"))
        )

        links = self._links_between_classes(buckets, clusters)
        if links is None:
            return clusters.select("node", "label")
        label_mapping = stage(
            connected_components(links).selectExpr("member AS label", "label AS merged")
        )
        return stage(
            clusters.join(label_mapping, "label", "left").selectExpr(
                "node", "coalesce(merged, label) AS label"
            )
        )

    def _tiled(self, texts: DataFrame, group_column: str) -> DataFrame:
        """Add each text's ``tile`` and the number of ``tiles`` into which its group is split."""
        with_tile_counts = with_group_aggregates(
            texts,
            [group_column],
            "node",
            tiles=f"ceil(sum(places) / {self._tile_texts})",
        )
        return with_exprs(
            with_tile_counts,
            tile=f"xxhash64({group_column}, pmod(xxhash64(node), tiles))",
        )

    def _meet(self, candidates: DataFrame, group_column: str) -> DataFrame:
        """Verify the candidate pairs within each group, and add each row's cluster ``label`` within that group."""
        threshold = self._threshold
        columns = candidates.columns

        def label_components(group: pa.Table) -> pa.Table:
            group = group.sort_by("node")
            return group.select(columns).append_column(
                "label", group["node"].take(_find_component_roots(group, threshold))
            )

        schema = ", ".join(
            f"{name} {data_type}"
            for name, data_type in [*candidates.dtypes, ("label", "binary")]
        )
        return stage(
            candidates.join(self._vectors, "node")
            .groupBy(group_column)
            .applyInArrow(label_components, schema)
        )

    def _merge_at_home(self, texts: DataFrame) -> DataFrame:
        """Cluster ``texts`` within tiles, then recurse on the representatives while each pass halves their group."""
        labelled = self._meet(self._tiled(texts, "home"), "tile")
        multi_tile = labelled.filter("tiles > 1")
        if multi_tile.isEmpty():
            return labelled.select(*texts.columns, "label")
        aggregates = {"before": "count(*)", "after": "count_if(node = label)"}
        halved_groups = with_group_aggregates(
            multi_tile, ["home"], "node", having="2 * after <= before", **aggregates
        )
        representatives = stage(
            halved_groups.filter("node = label").select(*texts.columns)
        )
        if representatives.isEmpty():
            return labelled.select(*texts.columns, "label")
        merged = self._merge_at_home(representatives)
        relabelled = labelled.join(
            merged.selectExpr("node AS label", "label AS merged"), "label", "left"
        )
        return stage(
            relabelled.selectExpr(*texts.columns, "coalesce(merged, label) AS label")
        )

    def _links_between_classes(
        self, buckets: DataFrame, clusters: DataFrame
    ) -> DataFrame | None:
        """Return rows in which clusters (``member``) to merge share a ``link``, or ``None`` if none need merging."""
        with_sizes = with_group_aggregates(
            clusters, ["label"], "node", class_size="count(*)"
        )
        # A large cluster gets dedicated tiles, so that the few texts outside it are not spread across all of them.
        grouped = stage(
            with_exprs(
                with_sizes, crowd=f"IF(class_size > {self._tile_texts}, label, home)"
            )
        )
        position_expr = "row_number() OVER (PARTITION BY tile ORDER BY node) AS seat"
        tiled = self._tiled(grouped, "crowd").selectExpr(
            "node", "struct(class_size, label) AS class", "tile", position_expr
        )
        batched = stage(
            with_exprs(
                tiled,
                bench=f"seat DIV {PROBE_BATCH_SIZE}",
                seat=f"seat % {PROBE_BATCH_SIZE}",
            )
        )
        comparisons = _plan_tile_comparisons(
            stage(buckets.select("bucket", "node").join(batched, "node"))
        )
        if comparisons is None:
            return None

        candidates = comparisons.join(batched, ["tile", "bench"]).filter(
            "getbit(guests, seat) = 1"
        )
        tile_pair_expr = (
            "xxhash64(least(tile, other), greatest(tile, other)) AS meeting"
        )
        labelled = self._meet(
            candidates.selectExpr("node", "class.label AS member", tile_pair_expr),
            "meeting",
        )
        links = labelled.selectExpr("member", "label AS link")
        merges = (
            links.groupBy("link")
            .agg(*named_exprs(merges="min(member) != max(member)"))
            .filter("merges")
        )
        return None if merges.isEmpty() else links


def _plan_tile_comparisons(bucket_entries: DataFrame) -> DataFrame | None:
    """Return a bitmask (``guests``) of the texts in each batch (``bench``) to compare with each ``other`` tile.

    Returns ``None`` if every bucket holds one cluster. Buckets are joined batch to tile, not text to tile, so the join
    stays cheap when two tiles share many bands.
    """
    aggregates = {"largest": "max(class)", "smallest": "min(class)"}
    mixed_buckets = with_group_aggregates(
        bucket_entries, ["bucket"], "node", having="largest != smallest", **aggregates
    )
    masks = named_exprs(
        everyone="bit_or(shiftleft(1L, seat))",
        outsiders="bit_or(shiftleft(bigint(class != largest), seat))",
    )
    batch_masks = stage(mixed_buckets.groupBy("bucket", "tile", "bench").agg(*masks))
    if batch_masks.isEmpty():
        return None

    def pair_with_tiles(probe_mask: str, target_mask: str) -> DataFrame:
        target_tiles = (
            batch_masks.filter(f"{target_mask} != 0")
            .selectExpr("bucket", "tile AS other")
            .distinct()
        )
        pairs = batch_masks.filter(f"{probe_mask} != 0").join(target_tiles, "bucket")
        return pairs.selectExpr("tile", "bench", "other", f"{probe_mask} AS guests")

    symmetric_pairs = pair_with_tiles("outsiders", "everyone").union(
        pair_with_tiles("everyone", "outsiders")
    )
    return symmetric_pairs.groupBy("tile", "bench", "other").agg(
        *named_exprs(guests="bit_or(guests)")
    )


def _find_component_roots(texts: pa.Table, threshold: float) -> np.ndarray:
    """Return, for each text, the smallest row index in its connected component of verified pairs."""
    bands = pc.list_flatten(texts["bands"]).to_numpy().reshape(texts.num_rows, -1)
    shingles, offsets = flatten_bytes(texts["shingles"].combine_chunks())
    vocabulary, shingles = np.unique(shingles.view(np.uint64), return_inverse=True)
    weights = flatten_bytes(texts["weights"].combine_chunks())[0].view(np.float64)
    starts = offsets[:-1] // 8
    totals = texts["total"].to_numpy()
    shared_totals = np.add.reduceat(weights, starts)
    shingles, weights = np.split(shingles, starts[1:]), np.split(weights, starts[1:])

    roots = np.arange(texts.num_rows)
    dense_weights = np.zeros(len(vocabulary))
    for i in range(texts.num_rows - 1):
        # Similarity is overlap / (sum of totals - overlap), and the overlap cannot exceed either text's shared weight.
        min_overlap = (totals + totals[i]) * (
            threshold / (1 + threshold) - ROUNDING_TOLERANCE
        )
        candidates = np.flatnonzero(
            (roots != roots[i])
            & (np.minimum(shared_totals, shared_totals[i]) >= min_overlap)
        )
        candidates = candidates[
            (candidates > i) & (bands[candidates] == bands[i]).any(axis=1)
        ]
        if len(candidates):
            dense_weights[shingles[i]] = weights[i]
            candidate_shingles = [shingles[j] for j in candidates]
            min_weights = np.minimum(
                dense_weights[np.concatenate(candidate_shingles)],
                np.concatenate([weights[j] for j in candidates]),
            )
            overlaps = np.add.reduceat(
                min_weights,
                lengths_to_offsets([len(part) for part in candidate_shingles])[:-1],
            )
            dense_weights[shingles[i]] = 0
            linked_roots = roots[
                np.append(candidates[overlaps >= min_overlap[candidates]], i)
            ]
            roots[np.isin(roots, linked_roots)] = linked_roots.min()
    return roots
