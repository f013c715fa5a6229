"""Test near-duplicate clustering against brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations
from math import log

import numpy as np
import pyarrow.parquet as pq
import pytest

from rollbook.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from rollbook.llm.queries import near_duplicate_documents
from rollbook.llm.weighted_minhash import SimilarityConfig, WeightedSampler
from tests.llm.support import (
    documents,
    preserves_clashing_columns,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support.tables import assert_same_rows, collect_rows


def brute_force_near_duplicates(rows, threshold=0.8, smoothing=0.01):
    tokenized = [split_words((row[1] or "").lower()) for row in rows]
    counts = [
        Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        for words in tokenized
    ]
    inverted_index = {}
    for doc_index, shingles in enumerate(counts):
        for shingle in shingles:
            inverted_index.setdefault(shingle, []).append(doc_index)
    totals, overlaps = Counter(), Counter()
    for shingle, doc_indices in inverted_index.items():
        idf = 1 + log(
            (1 + smoothing * len(rows) + len(rows))
            / (1 + smoothing * len(rows) + len(doc_indices))
        )
        for doc_index in doc_indices:
            totals[doc_index] += idf * counts[doc_index][shingle]
        for a, b in combinations(doc_indices, 2):
            overlaps[a, b] += idf * min(counts[a][shingle], counts[b][shingle])
    labels = np.arange(len(rows))
    for (a, b), overlap in overlaps.items():
        if overlap >= threshold * (totals[a] + totals[b] - overlap) - 1e-9:
            labels[labels == labels[a]] = labels[b]
    for row, label in zip(rows, labels):
        ids = [rows[doc_index][0] for doc_index in np.flatnonzero(labels == label)]
        yield {
            "doc_id": row[0],
            "class_id": min(set(ids) - {None}, default=None),
            "class_size": len(ids),
        }


def mutate_text(chance, text, num_edits, vocabulary=5000):
    """Return a synthetic variant of the text with randomly chosen words replaced."""
    words = text.split()
    for _ in range(num_edits):
        words[chance.randrange(len(words))] = generate_text(chance, 1, vocabulary)
    return " ".join(words)


@pytest.fixture
def tangled(chance):
    """Return variants above and below the similarity threshold, a chain of edits, and texts sharing only a passage."""
    base = generate_text(chance, 200)
    chain = [generate_text(chance, 100)]
    passage = generate_text(chance, 60)
    for _ in range(25):
        chain.append(mutate_text(chance, chain[-1], 1))
    variants = [mutate_text(chance, base, chance.randrange(7)) for _ in range(70)]
    texts = [
        *variants,
        *variants[::3],
        *chain,
        base.upper(),
        *(generate_text(chance, 40) for _ in range(30)),
    ]
    texts += [
        f"{passage} {generate_text(chance, chance.randrange(2, 30))}" for _ in range(15)
    ] * 2
    texts += ["spam " * repeats for repeats in (20, 23, 60)]
    chance.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("tile_texts", "threshold", "smoothing"),
    [(5, 0.8, 0), (8, 0.7, 0.01), (256, 0.85, 0.1)],
)
def test_finds_matches_across_tiles(spark, tangled, tile_texts, threshold, smoothing):
    expected = list(brute_force_near_duplicates(tangled, threshold, smoothing))
    assert max(row["class_size"] for row in expected) > 25
    config = SimilarityConfig(threshold, smoothing=smoothing, bands=40)
    assert_same_rows(
        cluster_near_duplicates(documents(spark, tangled), config, tile_texts), expected
    )


def test_clusters_many_near_threshold_variants_across_tiles(spark, chance):
    base = generate_text(chance, 50)
    rows = [(n, mutate_text(chance, base, 2, vocabulary=1)) for n in range(400)] + [
        (400 + n, str(n)) for n in range(50)
    ]
    expected = list(brute_force_near_duplicates(rows))
    assert 20 < len({row["class_id"] for row in expected if row["class_size"] > 1})
    assert_same_rows(
        cluster_near_duplicates(
            documents(spark, rows), SimilarityConfig(bands=40), tile_texts=150
        ),
        expected,
    )


def test_edge_case_rows(spark, chance):
    rows = make_edge_case_rows() + [
        (1, mutate_text(chance, make_edge_case_rows()[3][1], 50)),
        (2, "a b"),
        (3, "A  b"),
        (4, "b a"),
        (5, "b"),
    ]
    input_df = documents(spark, rows)
    expected = list(brute_force_near_duplicates(rows))
    assert_same_rows(cluster_near_duplicates(input_df), expected)
    deduped = collect_rows(drop_near_duplicates(input_df))
    assert list(deduped[0]) == input_df.columns and preserves_clashing_columns(deduped)
    assert Counter(row["doc_id"] for row in deduped) == Counter(
        [1, 2, 4, 5, 9000, 9004, 9005, 9006, 9006, None]
    )


@pytest.mark.parametrize(
    "most_keys", [0, 1000], ids=["all shuffled", "only copies shuffled"]
)
def test_keeps_one_row_per_cluster_in_large_table(
    spark, as_if_large, configure, tangled, most_keys
):
    configure({"spark.rollbook.broadcastKeys.maxRows": most_keys})
    rows = [
        *tangled,
        *tangled[:20],
        (None, tangled[0][1]),
        (None, "on its own"),
        (900, None),
        (901, ""),
    ]
    input_df = documents(spark, rows)
    deduped = collect_rows(drop_near_duplicates(input_df, SimilarityConfig(bands=40)))
    assert list(deduped[0]) == input_df.columns and preserves_clashing_columns(deduped)
    assert Counter(row["doc_id"] for row in deduped) == Counter(
        {row["class_id"] for row in brute_force_near_duplicates(rows)}
    )
    assert {(row["doc_id"], row["text"]) for row in deduped} <= set(rows)


def test_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("size", [3, 700])
def test_minhash_collision_rate_matches_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    sampler = WeightedSampler(4000, seed=1)
    shingles = rng.integers(2**63, size=size, dtype=np.uint64)
    weights = rng.lognormal(1, 1, size)
    for sigma in (0.1, 0.3, 1.5):
        noisy_weights = weights * rng.lognormal(0, sigma, size)
        similarity = (
            np.minimum(weights, noisy_weights).sum()
            / np.maximum(weights, noisy_weights).sum()
        )
        collisions = sampler.draw(shingles, weights) == sampler.draw(
            shingles[::-1], noisy_weights[::-1]
        )
        assert collisions.mean() == pytest.approx(similarity, abs=0.03)


def test_query_finds_all_clusters(spark, sample_database):
    rows = [
        (d["doc_id"], d["text"])
        for d in pq.read_table(f"{sample_database}/documents.parquet").to_pylist()
    ]
    assert_same_rows(
        near_duplicate_documents(spark, sample_database),
        brute_force_near_duplicates(rows),
    )
