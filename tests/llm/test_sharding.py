"""Test that shards have exact sizes, contain every row exactly once, and are uniformly shuffled."""

import zlib
from collections import Counter
from math import comb

import numpy as np
import pyarrow.parquet as pq
import pytest

from rollbook.llm.queries import document_shards
from rollbook.llm.sharding import (
    assign_shards,
    sample_transfer_counts,
    sample_hypergeometric,
    write_shards,
)
from tests.llm.support import documents, make_edge_case_rows
from tests.support.tables import assert_same_rows, collect_rows


def assert_exact_shards(rows, num_shards):
    expected = [
        (shard, slot)
        for shard in range(num_shards)
        for slot in range(len(range(shard, len(rows), num_shards)))
    ]
    assert sorted((row["shard"], row["slot"]) for row in rows) == expected


@pytest.mark.parametrize("shards", [1, 4, 40])
def test_preserves_edge_case_rows(spark, shards):
    input_df = documents(spark, make_edge_case_rows())
    rows = collect_rows(
        assign_shards(input_df.selectExpr("*", "'old' AS Shard"), shards)
    )
    assert_exact_shards(rows, shards)
    assert_same_rows(
        [{name: row[name] for name in input_df.columns} for row in rows],
        collect_rows(input_df),
    )


def test_empty_input(spark):
    assert assign_shards(documents(spark, []), 3).isEmpty()


def test_shuffle_is_uniform_and_deterministic_per_seed(spark):
    skewed_df = spark.range(0, 4000, 1, 1).union(spark.range(4000, 6000, 1, 9))
    first, rerun, reseeded = (
        assign_shards(skewed_df, 6, seed).orderBy("shard", "slot").toArrow()
        for seed in (1, 1, 2)
    )
    assert first == rerun != reseeded
    assert_exact_shards(first.to_pylist(), 6)
    permutation = first["id"].to_numpy()
    observed = np.histogram2d(permutation, np.arange(6000), 10)[0]
    # Two-sided chi-square test with 81 degrees of freedom: reject both clustered and implausibly even counts.
    assert 45 < ((observed - 60) ** 2 / 60).sum() < 130
    assert abs(np.mean(np.diff(permutation) > 0) - 0.5) < 0.02


def test_separately_sampled_transfer_counts_match_marginals_above_one_billion():
    supplies = np.array([0, 9, 3, 0, 8]) * 10**10
    demands = np.array([5, 0, 7, 8]) * 10**10
    matrix = np.array(
        [
            sample_transfer_counts(supplies, demands, partition, seed=3)
            for partition in range(5)
        ]
    )
    assert matrix.min() >= 0 and [*matrix.sum(axis=1), *matrix.sum(axis=0)] == [
        *supplies,
        *demands,
    ]


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(4)
    group_sizes = np.array([4, 3, 2])
    sample_counts = Counter(
        tuple(sample_hypergeometric(rng, group_sizes, 4)) for _ in range(5000)
    )
    for sample, observed in sample_counts.items():
        expected = (
            5000
            * np.prod([comb(n, k) for n, k in zip(group_sizes, sample)])
            / comb(9, 4)
        )
        assert abs(observed - expected) < 4 * expected**0.5


def test_write_shards_round_trip(spark, output):
    write_shards(spark.range(50), output, 3)
    rows = pq.read_table(output).to_pylist()
    assert_exact_shards(rows, 3)
    assert sorted(row["id"] for row in rows) == list(range(50))


def test_query_returns_metadata_for_every_document(spark, sample_database):
    rows = collect_rows(document_shards(spark, sample_database))
    assert list(rows[0]) == [
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "shard",
        "slot",
        "grown_shard",
    ]
    assert_exact_shards(rows, 40)
    texts = {
        d["doc_id"]: d["text"].encode()
        for d in pq.read_table(f"{sample_database}/documents.parquet").to_pylist()
    }
    expected = {
        doc_id: (len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert {row["doc_id"]: (row["size"], row["text_crc32"]) for row in rows} == expected
