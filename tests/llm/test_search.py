"""Test top-k search against brute-force pairwise scoring."""

from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm import search
from rollbook.llm.__main__ import main
from rollbook.llm.search import segment_statistics, top_k
from tests.llm.support import make_df, run_reference_sql, with_clashing_columns
from tests.support.tables import assert_same_rows


def make_vectors_df(spark, rows, element_type="long"):
    return with_clashing_columns(
        make_df(spark, rows, f"vec_id long, embedding array<{element_type}>")
    )


def brute_force_top_k(queries, candidates, k, metric="inner_product"):
    by_distance = metric == "squared_distance"
    for query_id, query in queries:
        scored = [
            (
                sum(
                    (x - y) ** 2 if by_distance else x * y
                    for x, y in zip_longest(query, candidate, fillvalue=0)
                ),
                vec_id,
            )
            for vec_id, candidate in candidates
            if vec_id != query_id
        ]
        scored.sort(key=lambda pair: (pair[0] if by_distance else -pair[0], pair[1]))
        for rank, (score, vec_id) in enumerate(scored[:k], 1):
            yield {"query_id": query_id, "rank": rank, "vec_id": vec_id, "score": score}


@pytest.mark.parametrize("metric", search.METRICS)
def test_many_blocks_and_ties(spark, chance, metric):
    rows = [
        (
            n,
            [
                chance.randint(-2, 2) + n % 5
                for _ in range(chance.choice([0, 7, 19, 19]))
            ],
        )
        for n in range(400)
    ]
    rows += [(400 + n, rows[3][1]) for n in range(200)] + [rows[8]] * 9
    result_df = top_k(
        make_vectors_df(spark, rows[:40]),
        make_vectors_df(spark, rows),
        4,
        metric,
        query_block=16,
        candidate_block=150,
    )
    assert_same_rows(result_df, brute_force_top_k(rows[:40], rows, 4, metric))


def test_ignores_invalid_rows_and_deduplicates_queries(spark):
    valid_rows = [(1, [1.0, 0.5]), (2, [0.25, 2.0]), (3, [])]
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [float("nan"), 1.0]),
        (7, [float("-inf"), 1.0]),
        (None, [9.0, 9.0]),
    ]
    result_df = top_k(
        make_vectors_df(spark, valid_rows * 2 + invalid_rows, "float"),
        make_vectors_df(spark, valid_rows + invalid_rows, "float"),
        5,
    )
    assert_same_rows(result_df, brute_force_top_k(valid_rows, valid_rows, 5))


def test_integer_scores_are_exact_beyond_double_precision(spark):
    rows = [(1, [2**31 + 1, 1]), (2, [2**31 - 1, 2]), (3, [2**31 - 1, 3])]
    assert_same_rows(
        top_k(make_vectors_df(spark, rows), make_vectors_df(spark, rows), 1),
        brute_force_top_k(rows, rows, 1),
    )


def test_empty_queries_or_candidates(spark):
    nonempty_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    assert (
        top_k(nonempty_df, empty_df, 3).isEmpty()
        and top_k(empty_df, nonempty_df, 3).isEmpty()
    )


def test_lower_bounds_converge_to_exact_distance():
    left, right = np.random.default_rng(1).normal(size=(2, 200, 37))
    bounds = [
        ((segment_statistics(left, w) - segment_statistics(right, w)) ** 2).sum(axis=1)
        for w in (16, 4, 1)
    ]
    assert np.all(np.diff(bounds, axis=0) >= -1e-9) and np.allclose(
        bounds[-1], ((left - right) ** 2).sum(axis=1)
    )


def test_prunes_most_candidates_for_smooth_vectors(monkeypatch):
    walks = np.random.default_rng(2).normal(size=(4000, 64)).cumsum(axis=1)
    block = pa.table(
        {
            "vec_id": range(4000),
            "embedding": list(walks),
            "repeats": [1] * 4000,
            "query_key": range(4000),
        }
    )
    comparison_counts = []
    original_products = search._products

    def spy_products(left, right, active_mask):
        comparison_counts.append(active_mask.sum() * (left.shape[1] == 64))
        return original_products(left, right, active_mask)

    monkeypatch.setattr(search, "_products", spy_products)
    assert search._search_block(block[:50], block, 5, True, (16, 8, 4)).num_rows == 250
    assert sum(comparison_counts) < 0.05 * 50 * 4000


def test_cli_query_matches_reference_sql(spark, configure, sample_database, output):
    configure({"spark.sql.session.timeZone": "UTC"})
    main(["nearest_embeddings", sample_database, output])
    result_df = spark.read.parquet(output)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(
        result_df, run_reference_sql("nearest_embeddings", sample_database)
    )
