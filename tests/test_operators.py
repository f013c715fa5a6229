"""Test the generic operators against brute-force implementations on skewed inputs."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from rollbook.operators import colouring, similarity
from rollbook.operators.colouring import assign_greedy_colours, build_adjacency_masks
from rollbook.operators.components import connected_components
from rollbook.operators.groups import with_group_aggregates
from rollbook.operators.intervals import interval_join
from rollbook.operators.learning import refine_clusters
from rollbook.operators.ordering import (
    Ordering,
    RunningAggregate,
    aggregate_as_of,
    with_rank,
)
from rollbook.sources.scratch import stage
from tests.support.expected import find_connected_components, group_rows


@pytest.fixture
def chance():
    return random.Random(7)


def test_running_aggregates_split_hot_key_and_remain_exact(spark, as_if_large, chance):
    keys = ["it's ${hot}\\"] * 30 + [None] * 20 + [str(n) for n in range(40)]
    rows = [
        (chance.choice(keys), at, chance.choice([None, *range(9)]))
        for at in range(1500)
    ]
    df = spark.createDataFrame(rows, "key string, at int, n int")
    ordering = Ordering.of(df, ["key"], ["at"])
    assert (
        max(
            row["count"]
            for row in ordering.sliced(df).groupBy("key", "_slice").count().collect()
        )
        < 350
    )

    result_df = ordering.after(
        ordering.before(df, total=RunningAggregate("sum", "n")),
        least=RunningAggregate("min", "n"),
    )
    groups = group_rows([row for row in rows if row[2] is not None], lambda row: row[0])
    for row in result_df.collect():
        preceding = [n for _, at, n in groups[row.key] if at < row.at]
        assert row.total == (sum(preceding) if preceding else None)
        assert row.least == min(
            (n for _, at, n in groups[row.key] if at > row.at), default=None
        )


def test_rank_handles_many_ties(spark, as_if_large, chance):
    rows = [
        (chance.choice(["a", "a", None]), chance.choice([50, chance.randrange(99)]))
        for _ in range(600)
    ]
    ranked_df = with_rank(
        spark.createDataFrame(rows, "key string, n int"),
        "rank",
        ["key"],
        "n",
        highest_first=True,
    )
    expected = [
        (key, n, 1 + sum(k == key and other > n for k, other in rows))
        for key, n in rows
    ]
    assert Counter(map(tuple, ranked_df.collect())) == Counter(expected)


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_includes_events_with_equal_timestamp(
    spark, as_if_large, chance, forward
):
    probes, events = (
        [(n, chance.choice("aab"), chance.randrange(12)) for n in range(size)]
        for size in (200, 30)
    )
    dfs = [
        spark.createDataFrame(rows, "id int, key string, at int")
        for rows in (probes, events)
    ]
    result_df = aggregate_as_of(
        *dfs, ["key"], "at", "at", {"seen": RunningAggregate("sum", "1")}, forward
    )
    expected = {
        n: sum(k == key and (t >= at if forward else t <= at) for _, k, t in events)
        for n, key, at in probes
    }
    assert {row.id: row.seen or 0 for row in result_df.collect()} == expected


def test_interval_join_handles_any_interval_length(spark, chance):
    starts = [chance.randrange(-40, 40) for _ in range(60)]
    intervals = [
        ("k", start, start + chance.choice([0, 1, 2, 7, 8, 2**31])) for start in starts
    ]
    points_df = spark.createDataFrame(
        [("k", point) for point in range(-45, 45)], "key string, point int"
    )
    intervals_df = spark.createDataFrame(
        intervals, "key string, first bigint, last bigint"
    )
    joined_df = interval_join(points_df, intervals_df, ["key"]).select(
        "point", "first", "last"
    )
    expected = [
        (point, start, end)
        for _, start, end in intervals
        for point in range(-45, 45)
        if start <= point <= end
    ]
    assert sorted(map(tuple, joined_df.collect())) == sorted(expected)


def test_connected_components_handles_long_chains_and_skewed_links(spark):
    links = (
        {n: {n, n + 1} for n in range(300)}
        | {n: {-1} for n in range(1000, 1200)}
        | {2000: {-2}, 2001: {-2}}
    )
    memberships_df = spark.createDataFrame(
        [(m, link) for m in links for link in links[m]], "member int, link int"
    )
    components = group_rows(
        connected_components(memberships_df).collect(), lambda row: row.label
    ).values()
    assert {frozenset(row.member for row in rows) for rows in components} == set(
        map(frozenset, find_connected_components(links))
    )


def make_holdings_df(spark, item_sets):
    pairs = [(holder, item) for holder, items in enumerate(item_sets) for item in items]
    return spark.createDataFrame(pairs, "holder int, item long")


@pytest.mark.parametrize("block_words", [1, 16])
def test_colouring_matches_sequential_greedy_algorithm(
    spark, monkeypatch, chance, block_words
):
    monkeypatch.setattr(colouring, "TILE_ITEMS", 9)
    item_sets = [set(chance.sample(range(1, 400), size)) for size in [70, *[3] * 300]]
    holdings_df = make_holdings_df(spark, item_sets)
    expected = {}
    block_order = expr(
        colouring.block_order_expr(f"item DIV {colouring.WORD_BITS * block_words}")
    )
    for (item,) in (
        holdings_df.select("item").distinct().orderBy(block_order, "item").collect()
    ):
        used_colours = {
            expected.get(neighbour)
            for items in item_sets
            if item in items
            for neighbour in items
        }
        expected[item] = min(set(range(1, len(used_colours) + 2)) - used_colours)
    assert (
        dict(
            assign_greedy_colours(
                build_adjacency_masks(holdings_df), block_words
            ).collect()
        )
        == expected
    )


def test_colouring_chain_across_many_blocks_takes_few_passes(spark, monkeypatch):
    adjacency_df = stage(
        build_adjacency_masks(
            make_holdings_df(spark, [(item, item + 1) for item in range(8000)])
        )
    )
    monkeypatch.setattr(colouring, "stage", stage_spy := Mock(wraps=stage))
    colours = dict(assign_greedy_colours(adjacency_df, block_words=1).collect())
    assert (
        all(colours[item] != colours[item + 1] for item in range(8000))
        and stage_spy.call_count <= 7
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    joined_df = colouring._join_salted_masks(make_holdings_df(spark, [range(8000)]))
    row_counts = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(row_counts) == 8000 * 8000 // colouring.WORD_BITS and max(
        row_counts
    ) < 0.5 * sum(row_counts)


def test_group_aggregates_spread_hot_key_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    df = spark.range(3000).selectExpr(
        "id", "IF(id < 2000, 0, id DIV 2 + id % 2 * (id DIV 2998)) AS key"
    )
    aggregated_df = with_group_aggregates(
        df, ["key"], "id", having="size > 1", size="count(*)", least="min(id)"
    )
    actual = aggregated_df.selectExpr(
        "id", "size", "least", "spark_partition_id() AS task"
    ).collect()
    expected = [(n, 2000, 0) if n < 2000 else (n, 2, n - n % 2) for n in range(2998)]
    assert sorted(row[:3] for row in actual) == expected
    assert max(Counter(row.task for row in actual).values()) < 1200


def test_splitting_oversized_buckets_preserves_similar_pairs(
    spark, monkeypatch, chance
):
    monkeypatch.setattr(similarity, "TILE_ROWS", 4)
    # Synthetic names with a long common suffix; one of them has many duplicates.
    names = [
        "".join(chance.choices("abcdefg", k=chance.randint(2, 9)))
        + " torvelish manurek"
        for _ in range(90)
    ]
    names += [names[0]] * 20
    trigrams = [{name[i : i + 3] for i in range(len(name) - 2)} for name in names]
    pairs = combinations(range(len(names)), 2)
    jaccard_scores = {
        (a, b): len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b])
        for a, b in pairs
    }
    expected = {
        (*pair, score) for pair, score in jaccard_scores.items() if score >= 0.7
    }

    items_df = spark.createDataFrame(enumerate(names), "id int, name string")
    items_df = items_df.selectExpr("id", f"{similarity.trigrams('name')} AS grams")
    split, unsplit = (
        sorted(
            map(tuple, similarity.find_similar_pairs(items_df, 0.7, max_size).collect())
        )
        for max_size in (2, 999)
    )
    assert split == unsplit and len(set(split)) == len(split)
    assert set(split) <= expected and len(split) >= 0.98 * len(expected)


def test_bounds_prune_most_common_surname_candidates_without_losing_matches(
    spark, monkeypatch, chance
):
    # Synthetic names with only two distinct surnames.
    first_names = {
        "".join(chance.choices("abcdefgh", k=chance.randint(3, 8))) for _ in range(900)
    }
    names = [
        f"{name} {chance.choice(['torvelish', 'manurekson'])}"
        for name in sorted(first_names)
    ]
    items_df = spark.createDataFrame(enumerate(names), "id int, name string")
    items_df = items_df.selectExpr("id", f"{similarity.trigrams('name')} AS grams")
    find_candidates = similarity._bucket_mates
    candidate_counts = []
    matches = []
    for bound in (Fraction(7, 10), Fraction(0)):

        def find_and_count_candidates(buckets_df, _):
            pairs_df = stage(find_candidates(buckets_df, bound))
            candidate_counts.append(pairs_df.count())
            return pairs_df

        monkeypatch.setattr(similarity, "_bucket_mates", find_and_count_candidates)
        matches.append(sorted(similarity.find_similar_pairs(items_df, 0.7).collect()))
    assert (
        matches[0] == matches[1] != [] and candidate_counts[0] < candidate_counts[1] / 3
    )


def test_clustering_runs_until_convergence(spark):
    points = np.random.default_rng(3).exponential(size=600) ** 3
    df = spark.createDataFrame(
        [(float(x), n % 4) for n, x in enumerate(points)], "x double, cluster int"
    )
    points, clusters = np.array(refine_clusters(stage(df), ["x"], 4).collect()).T
    centroids = np.array([points[clusters == cluster].mean() for cluster in range(4)])
    assert (
        np.mean(np.abs(points[:, None] - centroids).argmin(axis=1) == clusters) >= 0.99
    )


def test_all_clusters_are_used_when_most_points_are_equal(spark):
    rows = [(x, n * 4 // 40) for n, x in enumerate([0.1, 0.2, 0.3, *[1.0] * 37])]
    clustered_df = refine_clusters(
        spark.createDataFrame(rows, "x double, cluster int"), ["x"], 4
    )
    assert sorted(row.cluster for row in clustered_df.distinct().collect()) == [
        0,
        1,
        2,
        3,
    ]
