"""Test source mixing against a water-filling reference that uses exact fractions."""

from collections import Counter
from fractions import Fraction
from math import ceil, floor

import pytest

from rollbook.llm.mixing import cyclic_weights, mix_sources, plan_mixture
from rollbook.llm.queries import source_mixture
from tests.llm.support import (
    documents,
    make_df,
    preserves_clashing_columns,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support.tables import assert_same_rows, collect_rows


def compute_exact_targets(sizes, weights, budget, max_epochs):
    targets, pending = dict.fromkeys(sizes, 0), {
        source for source in sizes if weights.get(source)
    }
    while pending:
        shares = {
            source: Fraction(budget)
            * weights[source]
            / sum(weights[s] for s in pending)
            for source in pending
        }
        capped = {
            source: max_epochs * sizes[source]
            for source in pending
            if shares[source] > max_epochs * sizes[source]
        }
        targets.update(capped or shares)
        pending, budget = pending - set(capped or shares), budget - sum(capped.values())
    return targets


def assert_mixed(rows, weights, budget_share=1, max_epochs=3):
    sizes = Counter()
    for row in rows:
        sizes[row["source"]] += row["size"]
    for source, target in compute_exact_targets(
        sizes, weights, budget_share * sizes.total(), max_epochs
    ).items():
        group, epochs = [row for row in rows if row["source"] == source], Fraction(
            target
        ) / max(sizes[source], 1)
        assert all(
            row["source_size"] == sizes[source]
            and row["target"] == pytest.approx(target)
            for row in group
        )
        assert all(floor(epochs) <= row["copies"] <= ceil(epochs) for row in group)
        assert (
            abs(sum(row["copies"] * row["size"] for row in group) - target)
            <= max(row["size"] for row in group) / 2
        )


def make_weights_df(spark, weights):
    return make_df(spark, weights, "source string, weight double")


@pytest.fixture
def rows(chance):
    sources = ["hot"] * 30 + ["a"] * 8 + ["b"] * 3 + ["small", "unweighted", None]
    return [
        (n, generate_text(chance, chance.randrange(80)), chance.choice(sources))
        for n in range(900)
    ]


@pytest.mark.parametrize("budget_share", [0.25, 1, 10])
def test_sources_reach_their_capped_targets(spark, rows, budget_share):
    weights = {"hot": 1, "a": 2, "b": 2, "small": 5, None: 1, "absent": 9}
    plan_df = plan_mixture(
        documents(spark, rows), make_weights_df(spark, weights.items()), budget_share
    )
    assert_mixed(collect_rows(plan_df), weights, budget_share)


def test_mixture_matches_plan_regardless_of_partitioning(spark, configure, rows):
    input_df = documents(spark, rows)
    weights_df = make_weights_df(spark, [("hot", 1), ("a", 1), ("a", 1), ("b", None)])
    copies = Counter(
        dict(
            plan_mixture(input_df, weights_df, seed=1)
            .select("doc_id", "copies")
            .collect()
        )
    )
    configure({"spark.rollbook.broadcastTable.maxRows": 0})
    mixed_df, reseeded_df = (
        mix_sources(input_df.repartition(7), weights_df, seed=seed) for seed in (1, 2)
    )
    assert mixed_df.columns == input_df.columns
    assert (
        Counter(row.doc_id for row in mixed_df.collect())
        == +copies
        != Counter(row.doc_id for row in reseeded_df.collect())
    )


def test_edge_case_rows(spark):
    input_df = documents(
        spark, make_edge_case_rows() + [(1, "", "wordless")]
    ).selectExpr("*", "'old' AS size")
    weights = {"": 1, "a": 2, "b": 3, "wordless": 1, None: 2}
    assert_same_rows(
        cyclic_weights(input_df),
        [{"source": s, "weight": weight} for s, weight in weights.items()],
    )
    plan_rows = collect_rows(plan_mixture(input_df, cyclic_weights(input_df)))
    assert len(plan_rows) == input_df.count() and preserves_clashing_columns(plan_rows)
    assert all(row["size"] == len(split_words(row["text"])) for row in plan_rows)
    assert_mixed(plan_rows, weights)


def test_empty_input(spark):
    assert plan_mixture(
        documents(spark, []), make_weights_df(spark, [("a", 1)])
    ).isEmpty()


def test_query_mixes_all_sources(spark, sample_database):
    rows = collect_rows(source_mixture(spark, sample_database))
    assert list(rows[0])[:5] == ["doc_id", "size", "source_size", "target", "taken"]
    assert all(row["taken"] == row["copies"] * row["size"] for row in rows)
    assert_mixed(
        rows,
        {
            source: n % 3 + 1
            for n, source in enumerate(sorted({row["source"] for row in rows}))
        },
    )
