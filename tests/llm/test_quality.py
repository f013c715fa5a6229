"""Test the co-trained quality classifier's accuracy on documents with held-out labels."""

import numpy as np
import pytest

from rollbook.llm.quality import Logistic, co_train, probability
from rollbook.llm.queries import quality_scores, read_table
from tests.llm.support import (
    documents,
    make_df,
    preserves_clashing_columns,
    make_edge_case_rows,
)
from tests.support.tables import collect_rows


def make_labels_df(spark, rows):
    return make_df(spark, rows, "doc_id long, quality int")


def test_co_training_generalises_to_unlabelled_topics_and_sites(spark, chance):
    # Synthetic pages. Labels exist only for the first good and bad topic, on the first two sites.
    topics = {
        (label, topic): [f"t{label}{topic}{n}" for n in range(6)]
        for label in (0, 1)
        for topic in (0, 1)
    }
    cases = [(n % 2, n // 2 % 2, n // 4 % 2) for n in range(1600)]
    rows = [
        (
            n,
            " ".join(chance.choices(topics[label, topic], k=40)),
            f"site {label} {site}",
            "en",
        )
        for n, (label, topic, site) in enumerate(cases)
    ]
    labels_df = make_labels_df(
        spark,
        [
            (n, label)
            for n, (label, topic, site) in enumerate(cases)
            if topic == site == 0
        ],
    )
    input_df = documents(spark, rows)

    def compute_confident_accuracy(model):
        unseen_rows = model.score(input_df).filter("doc_id % 8 >= 6").collect()
        return np.mean([abs(row.score - row.doc_id % 2) < 0.2 for row in unseen_rows])

    co_trained = co_train(input_df, labels_df, rounds=3, exchanged=200, confidence=0.9)
    assert (
        min(co_trained.pseudo_labels.values()) > 200
        and max(co_trained.pseudo_labels.values()) <= 600
    )
    assert (
        compute_confident_accuracy(co_train(input_df, labels_df, rounds=0)) < 0.6
        and compute_confident_accuracy(co_trained) > 0.97
    )


def test_held_out_accuracy_and_calibration(spark, sample_database):
    input_df, labels_df = (
        read_table(spark, sample_database, name) for name in ("documents", "labels")
    )
    scored_df = co_train(
        input_df, labels_df.filter("doc_id % 3 != 0"), max_labelled=250
    ).score(input_df)
    scores, labels = np.array(
        scored_df.join(labels_df.filter("doc_id % 3 = 0"), "doc_id")
        .select("score", "quality")
        .collect()
    ).T
    assert (
        np.mean(scores[labels == 1] >= 0.5) > 0.98
        and np.mean(scores[labels == 0] < 0.5) > 0.85
    )
    assert np.mean((scores - labels) ** 2) < 0.02


def test_edge_case_rows_and_labels(spark):
    input_df = documents(spark, make_edge_case_rows())
    labels_df = make_labels_df(
        spark,
        [
            (9003, 1),
            (9005, 0),
            (9005, 0),
            (9005, 1),
            (9006, 1),
            (9001, None),
            (None, 0),
            (7, 0),
        ],
    )
    model = co_train(input_df, labels_df)
    scored = collect_rows(model.score(input_df.selectExpr("*", "'old' AS score")))
    assert len(scored) == input_df.count() and preserves_clashing_columns(scored)
    assert all(
        0 <= row[name] <= 1
        for row in scored
        for name in ("score", "content_score", "page_score")
    )
    assert (
        len({(row["text"], row["score"]) for row in scored if row["doc_id"] == 9006})
        == 2
    )
    filtered_df = model.keep(input_df)
    assert filtered_df.columns == input_df.columns
    assert {9003, 9005} & {row.doc_id for row in filtered_df.collect()} == {9003}


@pytest.mark.parametrize("labels", [[], [(9003, 1), (9006, 1)]])
def test_keeps_all_rows_without_negative_labels(spark, labels):
    input_df = documents(spark, make_edge_case_rows())
    assert (
        co_train(input_df, make_labels_df(spark, labels), metadata=[])
        .keep(input_df)
        .count()
        == input_df.count()
    )


def test_empty_input(spark):
    empty_df = documents(spark, [])
    assert (
        co_train(empty_df, make_labels_df(spark, [(1, 1)])).score(empty_df).collect()
        == []
    )


def test_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 2))
    model = Logistic.fit(
        features, rng.random(20_000) < probability(features @ [2, -1] + 0.5)
    )
    assert [*model.weights, model.intercept] == pytest.approx([2, -1, 0.5], abs=0.1)


def test_query_scores_every_document(spark, sample_database):
    rows = quality_scores(spark, sample_database).collect()
    assert (
        len({row.doc_id for row in rows})
        == len(rows)
        == read_table(spark, sample_database, "documents").count()
    )
    assert 0.7 < np.mean([row.keep for row in rows]) < 0.95
