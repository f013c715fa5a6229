"""Test the interpolated language model against a dictionary-based n-gram reference."""

import re
import zlib
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from rollbook.llm.language_model import (
    FREQUENCY_CLASSES,
    fit_mixture_weights,
    score_documents,
)
from rollbook.llm.queries import language_model_scores
from tests.llm.support import documents, make_edge_case_rows, split_words
from tests.support.tables import collect_rows


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.counts = Counter(key for text in texts for key in self.keys(text))
        self.vocabulary = sum(len(key) == 2 and key[0] == () for key in self.counts)

    def events(self, text):
        """Yield each token with its contexts of length 0 to ``order - 1``."""
        words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        tokens = (*["\t"] * self.order, *words, "\n")
        for i in range(self.order, len(tokens)):
            yield tokens[i], [tokens[i - length : i] for length in range(self.order)]

    def keys(self, text):
        return [
            key
            for token, contexts in self.events(text)
            for c in contexts
            for key in ((c,), (c, token))
        ]

    def estimates(self, text, deleted=False):
        excluded_counts = Counter(self.keys(text) if deleted else ())
        for token, contexts in self.events(text):
            bucket, estimates = 0, [1 / (self.vocabulary + 1)]
            for length, context in enumerate(contexts, 1):
                if context_count := self.counts[context,] - excluded_counts[context,]:
                    bucket = length * FREQUENCY_CLASSES + (
                        context_count.bit_length() - 1
                    ) * (length > 1)
                    estimates.append(
                        (self.counts[context, token] - excluded_counts[context, token])
                        / context_count
                    )
            yield bucket, estimates

    def scores(self, text, weights):
        counts = [self.counts[(), token] for token, _ in self.events(text)]
        total = self.counts[(),]
        base_score = sum(
            log10((count + 1) / (total + self.vocabulary + 1)) for count in counts
        )
        score = sum(
            log10(weights[bucket, : len(probs)] @ probs)
            for bucket, probs in self.estimates(text)
        )
        return len(counts), np.count_nonzero(counts), total, base_score, score


def generate_markov_text(rng, num_words):
    """Generate text in which the next word often depends on the previous two."""
    word_ids = [rng.randrange(40), rng.randrange(40)]
    for _ in range(num_words):
        word_ids.append(
            (word_ids[-2] * 7 + word_ids[-1]) % 9
            if rng.random() < 0.7
            else int(rng.paretovariate(0.6))
        )
    return " ".join(f"W{word_id}" for word_id in word_ids)


def assert_scores(scored, rows, model):
    actual = [
        (row["doc_id"] or 0, *list(row.values())[2:7])
        for row in collect_rows(scored.scores)
    ]
    expected = [(row[0] or 0, *model.scores(row[1], scored.weights)) for row in rows]
    assert np.array(sorted(actual)) == pytest.approx(np.array(sorted(expected)))


def test_counts_weights_and_scores_across_blocks(spark, chance):
    rows = [(n, generate_markov_text(chance, chance.randrange(90))) for n in range(300)]
    train_texts = [text for n, text in rows if n % 5]
    scored = score_documents(
        documents(spark, rows), expr("doc_id % 5 = 0"), block_bytes=3000
    )
    model = ReferenceModel(train_texts, 3)
    held_out = defaultdict(list)
    assert_scores(scored, rows, model)

    for text in train_texts:
        for bucket, estimates in model.estimates(text, deleted=True):
            held_out[bucket].append(estimates)
    assert len(held_out) > 10 and scored.weights.sum(axis=1) == pytest.approx(1)
    for bucket, estimates in held_out.items():
        best = fit_mixture_weights(np.array(estimates), np.ones(len(estimates)))
        likelihoods = [
            np.log(estimates @ weights[: len(best)]).mean()
            for weights in (scored.weights[bucket], best)
        ]
        assert likelihoods[0] == pytest.approx(likelihoods[1], rel=0.002)
        assert scored.weights[bucket, : len(best)] == pytest.approx(best, abs=0.06)


@pytest.mark.parametrize(("order", "held_out"), [(1, [9005]), (4, [9004, 9005])])
def test_edge_case_rows(spark, order, held_out):
    scored = score_documents(
        documents(spark, make_edge_case_rows()), col("doc_id").isin(held_out), order
    )
    assert_scores(
        scored,
        make_edge_case_rows(),
        ReferenceModel(
            [row[1] for row in make_edge_case_rows() if row[0] not in held_out], order
        ),
    )


def test_without_training_documents(spark):
    assert {
        row.score
        for row in score_documents(
            documents(spark, make_edge_case_rows()), lit(True)
        ).scores.collect()
    } == {0}
    assert score_documents(documents(spark, []), lit(False)).scores.isEmpty()


def test_expectation_maximisation_recovers_mixture_weights():
    components = np.array([[0.7, 0.2, 0.1], [0.1, 0.3, 0.6]]).T
    assert fit_mixture_weights(
        components, 1e9 * components @ [0.25, 0.75]
    ) == pytest.approx([0.25, 0.75], abs=1e-4)


def test_query_outperforms_add_one_smoothing_on_held_out_documents(
    spark, sample_database
):
    scores_df = language_model_scores(spark, sample_database)
    assert scores_df.columns[:7] == [
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    ]
    rows = scores_df.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2) for row in rows
    )
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
