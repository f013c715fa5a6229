"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer).

A token's probability interpolates a uniform estimate and the maximum-likelihood estimates of every order. The weights
are bucketed by the longest context seen in training and the integer log2 of its frequency. They are learned by
leave-one-out estimation: each training document is predicted from the counts of all the others, and the likelihood of
those predictions is maximised by expectation-maximisation.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, shiftright, struct

from rollbook.llm.arrays import run_lengths, run_starts, sort_hashes
from rollbook.llm.counting import aggregate_corpus_counts, decode_totals
from rollbook.llm.frames import workspace
from rollbook.llm.words import BLOCK_BYTES, Words, mix_hashes, build_word_blocks

# A cell aggregates the held-out tokens in one bucket whose log probabilities all match when quantised to half a bit.
STEP_BITS, STEPS_PER_BIT = 7, 2
MAX_STEP = (1 << STEP_BITS) - 1
MAX_ORDER = 7
FREQUENCY_CLASSES = 64
CONVERGENCE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class ScoredCorpus:
    """Document ``scores`` and the learned ``weights``, which have one row per bucket and one column per order from 0."""

    scores: DataFrame
    weights: np.ndarray


@dataclass(frozen=True)
class _CorpusStats:
    """Summary statistics of the training corpus."""

    order: int
    documents: int
    tokens: int
    vocabulary: int

    @property
    def sums(self) -> list[str]:
        """The names of the columns holding a cell's summed estimates, starting at order 1."""
        return [f"order_{length}" for length in range(1, self.order + 1)]


def score_documents(
    documents: DataFrame,
    held_out: Column,
    order: int = 3,
    block_bytes: int = BLOCK_BYTES,
) -> ScoredCorpus:
    """Train on the ``documents`` (``doc_id``, ``text``) that are not ``held_out``, then score every document.

    Tokens are the words of a text, with A-Z lowercased, plus one end token. N-grams are counted by 64-bit hash, without
    pruning. Held-out documents affect neither counts nor weights. The scores have one row per input row, with:

    - ``doc_id``, ``held_out``, ``n_tokens`` and ``n_known``, the number of in-vocabulary tokens;
    - ``train_tokens``, the total number of training tokens;
    - ``base_score``, the log10 probability under a baseline unigram model with add-one smoothing;
    - ``score``, the log10 probability under this model, and its per-token ``perplexity``.

    Out-of-vocabulary words share one slot of the uniform estimate, so scores are always finite. A null or empty text
    has only the end token, and long texts are not truncated. A null ``held_out`` is treated as false. Null ids and
    duplicate rows are counted and scored normally, and other columns are ignored. With no training documents every
    score is 0, and empty input produces no rows.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must lie between 1 and {MAX_ORDER}")
    metadata = struct("doc_id", coalesce(held_out, lit(False)).alias("held_out"))
    with workspace(documents.sparkSession) as stage_result:
        blocks = build_word_blocks(
            documents.select(metadata.alias("about"), "text"),
            "ascii_lower",
            block_bytes,
        )
        counts = [
            aggregate_corpus_counts(blocks, partial(_count_ngrams, n)).withColumn(
                "n", lit(n)
            )
            for n in range(1, order + 1)
        ]
        train_doc_counts = blocks.selectExpr(
            "size(filter(about, text -> NOT text.held_out)) AS documents"
        )
        sums = train_doc_counts.unionByName(
            counts[0], allowMissingColumns=True
        ).groupBy()
        model = _CorpusStats(
            order,
            *(
                total or 0
                for total in sums.sum("documents", "counted", "counted_keys").first()
            ),
        )
        cogrouped = blocks.groupBy("block").cogroup(
            reduce(DataFrame.union, counts).groupBy("sender")
        )

        def apply_per_block(func: Callable[..., pa.Table], schema: str) -> DataFrame:
            return cogrouped.applyInArrow(
                lambda block, answers: func(model, block, answers), schema
            )

        sums = ", ".join(f"{name} double" for name in model.sums)
        weights = _learn_weights(
            apply_per_block(
                _aggregate_held_out_cells, f"cell long, tokens long, {sums}"
            ),
            model,
        )
        schema = f"doc_id {dict(documents.dtypes)['doc_id']}, held_out boolean, n_tokens long, n_known long, "
        schema += "train_tokens long, base_score double, score double"
        scores = stage_result(apply_per_block(partial(_scores, weights), schema))
    return ScoredCorpus(
        scores.withColumn("perplexity", expr("pow(10, -score / n_tokens)")), weights
    )


def _training_mask(block: pa.Table, words: Words) -> np.ndarray:
    """Return a boolean mask of the tokens in a block that belong to training documents."""
    return np.repeat(
        ~block["about"][0].values.field("held_out").to_numpy(zero_copy_only=False),
        words.lengths,
    )


def _count_ngrams(length: int, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's distinct n-gram hashes and their counts in its training documents."""
    words = Words.of_block(block)
    ngrams, sort_indices = sort_hashes(words.ngrams(length))
    starts = run_starts(ngrams)
    return ngrams[starts], np.add.reduceat(
        _training_mask(block, words)[sort_indices], starts, dtype=np.int64
    )


def _lookup_ngram_counts(
    words: Words, answers: pa.Table, length: int, deleted: bool
) -> np.ndarray:
    """Return the training count of the n-gram ending at each token, excluding its own document if ``deleted``."""
    ngrams, sort_indices = sort_hashes(words.ngrams(length))
    totals = decode_totals(answers.filter(pc.equal(answers["n"], length)))
    totals = np.repeat(totals, run_lengths(run_starts(ngrams), len(ngrams)))
    if deleted:
        in_doc_counts = run_lengths(
            run_starts(ngrams, words.texts[sort_indices]), len(ngrams)
        )
        totals -= np.repeat(in_doc_counts, in_doc_counts)
    counts = np.empty_like(totals)
    counts[sort_indices] = totals
    return counts


def _estimate_probabilities(
    model: _CorpusStats, words: Words, answers: pa.Table, deleted: bool
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and maximum-likelihood estimates from order 1 up. Unseen contexts give 0."""
    context_counts = np.repeat(model.tokens - deleted * words.lengths, words.lengths)
    buckets = np.zeros(len(context_counts), np.int64)
    estimates = []
    for length in range(1, model.order + 1):
        counts = _lookup_ngram_counts(words, answers, length, deleted)
        denominators = np.maximum(context_counts, 1)
        estimates.append(counts / denominators)
        frequency_class = np.log2(denominators).astype(np.int64) if length > 1 else 0
        buckets = np.where(
            context_counts > 0, length * FREQUENCY_CLASSES + frequency_class, buckets
        )
        # Every n-gram that does not end a text is followed by a token, so its count is also its context count.
        context_counts = np.roll(counts, 1)
        context_counts[words.starts] = model.documents - deleted
    return buckets, estimates


def _aggregate_held_out_cells(
    model: _CorpusStats, block: pa.Table, answers: pa.Table
) -> pa.Table:
    """Count a block's training ``tokens`` per cell and sum their leave-one-document-out estimates."""
    words = Words.of_block(block)
    is_training = _training_mask(block, words)
    buckets, estimates = _estimate_probabilities(model, words, answers, deleted=True)
    cells, estimates = buckets[is_training], [
        estimate[is_training] for estimate in estimates
    ]
    for estimate in estimates:
        surprisal = -np.log2(np.maximum(estimate, 2 ** (-MAX_STEP / STEPS_PER_BIT)))
        cells = cells << STEP_BITS | np.rint(STEPS_PER_BIT * surprisal).astype(np.int64)
    _, sort_indices = sort_hashes(mix_hashes(cells.view(np.uint64)))
    starts = run_starts(cells[sort_indices])
    sums = [np.add.reduceat(estimate[sort_indices], starts) for estimate in estimates]
    return pa.table(
        [cells[sort_indices[starts]], run_lengths(starts, len(cells)), *sums],
        ["cell", "tokens", *model.sums],
    )


def _learn_weights(cells: DataFrame, model: _CorpusStats) -> np.ndarray:
    """Fit the mixture weights of every bucket. Quantisation bounds the number of buckets and of cells per bucket."""

    def fit_bucket(bucket_cells: pa.Table) -> pa.Table:
        bucket = bucket_cells["bucket"][0].as_py()
        token_counts = bucket_cells["tokens"].to_numpy()
        means = [
            bucket_cells[name].to_numpy() / token_counts
            for name in model.sums[: bucket // FREQUENCY_CLASSES]
        ]
        estimates = np.column_stack(
            [np.full(len(token_counts), 1 / (model.vocabulary + 1)), *means]
        )
        return pa.table(
            {
                "bucket": [bucket],
                "weights": [fit_mixture_weights(estimates, token_counts)],
            }
        )

    cell_totals = cells.groupBy("cell").agg(
        *(F.sum(name).alias(name) for name in ("tokens", *model.sums))
    )
    cell_totals = cell_totals.withColumn(
        "bucket", shiftright("cell", STEP_BITS * model.order)
    )
    # Buckets with no held-out tokens default to uniform weights over their available orders.
    weights = np.tril(np.ones((model.order + 1, model.order + 1))).repeat(
        FREQUENCY_CLASSES, axis=0
    )
    weights /= weights.sum(axis=1, keepdims=True)
    for bucket, fitted in (
        cell_totals.groupBy("bucket")
        .applyInArrow(fit_bucket, "bucket long, weights array<double>")
        .collect()
    ):
        weights[bucket, : len(fitted)] = fitted
    return weights


def fit_mixture_weights(estimates: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit one mixture weight per column of ``estimates`` by expectation-maximisation, weighting rows by ``counts``.

    Each iteration sums the responsibilities of each component over all rows and normalises them into new weights.
    A pseudocount of one per component keeps every weight positive.
    """
    weights = np.full(estimates.shape[1], 1 / estimates.shape[1])
    while True:
        expected_counts = 1 + weights * ((counts / (estimates @ weights)) @ estimates)
        previous_weights = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - previous_weights).max() < CONVERGENCE_TOLERANCE:
            return weights


def _scores(
    weights: np.ndarray, model: _CorpusStats, block: pa.Table, answers: pa.Table
) -> pa.Table:
    words = Words.of_block(block)
    metadata = block["about"][0].values
    buckets, estimates = _estimate_probabilities(model, words, answers, deleted=False)
    interpolated_probs = sum(
        weight[buckets] * p
        for weight, p in zip(weights.T, [1 / (model.vocabulary + 1), *estimates])
    )
    baseline_probs = (np.rint(estimates[0] * model.tokens) + 1) / (
        model.tokens + model.vocabulary + 1
    )
    columns = {
        "doc_id": metadata.field("doc_id"),
        "held_out": metadata.field("held_out"),
        "n_tokens": words.lengths,
        "n_known": np.add.reduceat(estimates[0] > 0, words.starts, dtype=np.int64),
        "train_tokens": np.full(len(metadata), model.tokens),
        "base_score": np.add.reduceat(np.log10(baseline_probs), words.starts),
        "score": np.add.reduceat(np.log10(interpolated_probs), words.starts),
    }
    return pa.table(columns)
