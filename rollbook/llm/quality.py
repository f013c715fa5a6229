"""A quality classifier learned by co-training (Blum and Mitchell).

One classifier uses a document's content and another its page metadata. In each round both score every unlabelled
document, and each passes its most confident predictions to the other as pseudo-labels. Held-out labelled documents
are then used to calibrate each view and fit the combination of the two.

Feature extraction and scoring run on the executors. The models are fitted in the submitting process, on at most
``max_labelled + rounds * exchanged`` rows each.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    desc,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from rollbook.llm.arrays import (
    byte_sizes,
    unflatten_bytes,
    flatten_bytes,
    slice_by_size,
)
from rollbook.llm.frames import with_struct_fields, workspace
from rollbook.llm.views import VIEW_DIMENSIONS, content_view, page_view
from rollbook.operators.sizing import repartition_if_small
from rollbook.sources.scratch import stage

# Maps each student view to the teacher view that supplies its pseudo-labels.
TEACHER_VIEWS = {"content": "page", "page": "content"}
SLICE_BYTES = 2 << 20
# One in this many labelled texts is held out for calibration.
CALIBRATION_FOLDS = 4
L2_PENALTY = 0.1
CONVERGENCE_TOLERANCE = 1e-6
# Rows per chunk when accumulating the Hessian, to avoid a second copy of the design matrix in memory.
HESSIAN_ROWS = 1024


@dataclass(frozen=True)
class Logistic:
    """A logistic regression model."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, features: np.ndarray, targets: np.ndarray, prior_weight: float = 0.0
    ) -> "Logistic":
        """Fit by damped Newton steps, with an L2 penalty that shrinks every weight towards ``prior_weight``."""
        design = np.column_stack([features, np.ones(len(features))])
        prior = np.append(np.full(features.shape[1], prior_weight), 0.0)

        def loss(coefs: np.ndarray) -> float:
            logits = design @ coefs
            return np.sum(
                np.logaddexp(0, logits) - targets * logits
            ) + L2_PENALTY / 2 * np.sum((coefs - prior) ** 2)

        coefs = prior
        while True:
            probs = probability(design @ coefs)
            gradient = design.T @ (probs - targets) + L2_PENALTY * (coefs - prior)
            hessian = L2_PENALTY * np.eye(len(prior))
            std_devs = np.sqrt(probs * (1 - probs))[:, None]
            for start in range(0, len(design), HESSIAN_ROWS):
                scaled = (
                    design[start : start + HESSIAN_ROWS]
                    * std_devs[start : start + HESSIAN_ROWS]
                )
                hessian += scaled.T @ scaled
            step = np.linalg.solve(hessian, gradient)
            if gradient @ step < CONVERGENCE_TOLERANCE:
                return cls(coefs[:-1], coefs[-1])
            current_loss = loss(coefs)
            while loss(coefs - step) > current_loss:
                step /= 2
            coefs = coefs - step

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return features.astype(np.float64) @ self.weights + self.intercept


def probability(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic (sigmoid) function without overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2


@dataclass(frozen=True)
class QualityModel:
    """The calibrated classifier of each view, their combination, and the number of ``pseudo_labels`` each received."""

    metadata: Sequence[str]
    views: Mapping[str, Logistic]
    combination: Logistic
    pseudo_labels: Mapping[str, int]

    def score(self, documents: DataFrame) -> DataFrame:
        """Add the probability of good quality per view (``content_score``, ``page_score``) and combined (``score``).

        Rows are scored independently, without a shuffle, so duplicate rows get the same scores. A null text is treated
        as empty, long texts are not truncated, and null metadata is a distinct value. Existing columns with these
        three names are replaced.
        """
        return with_struct_fields(documents, self._scores())

    def keep(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to the rows whose ``score`` is at least ``threshold``, leaving the schema unchanged."""
        return documents.filter(self._scores()["score"] >= threshold)

    def _scores(self) -> Column:
        models, combination = self.views, self.combination

        @arrow_udf("content_score double, page_score double, score double")
        def predict_scores(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            logits = [
                models[view].log_odds(features)
                for view, features in _extract_features(texts, metadata).items()
            ]
            logits.append(combination.log_odds(np.column_stack(logits)))
            return pa.StructArray.from_arrays(
                list(map(probability, logits)), ["content_score", "page_score", "score"]
            )

        return predict_scores("text", _metadata_hashes(self.metadata))


def co_train(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    metadata: Sequence[str] = ("source", "lang"),
    rounds: int = 3,
    exchanged: int = 500,
    confidence: float = 0.95,
    max_labelled: int = 20_000,
) -> QualityModel:
    """Train on ``documents`` (``doc_id``, ``text`` and the ``metadata`` columns) and ``labels`` for some of them.

    ``labels`` has ``doc_id`` and ``label_column``, 1 for good and 0 for bad. A sample of at most ``max_labelled``
    labelled documents is used. In each of the ``rounds``, a view passes on its ``exchanged`` most confident predictions
    among all unlabelled documents, in the class ratio of the labels, provided they reach ``confidence``.

    Null labels, and labels of null or unknown ids, are ignored. Multiple labels for one id are resolved by majority
    vote, with ties counted as good. With no labels or no documents, every score is 0.5, so that nothing is rejected.
    """
    with workspace(documents.sparkSession):
        featurized = stage(
            _featurize_documents(documents, labels, label_column, metadata)
        )
        labelled = _sample(featurized.filter("good IS NOT NULL"), max_labelled)
        calibration = labelled.filter(labelled["calibrates"])
        training = dict.fromkeys(
            TEACHER_VIEWS, labelled.filter(pc.invert(labelled["calibrates"]))
        )
        models = {view: _fit_classifier(view, rows) for view, rows in training.items()}

        positive_rate = pc.mean(labelled["good"]).as_py() or 0
        quotas = {
            True: round(exchanged * positive_rate),
            False: exchanged - round(exchanged * positive_rate),
        }
        used_hashes = dict.fromkeys(TEACHER_VIEWS, np.empty(0, np.int64))
        for _ in range(rounds):
            pseudo_labels = _select_pseudo_labels(
                featurized.filter("good IS NULL"),
                models,
                used_hashes,
                quotas,
                confidence,
            )
            if not pseudo_labels.num_rows:
                break
            for view in TEACHER_VIEWS:
                new_examples = pseudo_labels.filter(
                    pc.equal(pseudo_labels["pupil"], view)
                ).select(labelled.column_names)
                training[view] = pa.concat_tables(
                    [training[view], new_examples.cast(labelled.schema)]
                )
                used_hashes[view] = np.append(
                    used_hashes[view], new_examples["draw"].to_numpy()
                )
            models = {
                view: _fit_classifier(view, rows) for view, rows in training.items()
            }

    models = {
        view: _calibrate(model, view, calibration) for view, model in models.items()
    }
    logits = np.column_stack(
        [
            model.log_odds(_feature_matrix(view, calibration))
            for view, model in models.items()
        ]
    )
    combination = Logistic.fit(
        logits, _platt_targets(calibration), prior_weight=1 / len(models)
    )
    return QualityModel(
        tuple(metadata),
        models,
        combination,
        {view: len(hashes) for view, hashes in used_hashes.items()},
    )


def _metadata_hashes(metadata: Sequence[str]) -> Column:
    return array(*(xxhash64(lit(name), name) for name in metadata)).cast("array<long>")


def _extract_features(texts: pa.Array, metadata: pa.ListArray) -> dict[str, np.ndarray]:
    slices = list(slice_by_size(byte_sizes(texts), SLICE_BYTES))
    return {
        "content": np.vstack([content_view(texts[rows]) for rows in slices]),
        "page": np.vstack([page_view(texts[rows], metadata[rows]) for rows in slices]),
    }


def _feature_matrix(view: str, rows: pa.Table) -> np.ndarray:
    """Deserialise a view's features, stored as one binary value per row, into a matrix."""
    return (
        flatten_bytes(rows[view].combine_chunks())[0]
        .view(np.float16)
        .reshape(-1, VIEW_DIMENSIONS[view])
    )


def _featurize_documents(
    documents: DataFrame, labels: DataFrame, label_column: str, metadata: Sequence[str]
) -> DataFrame:
    """Return both views' features, a sampling hash (``draw``), a holdout flag (``calibrates``) and ``good``, if known."""

    @arrow_udf("content binary, page binary")
    def encode_features(texts: pa.Array, hashes: pa.Array) -> pa.Array:
        features = _extract_features(texts, hashes)
        columns = [
            unflatten_bytes(
                matrix.ravel(), np.arange(len(matrix) + 1) * matrix[0].nbytes
            )
            for matrix in features.values()
        ]
        return pa.StructArray.from_arrays(columns, list(features))

    # Split by text hash, so that duplicates of a training text never leak into the calibration set.
    is_calibration = (pmod(xxhash64("text"), CALIBRATION_FOLDS) == 0).alias(
        "calibrates"
    )
    views = encode_features("text", _metadata_hashes(metadata)).alias("views")
    featurized = repartition_if_small(documents).select(
        "doc_id", xxhash64("doc_id", "text").alias("draw"), is_calibration, views
    )
    majority_labels = labels.groupBy("doc_id").agg(
        (avg(col(label_column).cast("double")) >= 0.5).alias("good")
    )
    return featurized.join(stage(majority_labels), "doc_id", "left").select(
        "draw", "calibrates", "good", "views.*"
    )


def _sample(df: DataFrame, max_rows: int) -> pa.Table:
    """Collect the ``max_rows`` rows with the lowest ``draw``. A loose pre-filter keeps the total task output small."""
    fraction = min((1.2 * max_rows + 100) / max(df.count(), 1), 1)
    return (
        df.filter(col("draw") / 2.0**64 + 0.5 <= fraction)
        .orderBy("draw")
        .limit(max_rows)
        .toArrow()
    )


def _fit_classifier(view: str, rows: pa.Table) -> Logistic:
    return Logistic.fit(_feature_matrix(view, rows), rows["good"].to_numpy())


def _platt_targets(rows: pa.Table) -> np.ndarray:
    """Return Platt scaling targets: labels smoothed away from 0 and 1 according to the class counts."""
    is_good = rows["good"].to_numpy()
    return np.where(is_good, 1 - 1 / (np.sum(is_good) + 2), 1 / (np.sum(~is_good) + 2))


def _calibrate(model: Logistic, view: str, rows: pa.Table) -> Logistic:
    scaling = Logistic.fit(
        model.log_odds(_feature_matrix(view, rows))[:, None],
        _platt_targets(rows),
        prior_weight=1.0,
    )
    return Logistic(
        model.weights * scaling.weights[0],
        model.intercept * scaling.weights[0] + scaling.intercept,
    )


def _select_pseudo_labels(
    unlabelled: DataFrame,
    models: Mapping[str, Logistic],
    used_hashes: Mapping[str, np.ndarray],
    quotas: Mapping[bool, int],
    confidence: float,
) -> pa.Table:
    """Select the next training rows for each student view (``pupil``), with ``good`` as predicted by its teacher."""

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in map(pa.table, batches):
            hashes = rows["draw"].to_numpy()
            for student, teacher in TEACHER_VIEWS.items():
                logits = models[teacher].log_odds(_feature_matrix(teacher, rows))
                for is_good, margins in ((True, logits), (False, -logits)):
                    eligible = np.flatnonzero(
                        (probability(margins) >= confidence)
                        & ~np.isin(hashes, used_hashes[student])
                    )
                    top_indices = eligible[
                        np.lexsort((hashes[eligible], -margins[eligible]))[
                            : quotas[is_good]
                        ]
                    ]
                    candidates = rows.take(top_indices).append_column(
                        "good", pa.repeat(is_good, len(top_indices))
                    )
                    candidates = candidates.append_column(
                        "pupil", pa.repeat(student, len(top_indices))
                    )
                    yield from candidates.append_column(
                        "margin", pa.array(margins[top_indices])
                    ).to_batches()

    unlabelled = unlabelled.drop("good")
    pseudo_labels = unlabelled.mapInArrow(
        select_candidates,
        f"{unlabelled.schema.toDDL()}, good boolean, pupil string, margin double",
    )
    quota = when(col("good"), quotas[True]).otherwise(quotas[False])
    # Take the top rows within salted partitions first, so that no single task has to rank every candidate.
    salt = pmod("draw", math.isqrt(len(unlabelled.inputFiles())) + 1)
    for partition_keys in (["pupil", "good", salt], ["pupil", "good"]):
        rank = row_number().over(
            Window.partitionBy(*partition_keys).orderBy(desc("margin"), "draw")
        )
        pseudo_labels = pseudo_labels.withColumn("rank", rank).filter(
            col("rank") <= quota
        )
    return pseudo_labels.toArrow().sort_by("draw")
