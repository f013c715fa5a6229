"""Small models that are trained on the cluster and scored with column expressions."""

from collections.abc import Sequence
from functools import partial
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from rollbook.functions.sql import named_exprs, with_exprs
from rollbook.session import run_concurrently

NUM_FOLDS = 4
REGULARISATION = 0.002
# K-means has converged once this fraction of points is already assigned to the nearest centroid.
CONVERGENCE_RATIO = 0.99
# Squared distances below this are treated as floating-point error.
DISTANCE_TOLERANCE = 1e-18


def linear_score(
    intercept: float, weights: Sequence[float], features: Sequence[str]
) -> str:
    """Return a SQL expression that evaluates a fitted linear model."""
    return " + ".join(
        [
            f"{float(intercept)!r}D",
            *(f"{float(w)!r}D * {name}" for w, name in zip(weights, features)),
        ]
    )


def with_out_of_fold_risk(
    df: DataFrame, features: Sequence[str], label: str, group_key: str
) -> DataFrame:
    """Add ``risk``, the probability that the boolean ``label`` is true, from a logistic regression on ``features``.

    Rows are hashed into folds by ``group_key``, and each fold is scored by a model trained on the others, which
    prevents label leakage within a group. Rows with a null label are scored but excluded from training. ``df`` is
    read many times.
    """
    with_folds = with_exprs(df, _fold=f"pmod(xxhash64({group_key}), {NUM_FOLDS})")
    labelled = with_exprs(
        with_folds.filter(f"{label} IS NOT NULL"), label=f"CAST({label} AS double)"
    )
    label_counts = labelled.groupBy("_fold", "label").count().collect()
    training_data = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(labelled)

    def fit_log_odds_expr(fold: int) -> str:
        negatives, positives = (
            sum(
                n
                for fold_id, value, n in label_counts
                if fold_id != fold and value == target
            )
            for target in (0, 1)
        )
        if not (negatives and positives):
            return linear_score(log((positives + 0.5) / (negatives + 0.5)), [], [])
        model = LogisticRegression(regParam=REGULARISATION, tol=1e-4).fit(
            training_data.filter(f"_fold != {fold}")
        )
        return linear_score(model.intercept, model.coefficients.toArray(), features)

    score_exprs = run_concurrently(
        df.sparkSession,
        {str(fold): partial(fit_log_odds_expr, fold) for fold in range(NUM_FOLDS)},
    )
    when_clauses = " ".join(
        f"WHEN {fold} THEN {sql}" for fold, sql in score_exprs.items()
    )
    return with_exprs(
        with_folds, risk=f"1 / (1 + exp(-(CASE _fold {when_clauses} END)))"
    ).drop("_fold")


def refine_clusters(
    points: DataFrame, features: Sequence[str], num_clusters: int
) -> DataFrame:
    """Refine the assignments in the ``cluster`` column with k-means. ``points`` is read once per iteration.

    MLlib's DataFrame k-means cannot be initialised from existing assignments. A warm start guarantees a result that
    is at least as compact and independent of partitioning. Every iteration that reassigns a point lowers the
    within-cluster sum of squares, so the loop runs to convergence without needing an iteration limit.
    """
    point_expr = f"array({', '.join(features)})"
    centroid_expr = f"array({', '.join(f'avg({name})' for name in features)})"
    centroids = dict(
        points.groupBy("cluster").agg(*named_exprs(centre=centroid_expr)).collect()
    )
    if not centroids:
        return points
    current_cluster_expr = "-1"
    while True:
        nearest_expr = _nearest_centroid_expr(centroids, features)
        assignments = points.selectExpr(
            *features, f"{current_cluster_expr} AS held", f"{nearest_expr} AS nearest"
        )
        aggregates = named_exprs(
            size="count(*)",
            stayed="count_if(held = nearest.cluster)",
            centre=centroid_expr,
        )
        cluster_stats = (
            assignments.groupBy("nearest.cluster").agg(*aggregates).collect()
        )
        centroids = {row.cluster: row.centre for row in cluster_stats}
        # Reseed an empty cluster with the point farthest from its centroid, if any point exceeds the tolerance.
        empty_clusters = set(range(num_clusters)) - set(centroids)
        farthest_expr = f"max(struct(nearest.distance, {point_expr} AS point)) FILTER (WHERE nearest.distance > {DISTANCE_TOLERANCE})"
        if empty_clusters and (
            outlier := assignments.selectExpr(farthest_expr).first()[0]
        ):
            centroids[min(empty_clusters)] = outlier.point
        elif all(row.stayed for row in cluster_stats):
            if sum(row.stayed for row in cluster_stats) >= CONVERGENCE_RATIO * sum(
                row.size for row in cluster_stats
            ):
                return with_exprs(points, cluster=current_cluster_expr)
        current_cluster_expr = f"{nearest_expr}.cluster"


def _nearest_centroid_expr(
    centroids: dict[int, Sequence[float]], features: Sequence[str]
) -> str:
    def squared_distance(centroid: Sequence[float]) -> str:
        return " + ".join(
            f"({name} - {value!r}D) * ({name} - {value!r}D)"
            for name, value in zip(features, centroid)
        )

    candidates = [
        f"struct({squared_distance(centroids[n])} AS distance, {n} AS cluster)"
        for n in sorted(centroids)
    ]
    return f"array_min(array({', '.join(candidates)}))"
