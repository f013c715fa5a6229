"""Class turnout forecasting and clustering of students by weekday attendance pattern."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, datediff

from rollbook.academic_year import FORECAST_START
from rollbook.functions.dates import WEEKDAYS, day
from rollbook.functions.sql import named_exprs, with_exprs
from rollbook.operators.learning import linear_score, refine_clusters
from rollbook.operators.ordering import with_row_number
from rollbook.sources.catalog import ATTENDANCE
from rollbook.sources.database import open_database
from rollbook.sources.scratch import stage, stage_all

CLASS_KEY = ["subject_id", "semester", "section", "class_date"]
# Train on classes within this many days before the cutoff, using features as of the start of that window.
TRAINING_WINDOW_DAYS = 14
# Half-life of a record's weight in a student's recent attendance rate.
HALF_LIFE_DAYS = 14
# Number of pseudo-observations used to smooth each attendance rate towards its prior.
SMOOTHING_MARKS = 5
ATTENDANCE_FEATURES = ("overall", "recent", "on_weekday", "in_subject")

NUM_PATTERNS = 4
SCHOOL_DAYS = WEEKDAYS[:6]


def forecast_class_turnout(
    spark: SparkSession, source: str, start_date: str = FORECAST_START
) -> DataFrame:
    """Forecast the attendance rate of each class from ``start_date`` onwards, using only earlier attendance.

    A class's features are its listed students' historical attendance rates. The model is trained on the classes in
    the two weeks before ``start_date``, with features computed as of the start of that window.
    """
    attendance = open_database(spark, source).read(ATTENDANCE.name)
    records = attendance.select(
        "sbrn",
        *CLASS_KEY,
        datediff(day(start_date), "class_date").alias("age"),
        *named_exprs(weekday="weekday(class_date)", came="int(attended = 1)"),
    )
    classes = stage(_build_class_features(records))
    train_df = classes.filter("is_rehearsal")
    # Fall back to the recent attendance rate unless both it and turnout vary in the training data.
    can_fit = train_df.selectExpr(
        "stddev(recent) > 1e-9 AND stddev(actual_share) > 1e-9"
    ).first()[0]
    forecast = _fit_linear_model(train_df) if can_fit else "recent"
    share_expr = f"round(least(greatest({forecast}, 0), 1), 6) AS forecast_share"
    return classes.filter("NOT is_rehearsal").selectExpr(
        *CLASS_KEY, "listed", "actual_share", share_expr
    )


def _aggregate_attendance(records: DataFrame, *keys: str) -> DataFrame:
    """Compute raw and recency-weighted counts per key, as of both the training window start and the forecast start."""
    weight = f"pow(0.5, age / {HALF_LIFE_DAYS})"
    metrics = {
        "came": "came",
        "marks": "1",
        "recent_came": f"came * {weight}",
        "recent_marks": weight,
    }
    periods = records.filter("age > 0").groupBy(
        *keys, *named_exprs(is_early=f"age > {TRAINING_WINDOW_DAYS}")
    )
    sums = periods.agg(
        *named_exprs(**{name: f"sum({expr})" for name, expr in metrics.items()})
    )
    snapshots = with_exprs(
        sums, is_rehearsal="explode(IF(is_early, array(true, false), array(false)))"
    )
    return snapshots.groupBy(*keys, "is_rehearsal").agg(
        *named_exprs(**{name: f"sum({name})" for name in metrics})
    )


def _build_class_features(records: DataFrame) -> DataFrame:
    """Return training and upcoming classes with each attendance feature averaged over their students."""

    def counts_expr(prefix: str = "") -> str:
        return f"struct(sum({prefix}came) AS came, sum({prefix}marks) AS marks)"

    def smoothed_rate_expr(name: str, prior: str) -> str:
        return f"(nvl({name}.came, 0) + {SMOOTHING_MARKS} * {prior}) / (nvl({name}.marks, 0) + {SMOOTHING_MARKS})"

    by_weekday, by_subject = stage_all(
        _aggregate_attendance(records, "sbrn", "weekday"),
        _aggregate_attendance(records, "subject_id"),
    )
    global_rate = (
        by_subject.filter("NOT is_rehearsal")
        .selectExpr("coalesce(sum(came) / sum(marks), 0.5D)")
        .first()[0]
    )
    roster = with_exprs(
        records.filter(f"age <= {TRAINING_WINDOW_DAYS}"), is_rehearsal="age > 0"
    )
    for counts_df, keys, aggregates in (
        (
            by_weekday,
            ["sbrn", "is_rehearsal"],
            named_exprs(overall=counts_expr(), recent=counts_expr("recent_")),
        ),
        (
            by_weekday,
            ["sbrn", "weekday", "is_rehearsal"],
            named_exprs(on_weekday=counts_expr()),
        ),
        (
            by_subject,
            ["subject_id", "is_rehearsal"],
            named_exprs(in_subject=counts_expr()),
        ),
    ):
        roster = roster.join(counts_df.groupBy(*keys).agg(*aggregates), keys, "left")
    overall_rate = smoothed_rate_expr("overall", f"{global_rate!r}D")
    features = {
        "overall": overall_rate,
        **{
            name: smoothed_rate_expr(name, overall_rate)
            for name in ATTENDANCE_FEATURES[1:]
        },
    }
    means = {name: f"avg({expr})" for name, expr in features.items()}
    return roster.groupBy(*CLASS_KEY, "is_rehearsal").agg(
        *named_exprs(listed="count(*)", actual_share="avg(came)", **means)
    )


def _fit_linear_model(train_df: DataFrame) -> str:
    examples = VectorAssembler(
        inputCols=list(ATTENDANCE_FEATURES), outputCol="features"
    ).transform(train_df)
    regression = LinearRegression(
        labelCol="actual_share", weightCol="listed", regParam=0.001, solver="normal"
    )
    model = regression.fit(examples)
    return linear_score(
        model.intercept, model.coefficients.toArray(), ATTENDANCE_FEATURES
    )


def attendance_pattern_clusters(
    spark: SparkSession, source: str, num_clusters: int = NUM_PATTERNS
) -> DataFrame:
    """Cluster students by attendance rate per weekday, to find groups such as those who skip Saturdays.

    Clusters are initialized as equal-sized buckets of overall attendance, so they can only improve on that baseline.
    """
    attendance = open_database(spark, source).read(ATTENDANCE.name)
    rate_expr = "avg(int(attended = 1))"
    weekday_rates = {
        name: f"nvl({rate_expr} FILTER (WHERE weekday = {n}), {rate_expr})"
        for n, name in enumerate(SCHOOL_DAYS)
    }
    profiles = stage(
        with_exprs(attendance, weekday="weekday(class_date)")
        .groupBy("sbrn")
        .agg(*named_exprs(**weekday_rates))
    )
    ranked = with_row_number(profiles, "place", [], [" + ".join(SCHOOL_DAYS), "sbrn"])
    initial_clusters = stage(
        with_exprs(
            ranked,
            cluster=f"int((place - 1) * {num_clusters} DIV {max(profiles.count(), 1)})",
        )
    )
    clustered = refine_clusters(initial_clusters, SCHOOL_DAYS, num_clusters)
    return clustered.select("sbrn", array(*SCHOOL_DAYS).alias("profile"), "cluster")
