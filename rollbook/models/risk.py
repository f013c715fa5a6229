"""Early-warning models that predict which students are likely to fail a paper or be struck off."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rollbook.academic_year import SPRING_TERM_START
from rollbook.functions.dates import day
from rollbook.functions.sql import named_exprs, with_exprs
from rollbook.operators.learning import with_out_of_fold_risk
from rollbook.sources.catalog import ATTENDANCE, RESULT_SUBJECTS, STUDENTS
from rollbook.sources.database import open_database
from rollbook.sources.scratch import stage

FAILED = "CASE upper(trim(status)) WHEN 'FAIL' THEN true WHEN 'PASS' THEN false END"
SCORE = "IF(try_divide(marks_obtained, max_marks) BETWEEN 0 AND 1, marks_obtained / max_marks, NULL)"
ABSENCE_AGGREGATES = {"marks": "count(*)", "absences": "count_if(attended != 1)"}
EXAM_AGGREGATES = {
    "scored": f"count({SCORE})",
    "score_sum": f"sum({SCORE})",
    "judged": f"count({FAILED})",
    "failures": f"count_if({FAILED})",
}
# Smooth the averages towards a prior with one pseudo-observation, so a short exam history carries little weight.
EXAM_FEATURES = {
    "usual_score": "(coalesce(score_sum, 0) + 0.6) / (coalesce(scored, 0) + 1)",
    "failure_share": "(coalesce(failures, 0) + 0.1D) / (coalesce(judged, 0) + 1)",
}


def predict_exam_failure(spark: SparkSession, source: str) -> DataFrame:
    """Predict each paper's first-attempt failure probability from that semester's attendance and earlier results.

    Predictions are out-of-fold: no student is scored by a model trained on their own results.
    """
    database = open_database(spark, source)
    term_keys = ["sbrn", "semester"]
    first_attempts = database.read(RESULT_SUBJECTS.name).filter("attempt = 1")
    paper_absences = stage(
        database.read(ATTENDANCE.name)
        .groupBy(*term_keys, "subject_id")
        .agg(*named_exprs(**ABSENCE_AGGREGATES))
    )
    term_absences = paper_absences.groupBy(*term_keys).agg(
        *named_exprs(term_absence_share="sum(absences) / sum(marks)")
    )

    # The window runs over one aggregated row per student and semester, so its partitions stay small.
    prior_terms = (
        Window.partitionBy("sbrn")
        .orderBy("semester")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    term_results = first_attempts.groupBy(*term_keys).agg(
        *named_exprs(**EXAM_AGGREGATES)
    )
    exam_history = term_results.select(
        *term_keys,
        *(F.sum(name).over(prior_terms).alias(name) for name in EXAM_AGGREGATES),
    )

    papers = first_attempts.select(
        *term_keys, "subject_id", *named_exprs(failed=FAILED)
    ).join(paper_absences, [*term_keys, "subject_id"])
    features = {
        "absence_share": "absences / marks",
        "term_absence_share": "term_absence_share",
        **EXAM_FEATURES,
        "is_new": "double(coalesce(scored, 0) = 0)",
        "absence_if_new": "IF(scored > 0, 0, term_absence_share)",
    }
    joined = papers.join(term_absences, term_keys).join(exam_history, term_keys, "left")
    examples = stage(
        joined.select(*term_keys, "subject_id", "failed", *named_exprs(**features))
    )
    scored = with_out_of_fold_risk(examples, list(features), "failed", "sbrn")
    return scored.select(*term_keys, "subject_id", "absence_share", "failed", "risk")


def predict_strike_off(
    spark: SparkSession, source: str, cutoff_date: str = SPRING_TERM_START
) -> DataFrame:
    """Predict the probability of being struck off from exam results and from attendance before ``cutoff_date``.

    Predictions are out-of-fold: no student is scored by a model trained on their own status.
    """
    database = open_database(spark, source)
    attendance = database.read(ATTENDANCE.name).filter(
        col("class_date") < day(cutoff_date)
    )
    exam_history = (
        database.read(RESULT_SUBJECTS.name)
        .groupBy("sbrn")
        .agg(*named_exprs(**EXAM_AGGREGATES))
    )
    labels = database.read(STUDENTS.name).selectExpr(
        "sbrn", "nullif(upper(trim(academic_status)), '') = 'STRUCK_OFF' AS struck_off"
    )
    students = (
        attendance.groupBy("sbrn")
        .agg(*named_exprs(**ABSENCE_AGGREGATES))
        .join(labels, "sbrn")
        .join(exam_history, "sbrn", "left")
    )
    features = {"absence_share": "absences / marks", **EXAM_FEATURES}
    scored = with_out_of_fold_risk(
        stage(with_exprs(students, **features)), list(features), "struck_off", "sbrn"
    )
    return scored.select("sbrn", "absence_share", "struck_off", "risk")
