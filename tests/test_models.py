"""Test the models for target leakage."""

from datetime import date

from rollbook.models.risk import predict_exam_failure, predict_strike_off
from rollbook.models.turnout import forecast_class_turnout
from tests.support.tables import (
    assert_same_rows,
    read_database,
    collect_rows,
    write_database,
)


def copy_database_with_changes(source, folder, table, get_updates):
    """Copy a database to ``folder``, updating each row of ``table`` with the values from ``get_updates(row)``."""
    tables = read_database(source)
    return write_database(
        folder,
        **{**tables, table: [{**row, **get_updates(row)} for row in tables[table]]},
    )


def test_forecast_ignores_attendance_on_or_after_start_date(
    spark, sample_database, tmp_path
):
    def mark_absent(row):
        return {"attended": 0} if row["class_date"] >= date(2024, 2, 15) else {}

    sources = sample_database, copy_database_with_changes(
        sample_database, tmp_path, "attendance_daily", mark_absent
    )
    assert_same_rows(
        *(
            collect_rows(forecast_class_turnout(spark, source).drop("actual_share"))
            for source in sources
        )
    )


def test_exam_risk_ignores_own_results_from_target_semester_onward(
    spark, sample_database, tmp_path
):
    baseline_df = predict_exam_failure(spark, sample_database).drop("failed")
    sbrn, semester = baseline_df.select("sbrn", "semester").first()

    def mark_failed(row):
        return (
            {"status": "FAIL", "marks_obtained": 0.0}
            if row["sbrn"] == sbrn and row["semester"] >= semester
            else {}
        )

    rescored_df = predict_exam_failure(
        spark,
        copy_database_with_changes(
            sample_database, tmp_path, "result_subjects", mark_failed
        ),
    )
    target_filter = f"sbrn = '{sbrn}' AND semester = '{semester}'"
    assert_same_rows(
        rescored_df.drop("failed").filter(target_filter),
        collect_rows(baseline_df.filter(target_filter)),
    )


def test_strike_off_risk_ignores_own_status(spark, sample_database, tmp_path):
    student = (
        predict_strike_off(spark, sample_database).filter("NOT struck_off").first()
    )

    def mark_struck_off(row):
        return {"academic_status": "STRUCK_OFF"} if row["sbrn"] == student.sbrn else {}

    rescored_df = predict_strike_off(
        spark,
        copy_database_with_changes(
            sample_database, tmp_path, "students", mark_struck_off
        ),
    )
    assert_same_rows(
        rescored_df.filter(rescored_df.sbrn == student.sbrn),
        [{**student.asDict(), "struck_off": True}],
    )
