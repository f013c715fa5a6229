"""Property checks for commands with multiple valid results. Each takes result rows and a fresh ``ReferenceDatabase``."""

import json
import math
from collections import Counter
from datetime import date, datetime, timedelta
from statistics import fmean

import numpy as np
import pandas as pd

from rollbook.sources.catalog import STORED_TABLES
from tests.support.college import fold, get_row_key
from tests.support.expected import group_rows, pick_columns, iter_raw_records, wire_row
from tests.support.reading import fit, parse_or_none
from tests.support.tables import assert_same_rows

PROPERTY_CHECKS = {}


def law(function):
    PROPERTY_CHECKS[function.__name__] = function
    return function


def _drop_columns(rows, *columns):
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in rows
    ]


def _normalize_status(status):
    return (status or "").strip(" ").upper()


def _attendance_rate(marks):
    return fmean(mark["attended"] == 1 for mark in marks)


@law
def all_table_changes(rows, college):
    def to_json_record(row):
        non_finite = {"nan": "NaN", "inf": "Infinity", "-inf": "-Infinity"}
        return {
            c: non_finite.get(str(v), v) if isinstance(v, float) else v
            for c, v in wire_row(row).items()
        }

    cursor = datetime(2024, 2, 15, 12)
    expected = [
        {
            "table_name": table.name,
            "row_key": list(map(str, get_row_key(table.name, row))),
            "last_updated": row.get("last_updated"),
            "record": to_json_record(row),
        }
        for table in STORED_TABLES
        for row in college.data[table.name]
        if "last_updated" not in row or (row["last_updated"] or cursor) > cursor
    ]
    assert_same_rows(
        [{**row, "record": json.loads(row["record"])} for row in rows], expected
    )


@law
def resit_exam_sittings(rows, college):
    attempts = sorted(college.data["result_subjects"], key=lambda row: row["attempt"])
    latest_statuses = {
        (r["sbrn"], (r["semester"], r["subject_id"])): _normalize_status(r["status"])
        for r in attempts
    }
    resits = [
        resit
        for resit, status in latest_statuses.items()
        if status in ("FAIL", "ABSENT")
    ]
    by_student = group_rows(resits, lambda resit: resit[0])
    by_exam = group_rows(resits, lambda resit: resit[1])
    schedule = {(row["semester"], row["subject_id"]): row for row in rows}
    assert len(rows) == len(by_exam) and schedule.keys() == by_exam.keys()
    for exam, row in schedule.items():
        conflicts = {
            other for sbrn, _ in by_exam[exam] for _, other in by_student[sbrn]
        } - {exam}
        used_sittings = {schedule[conflict]["sitting"] for conflict in conflicts}
        assert (row["candidates"], row["conflicts"]) == (
            len(by_exam[exam]),
            len(conflicts),
        )
        assert row["sitting"] == min(
            set(range(1, len(used_sittings) + 2)) - used_sittings
        )


@law
def similar_students(rows, college):
    names = {
        s["sbrn"]: (fold(s["name"]), fold(s["father_name"]))
        for s in college.data["students"]
    }
    texts = {sbrn: " ".join(parts) for sbrn, parts in names.items() if all(parts)}
    trigrams = {
        sbrn: {text[i : i + 3] for i in range(len(text) - 2)}
        for sbrn, text in texts.items()
    }
    inverted_index = group_rows(
        ((trigram, sbrn) for sbrn in trigrams for trigram in trigrams[sbrn]),
        lambda pair: pair[0],
    )
    expected = {}
    for a in trigrams:
        for b, intersection_size in Counter(
            b for trigram in trigrams[a] for _, b in inverted_index[trigram] if a < b
        ).items():
            union_size = len(trigrams[a]) + len(trigrams[b]) - intersection_size
            if 10 * intersection_size >= 7 * union_size:
                expected[a, b] = intersection_size / union_size
    actual = {(row["sbrn_a"], row["sbrn_b"]): row["similarity"] for row in rows}
    missed_similarities = [expected[pair] for pair in expected.keys() - actual.keys()]
    assert len(actual) == len(rows) and actual.items() <= expected.items()
    assert (
        len(missed_similarities) <= math.ceil(0.02 * len(expected))
        and 1.0 not in missed_similarities
    )


@law
def approx_active_students(rows, college):
    marks_by_date = dict(
        group_rows(college.data["attendance_daily"], lambda mark: mark["class_date"])
    )
    active_by_date = {
        day: {mark["sbrn"] for mark in marks if mark["attended"] == 1}
        for day, marks in marks_by_date.items()
    }
    assert sorted((row["class_date"], row["marks"]) for row in rows) == sorted(
        (d, len(m)) for d, m in marks_by_date.items()
    )
    for row in rows:
        for window_days in (1, 7, 28):
            exact_count = len(
                set().union(
                    *(
                        active_by_date.get(row["class_date"] - timedelta(offset), ())
                        for offset in range(window_days)
                    )
                )
            )
            assert abs(row[f"active_{window_days}d"] - exact_count) <= (
                max(0.05 * exact_count, 2) if exact_count else 0
            )


@law
def approx_sync_lag(rows, college):
    groups = {}
    for metadata, record in iter_raw_records(college, "push", "push_generic"):
        last_updated = parse_or_none(fit, record.get("last_updated"), "timestamp_ntz")
        if last_updated and metadata["table_name"] is not None:
            lag = (metadata["received_at"] - last_updated).total_seconds()
            groups.setdefault(
                (metadata["table_name"], metadata["received_at"].date()), []
            ).append(lag)
    assert sorted((row["table_name"], row["received_on"]) for row in rows) == sorted(
        groups
    )
    for row in rows:
        lags = sorted(groups[row["table_name"], row["received_on"]])
        assert (row["records"], row["ahead"]) == (
            len(lags),
            sum(lag < 0 for lag in lags),
        )
        for percentile in (50, 90, 99):
            min_rank = math.floor((percentile - 0.5) / 100 * len(lags))
            max_rank = math.ceil((percentile + 0.5) / 100 * len(lags))
            assert (
                lags[max(min_rank, 1) - 1]
                <= row[f"lag_p{percentile}"]
                <= lags[min(max_rank, len(lags)) - 1]
            )


def area_under_curve(rows, score_col, label_col):
    ranks = pd.Series([row[score_col] for row in rows]).rank()
    is_positive = np.array([row[label_col] for row in rows])
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    return (ranks[is_positive].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def _check_risk(rows, label_col, min_rows, min_per_label, auc_tolerance):
    assert all(0 <= row["risk"] <= 1 for row in rows)
    labelled = [row for row in rows if row[label_col] is not None]
    positives = sum(row[label_col] for row in labelled)
    if (
        len(labelled) >= min_rows
        and min(positives, len(labelled) - positives) >= min_per_label
    ):
        assert (
            area_under_curve(labelled, "risk", label_col)
            >= area_under_curve(labelled, "absence_share", label_col) - auc_tolerance
        )
        assert (
            abs(fmean(row["risk"] for row in labelled) - positives / len(labelled))
            <= 0.03
        )


@law
def predict_exam_failure(rows, college):
    join_keys = ("sbrn", "semester", "subject_id")
    marks = group_rows(
        college.data["attendance_daily"],
        lambda mark: tuple(pick_columns(mark, *join_keys).values()),
    )
    expected = [
        {
            **pick_columns(result, *join_keys),
            "absence_share": 1 - _attendance_rate(matched_marks),
            "failed": {"FAIL": True, "PASS": False}.get(
                _normalize_status(result["status"])
            ),
        }
        for result in college.data["result_subjects"]
        if result["attempt"] == 1
        and (
            matched_marks := marks.get(tuple(pick_columns(result, *join_keys).values()))
        )
    ]
    assert_same_rows(_drop_columns(rows, "risk"), expected)
    _check_risk(rows, "failed", 1000, 50, 0)


@law
def predict_strike_off(rows, college):
    marks_before_cutoff = [
        mark
        for mark in college.data["attendance_daily"]
        if mark["class_date"] < date(2024, 1, 1)
    ]
    marks = group_rows(marks_before_cutoff, lambda mark: mark["sbrn"])
    expected = [
        {
            "sbrn": student["sbrn"],
            "absence_share": 1 - _attendance_rate(marks[student["sbrn"]]),
            "struck_off": (
                status == "STRUCK_OFF"
                if (status := _normalize_status(student["academic_status"]))
                else None
            ),
        }
        for student in college.data["students"]
        if student["sbrn"] in marks
    ]
    assert_same_rows(_drop_columns(rows, "risk"), expected)
    _check_risk(rows, "struck_off", 0, 15, 0.1)


@law
def forecast_class_turnout(rows, college):
    group_keys = ("subject_id", "semester", "section", "class_date")
    marks_by_holdout = group_rows(
        college.data["attendance_daily"],
        lambda mark: mark["class_date"] >= date(2024, 2, 15),
    )
    classes = group_rows(
        marks_by_holdout[True],
        lambda mark: tuple(pick_columns(mark, *group_keys).values()),
    ).values()
    expected = [
        {
            **pick_columns(marks[0], *group_keys),
            "listed": len(marks),
            "actual_share": _attendance_rate(marks),
        }
        for marks in classes
    ]
    assert_same_rows(_drop_columns(rows, "forecast_share"), expected)
    assert all(0 <= row["forecast_share"] <= 1 for row in rows)
    if len(rows) >= 500:
        baseline_rate = _attendance_rate(marks_by_holdout[False])
        mae = fmean(abs(row["actual_share"] - row["forecast_share"]) for row in rows)
        assert mae <= 0.95 * fmean(
            abs(row["actual_share"] - baseline_rate) for row in rows
        )


@law
def attendance_pattern_clusters(rows, college):
    def build_weekday_profile(marks):
        by_weekday = group_rows(marks, lambda mark: mark["class_date"].weekday())
        return [_attendance_rate(by_weekday[weekday] or marks) for weekday in range(6)]

    def compute_inertia(clusters):
        return sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum()
            for cluster in clusters
            if len(cluster)
        )

    marks_by_student = group_rows(
        college.data["attendance_daily"], lambda mark: mark["sbrn"]
    )
    assert_same_rows(
        _drop_columns(rows, "cluster"),
        [
            {"sbrn": s, "profile": build_weekday_profile(m)}
            for s, m in marks_by_student.items()
        ],
    )
    if not rows:
        return
    rows = sorted(rows, key=lambda row: (fmean(row["profile"]), row["sbrn"]))
    points = np.array([row["profile"] for row in rows])
    labels = np.array([row["cluster"] for row in rows])
    distinct_profiles = {tuple(row["profile"]) for row in rows}
    assert len({(tuple(row["profile"]), row["cluster"]) for row in rows}) == len(
        distinct_profiles
    )
    assert (
        set(labels) == set(range(4))
        if len(distinct_profiles) >= 4
        else set(labels) <= set(range(4))
    )
    unique_labels, cluster_indices = np.unique(labels, return_inverse=True)
    clusters = [points[labels == label] for label in unique_labels]
    distances = np.stack(
        [((points - cluster.mean(axis=0)) ** 2).sum(axis=1) for cluster in clusters],
        axis=1,
    )
    assert (
        np.mean(
            distances[np.arange(len(rows)), cluster_indices]
            <= distances.min(axis=1) + 1e-12
        )
        >= 0.97
    )
    assert (
        compute_inertia(clusters) <= compute_inertia(np.array_split(points, 4)) + 1e-9
    )
