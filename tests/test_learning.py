"""Test model accuracy on held-out data and check for data leakage."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallymark import Book, read_book
from tallymark.jobs import load_sql
from tallymark.learning import forecast, imputation, segments, slips
from tallymark.model import POINTS
from tallymark.operators import grading
from tallymark.plans.insights import advising
from tests.examples import make_entry, partially_graded_course
from tests.support import (
    assert_same_rows,
    collect_by_key,
    connect_duckdb,
    make_df,
    sample_dir,
    values,
    write_tables,
)


@pytest.fixture(scope="module")
def book(spark) -> Book:
    return read_book(spark, sample_dir("sf0.01"))


@pytest.fixture(scope="module")
def late_work(book) -> list[int]:
    """Return IDs of the latest year's assignments not due in the first half of their course."""
    assignments = book.assignments.join(book.courses, "course_id").toPandas()
    due_dates = pd.to_datetime(assignments.due_date)
    first, last = (
        due_dates.groupby(assignments.course_id).transform(agg)
        for agg in ("min", "max")
    )
    is_early = due_dates <= first + (last - first) / 2
    return assignments.assignment_id[
        (assignments.course_year == assignments.course_year.max()) & ~is_early
    ].tolist()


def _rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(np.asarray(errors, dtype=float)))))


def test_forecasts_outperform_historical_mean_baseline(book, late_work):
    predicted = forecast.predict_final_grades(book).toPandas()
    grades = grading.course_grades(book).join(book.courses, "course_id").toPandas()
    is_latest = grades.course_year == grades.course_year.max()
    early_scores = grading.join_scores_to_assignments(book).where(
        ~F.col("assignment_id").isin(late_work)
    )
    expected = grades[is_latest].merge(
        early_scores.select(*grading.GRADE_KEY).distinct().toPandas()
    )
    assert len(predicted.merge(expected)) == len(predicted) == len(expected) > 500

    labels = predicted.final_grade.astype(float)
    baseline = grades[~is_latest].final_grade.astype(float).mean()
    assert predicted.predicted_grade.between(0, 200).all()
    assert _rmse(predicted.predicted_grade - labels) <= 0.8 * _rmse(baseline - labels)


def test_failure_risks_meet_auc_and_calibration_thresholds(book):
    risks = forecast.predict_failure_risks(book, 60).toPandas()
    num_failed = risks.failed.sum()
    num_passed = (~risks.failed).sum()
    u_statistic = (
        risks.risk.rank()[risks.failed].sum() - num_failed * (num_failed + 1) / 2
    )
    assert risks.risk.between(0, 1).all()
    assert u_statistic / (num_failed * num_passed) >= 0.78
    assert risks.risk.mean() == pytest.approx(risks.failed.mean(), abs=0.05)


def test_future_scores_do_not_leak_into_forecasts(book, late_work):
    is_late = F.col("assignment_id").isin(late_work)
    perturbed_scores = book.scores.where(
        ~is_late | (F.col("score_id") % 2 == 0)
    ).withColumn(
        "score", F.when(is_late, F.lit(0).cast(POINTS)).otherwise(F.col("score"))
    )
    books = (book, book.replace(scores=perturbed_scores))
    assert_same_rows(
        *[forecast.predict_final_grades(b).drop("final_grade") for b in books]
    )
    assert_same_rows(
        *[forecast.predict_failure_risks(b, 60).drop("failed") for b in books]
    )


def _query_scores(data_dir: str) -> pd.DataFrame:
    query = """
        WITH work AS (
            SELECT *, 2 * (due_date - min(due_date) OVER course)
                          <= max(due_date) OVER course - min(due_date) OVER course AS is_early
            FROM assignments WINDOW course AS (PARTITION BY course_id)
        )
        SELECT w.course_id, student_id, coalesce(is_early, false) AS is_early,
               100 * score / max_points AS percent
        FROM scores JOIN work w USING (assignment_id)
    """
    with connect_duckdb(data_dir) as connection:
        return connection.sql(query).df()


def test_students_with_early_scores_get_valid_forecasts_on_adversarial_data(
    spark, school_dir
):
    with connect_duckdb(school_dir) as connection:
        grades = (
            connection.sql(load_sql("offered_grades")).df().query("course_year == 2025")
        )
    early_score_keys = (
        _query_scores(school_dir).query("is_early")[grading.GRADE_KEY].drop_duplicates()
    )
    expected = (
        grades.merge(early_score_keys)
        .set_index(grading.GRADE_KEY)
        .final_grade.to_dict()
    )

    forecasts = values(advising.predict_final_grades(spark, school_dir))
    assert {row[:2]: row[2] for row in forecasts} == expected != {}
    assert all(0 <= row[3] < 200 for row in forecasts)
    risks = values(advising.flag_at_risk_students(spark, school_dir))
    assert {row[:2]: row[2] for row in risks} == {
        key: expected[key] < 60 for key in expected
    }
    assert all(0 <= row[3] <= 1 for row in risks)


def test_forecast_falls_back_to_projection_without_history(spark, tmp_path):
    tables = partially_graded_course()
    tables["assignments"] = [(*row, row[0]) for row in tables["assignments"]]
    data_dir = write_tables(tmp_path, **tables)
    grades = collect_by_key(
        advising.predict_final_grades(spark, data_dir), "student_id", "predicted_grade"
    )
    assert grades == pytest.approx({1: 80, 2: 50, 3: 100 / 3, 5: 50.35})
    risks = collect_by_key(
        advising.flag_at_risk_students(spark, data_dir), "student_id", "risk"
    )
    assert 0 < risks[1] < 0.5 < risks[2] < risks[3] < 1


def test_imputation_outperforms_mean_without_leaking_held_out_scores(book):
    estimates = imputation.predict_missing_scores(book)
    estimates_pdf = estimates.join(book.assignments, "assignment_id").toPandas()
    max_points = estimates_pdf.max_points.astype(float)
    assert estimates_pdf.predicted_score.between(0, max_points).all()

    held_out = estimates.where("actual_score IS NOT NULL").select(
        "student_id", "assignment_id"
    )
    training = book.scores.join(held_out, held_out.columns, "left_anti")
    mean = grading.join_scores_to_assignments(book.replace(scores=training)).selectExpr(
        "avg(score / max_points)"
    )
    labels = (estimates_pdf.actual_score.astype(float) / max_points).dropna()
    model_rmse = _rmse(
        (estimates_pdf.predicted_score / max_points)[labels.index] - labels
    )
    assert model_rmse <= 0.9 * _rmse(float(mean.first()[0]) - labels)

    zeroed = book.scores.join(held_out, held_out.columns).withColumn(
        "score", F.lit(0).cast(POINTS)
    )
    rerun = imputation.predict_missing_scores(
        book.replace(scores=training.unionByName(zeroed))
    )
    assert_same_rows(rerun.drop("actual_score"), estimates.drop("actual_score"))


def test_imputation_covers_all_missing_and_held_out_scores(spark, school, school_dir):
    scores_by_key = {
        (student, assignment): float(score)
        for _, assignment, student, _, score in school["scores"]
    }
    enrollments = {(student, course) for _, student, course in school["enrollments"]}
    sorted_assignments = sorted(
        school["assignments"], key=lambda row: (str(row[5] or ""), row[0])
    )
    expected = {}
    for student, *_ in school["students"]:
        for course, *_ in school["courses"]:
            keys = [(student, row[0]) for row in sorted_assignments if row[1] == course]
            scored_keys = [key for key in keys if key in scores_by_key]
            if len(scored_keys) >= 5:
                expected[scored_keys[-1]] = scores_by_key[scored_keys[-1]]
            if (student, course) in enrollments:
                expected |= {key: None for key in keys if key not in scores_by_key}

    rows = values(advising.predict_missing_scores(spark, school_dir))
    assert len(rows) == len(expected)
    assert {row[:2]: row[2] for row in rows} == expected
    assert all(row[3] >= 0 for row in rows)


def test_segments_have_low_inertia_and_are_ordered_by_mean_score(spark):
    students = advising.student_segments(spark, sample_dir("sf0.01")).toPandas()
    features = students[segments.FEATURES]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(students.segment).mean()
    distances = ((scaled.values[:, None] - centroids.values[None]) ** 2).sum(axis=2)

    assert list(centroids.index) == [0, 1, 2, 3]
    assert centroids.mean_percent.is_monotonic_decreasing
    assert (distances.argmin(axis=1) == students.segment).mean() >= 0.95
    assert (
        distances[students.index, students.segment].sum()
        <= 0.5 * (scaled.values**2).sum()
    )


def test_profiles_include_only_enrolled_courses(spark, school, school_dir):
    enrollments = pd.DataFrame(
        school["enrollments"], columns=["id", "student_id", "course_id"]
    )
    assignments_per_course = Counter(course for _, course, *_ in school["assignments"])
    assignments_per_student = (
        enrollments.course_id.map(assignments_per_course)
        .groupby(enrollments.student_id)
        .sum()
    )
    percents_by_student = (
        _query_scores(school_dir).merge(enrollments).groupby("student_id").percent
    )
    expected = {
        student: pytest.approx(
            (
                percents.mean(),
                percents.std(ddof=0),
                1 - len(percents) / assignments_per_student[student],
            )
        )
        for student, percents in percents_by_student
        if len(percents) >= 5
    }
    profiles = advising.student_segments(spark, school_dir)
    assert collect_by_key(profiles, "student_id", *segments.FEATURES) == expected


def test_segmentation_handles_single_eligible_student(spark, tmp_path):
    tables = partially_graded_course()
    tables["assignments"].append((6, 1, 3, "Unmarked", 10))
    (row,) = values(advising.student_segments(spark, write_tables(tmp_path, **tables)))
    assert row == pytest.approx((1, 78, np.std([90, 50, 100, 80, 70]), 1 / 6, 0))


@pytest.mark.parametrize("case", ["sample", "hostile"])
def test_adjusted_grades_match_closed_form_ridge_solution(spark, school_dir, case):
    data_dir = school_dir if case == "hostile" else sample_dir("sf0.01")
    grades = grading.course_grades(read_book(spark, data_dir)).toPandas()
    design = pd.get_dummies(
        grades[["student_id", "course_id"]].astype(str), dtype=float
    )
    target = grades.final_grade.astype(float)
    normal_matrix = design.T @ design + 2 * np.eye(design.shape[1])
    effects = np.linalg.solve(normal_matrix, design.T @ (target - target.mean()))

    rows = advising.adjusted_grades(spark, data_dir).collect()
    rows_by_entity = {f"{row.entity}_id_{row.entity_id}": row for row in rows}
    assert {
        name: row.grade_count for name, row in rows_by_entity.items()
    } == design.sum().to_dict()
    adjusted = [rows_by_entity[name].adjusted_mean for name in design.columns]
    assert adjusted == pytest.approx(effects + target.mean(), abs=1e-6, rel=0)


def test_entry_errors_are_detected_relative_to_student_baseline(spark):
    rng = random.Random(1)
    baselines = {student: 30 if student == 0 else 82 for student in range(12)}
    tables = {
        "enrollments": [(student, student, 1) for student in baselines],
        "assignments": [(assignment, 1, 1, "Quiz", 100) for assignment in range(13)],
        "scores": [
            (
                student * 100 + assignment,
                assignment,
                student,
                1,
                baseline + rng.randint(-6, 6),
            )
            for student, baseline in baselines.items()
            for assignment in range(12)
        ],
    }
    entered_scores = {0: 28, 1: 28, 2: 8.5, 3: 79, 4: 0, 5: 55, 6: 820}
    entries = [
        make_entry(student, "insert", 12, student, 1, score)
        for student, score in entered_scores.items()
    ]
    book = Book.of(
        **{name: make_df(spark, name, rows) for name, rows in tables.items()}
    )

    flagged = slips.find_suspicious_entries(
        make_df(spark, "score_entries", entries * 2), book, 3.0
    )
    assert collect_by_key(flagged, "entry_id", "likely_slip", "suggested_score") == {
        1: ("digits_swapped", 82),
        2: ("digit_dropped", 85),
        4: ("tens_dropped", 80),
        5: ("unexplained", None),
    }


def test_zero_is_not_flagged_when_common_for_student_or_assignment(spark):
    def make_score(student: int, assignment: int) -> int:
        is_skipped = (student == 0 and assignment % 3 == 0) or (
            assignment == 1 and student > 20
        )
        return 0 if is_skipped else 80 + assignment % 3

    scored_keys = [
        (student, assignment)
        for student in range(30)
        for assignment in range(30)
        if assignment != student
    ]
    tables = {
        "enrollments": [(student, student, 1) for student in range(30)],
        "assignments": [(assignment, 1, 1, "Quiz", 100) for assignment in range(30)],
        "scores": [
            (n, a, s, 1, make_score(s, a)) for n, (s, a) in enumerate(scored_keys)
        ],
    }
    book = Book.of(
        **{name: make_df(spark, name, rows) for name, rows in tables.items()}
    )
    zeros = make_df(
        spark, "score_entries", [make_entry(n, "insert", n, n, 1, 0) for n in range(3)]
    )
    assert values(slips.find_suspicious_entries(zeros, book, 4.0), "entry_id") == [2]


def test_forecast_is_consistent_across_training_set_sizes(spark):
    def predict_grade(num_past_students: int) -> float:
        """Predict a grade from a prior year where every score fell 20 points in the second half."""
        history = [
            (s, a, 60 + s - 20 * a) for s in range(num_past_students) for a in (0, 1)
        ]
        tables = {
            "courses": [
                (year, "GEO", "1", "Rivers", "Autumn", year) for year in (2024, 2025)
            ],
            "categories": [(year, year, "All", 100) for year in (2024, 2025)],
            "assignments": [
                (a, *[2024 + a // 2] * 2, "Quiz", 100, a) for a in range(4)
            ],
            "scores": [
                (n, a, s, None, x)
                for n, (s, a, x) in enumerate([*history, (99, 2, 75)])
            ],
        }
        book = Book.of(
            **{name: make_df(spark, name, rows) for name, rows in tables.items()}
        )
        return forecast.predict_final_grades(book).first().predicted_grade

    assert [predict_grade(count) for count in (1, 29, 30)] == pytest.approx(
        [65] * 3, abs=0.01
    )
