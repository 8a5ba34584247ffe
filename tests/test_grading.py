"""Test grade calculations against hand-computed cases and exact rational arithmetic."""

from __future__ import annotations

import math
import random
from decimal import Decimal
from fractions import Fraction
from itertools import count

import pytest

from tallymark import Book
from tallymark.operators import grading, progress
from tallymark.plans.reports import grades
from tests.examples import partially_graded_course
from tests.support import collect_by_key, make_df, values, write_tables

# One student's scores in one course: a (weight, [(score, max_points), ...]) tuple per category,
# with all values in hundredths.
CourseWork = list[tuple[int, list[tuple[int, int]]]]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("patchy"), **partially_graded_course())


def test_grades_are_weighted_means_of_ratios(spark, data_dir):
    actual = collect_by_key(
        grades.final_grades(spark, data_dir), "last_name", "final_grade"
    )
    assert actual == {"Vasquez": 78, "Peña": 64, "de Luca": 10, "Zhang": 15.11}


def test_drops_lowest_ratio_unless_category_has_one_score(spark, data_dir):
    grades_df = grades.final_grades_with_drop(spark, data_dir)
    actual = collect_by_key(grades_df, "last_name", "final_grade_with_drop")
    assert actual == {"Vasquez": 82.5, "Peña": 64, "de Luca": 10, "Zhang": 15.11}


def test_rank_ties_are_broken_by_assignment_id(spark, data_dir):
    ranked = grades.ranked_scores(spark, data_dir, course_id=1, student_id=2)
    ranks = collect_by_key(ranked, "assignment_id", "score_rank", "assignment_count")
    assert ranks == {1: (1, 2), 2: (2, 2), 4: (1, 1)}


def test_missing_work_reports_grade_bounds(spark, data_dir):
    report = grades.missing_work(spark, data_dir)
    bounds = collect_by_key(
        report, "student_id", "missing", "grade_floor", "grade_ceiling"
    )
    assert [bounds[student] for student in (1, 2, 4)] == [
        (0, 78, 78),
        (2, 59, 89),
        (5, 0, 100),
    ]


def test_course_filter_uses_assignment_course_id(spark, tmp_path):
    tables = partially_graded_course() | {
        "scores": [(1, 4, 1, None, 50), (2, 4, 2, 99, 25)]
    }
    grades_df = grades.final_grades(
        spark, write_tables(tmp_path, **tables), course_id=1
    )
    assert collect_by_key(grades_df, "student_id", "final_grade") == {1: 50, 2: 25}


def _build_gradebook(spark, courses: list[CourseWork]) -> Book:
    ids = count()
    categories = []
    assignments = []
    scores = []
    for course, coursework in enumerate(courses):
        for weight, score_pairs in coursework:
            categories.append(
                (category := next(ids), course, "", Decimal(weight) / 100)
            )
            for score, max_points in score_pairs:
                row_id = next(ids)
                assignments.append(
                    (
                        row_id,
                        course,
                        category,
                        "",
                        Decimal(max_points) / 100,
                        row_id % 50,
                    )
                )
                scores.append((row_id, row_id, 1, course, Decimal(score) / 100))
    tables = {"categories": categories, "assignments": assignments, "scores": scores}
    return Book.of(
        **{name: make_df(spark, name, rows) for name, rows in tables.items()}
    )


def _compute_exact_grade(coursework: CourseWork, drop_lowest: bool) -> Fraction:
    total = Fraction(0)
    for weight, score_pairs in coursework:
        ratios = sorted(Fraction(*pair) for pair in score_pairs)
        included_ratios = ratios[1:] if drop_lowest and len(ratios) > 1 else ratios
        total += weight * sum(included_ratios) / len(included_ratios)
    return total


def _round_half_up(hundredths: Fraction) -> float:
    return math.floor(hundredths + Fraction(1, 2)) / 100


def _assert_exact_grades(spark, courses: list[CourseWork]) -> None:
    book = _build_gradebook(spark, courses)
    grades_df = grading.compute_grades(grading.get_weighted_scores(book))
    expected = {
        course: (
            _round_half_up(_compute_exact_grade(coursework, False)),
            _round_half_up(_compute_exact_grade(coursework, True)),
        )
        for course, coursework in enumerate(courses)
    }
    assert (
        collect_by_key(grades_df, "course_id", "final_grade", "final_grade_with_drop")
        == expected
    )
    progress_df = progress.grade_progress(book).orderBy("due_date")
    latest_grades = dict(values(progress_df, "course_id", "grade_so_far"))
    assert latest_grades == {
        course: final_grade for course, (final_grade, _) in expected.items()
    }


def test_repeating_decimals_summing_to_midpoint_round_up(spark):
    rng, courses = random.Random(1), []

    def generate_score_pairs() -> list[tuple[int, int]]:
        maximums = [rng.choice([3, 6, 7, 12, 30]) for _ in range(rng.randint(1, 4))]
        return [
            (25 * rng.randint(0, 4 * max_points), 100 * max_points)
            for max_points in maximums
        ]

    while len(courses) < 400:
        coursework = [
            (1250, generate_score_pairs()),
            (2250, generate_score_pairs()),
            (6500, generate_score_pairs()),
        ]
        if any(
            _compute_exact_grade(coursework, drop_lowest).denominator == 2
            for drop_lowest in (False, True)
        ):
            courses.append(coursework)
    _assert_exact_grades(spark, courses)


def test_grades_near_midpoint_round_to_nearest(spark):
    """Two large, coprime maximums put these grades less than 1e-10 from a rounding midpoint."""
    first_max, second_max = 9_999_991, 9_999_973
    courses = []
    for midpoint in range(8001, 12001, 10):
        floor_numerator = midpoint * first_max * second_max // 10_000
        for numerator in (floor_numerator, floor_numerator + 1):
            first_score = numerator * pow(second_max, -1, first_max) % first_max
            second_score = (numerator - first_score * second_max) // first_max
            if 0 <= second_score < second_max:
                courses.append(
                    [(10_000, [(first_score, first_max), (second_score, second_max)])]
                )
    assert len(courses) > 500
    _assert_exact_grades(spark, courses)


def test_grades_are_exact_for_extreme_values_and_large_score_counts(spark):
    extreme_scores = [(9_999_999, 1)] * 300
    one_third_scores = [(100, 300)] * 3000
    _assert_exact_grades(
        spark, [[(10_000, extreme_scores)], [(9_999, one_third_scores), (1, [(1, 2)])]]
    )
