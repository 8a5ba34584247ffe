"""Tests for checks and reports against hand-computed results, including boundary cases."""

from __future__ import annotations

from datetime import date

import pytest

from tallymark.jobs import discover_jobs
from tests.examples import NOON, make_entry, partially_graded_course
from tests.support import values, write_tables

JOBS = discover_jobs()


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a job on the given tables and returns its sorted rows."""

    def run_job(job_name: str, tables: dict, *columns: str) -> list:
        result_df = JOBS[job_name](spark, write_tables(tmp_path / job_name, **tables))
        return values(result_df.orderBy(*result_df.columns), *columns)

    return run_job


def _build_incomplete_course(**extra_tables) -> dict:
    return partially_graded_course() | extra_tables


def _build_import_lines(*lines: tuple[str, dict]) -> dict:
    """Build import lines numbered from 1, duplicating each to simulate redelivery."""
    rows = [
        {"line_id": n, "target_table": name, **row}
        for n, (name, row) in enumerate(lines, 1)
    ]
    return {"import_rows": rows * 2}


def _build_graded_courses(*courses: tuple) -> dict:
    """Build single-assignment courses from (department, number, semester, year, grade by student)."""
    numbered = list(enumerate(courses, 1))
    scores = [
        (n, student, n, score)
        for n, course in numbered
        for student, score in course[4].items()
    ]
    return {
        "courses": [(n, *course[:2], "Rivers", *course[2:4]) for n, course in numbered],
        "categories": [(n, n, "All", 100) for n, _ in numbered],
        "assignments": [(n, n, n, "Exam", 100) for n, _ in numbered],
        "scores": [(n, *row) for n, row in enumerate(scores, 1)],
    }


OFFERINGS = _build_graded_courses(
    ("Geo", "1a", "Fall", 2023, {1: 50, 2: "50.01"}),
    ("GEO", "1A", "fall", 2025, {1: 90, 2: 70, 3: 80, 4: 80}),
    ("geo", "1a", "Spring", 2025, {2: 90}),
    ("Art", "1a", "Fall", 2025, {1: 0}),
)


def test_weight_insert_check_ignores_negative_weights_and_allows_total_of_100(run):
    edits = [
        (n, "insert", None, 1, "New", weight)
        for n, weight in enumerate([0, -10, 10, 0], 1)
    ]
    edits += [
        (5, "insert", None, 2, "All", 100),
        (6, "insert", None, 2, "More", "0.01"),
    ]
    violations = run(
        "check_weight_inserts", _build_incomplete_course(category_edits=edits * 2)
    )
    assert violations == [(3, 1, 110), (4, 1, 110), (6, 2, 100.01)]


@pytest.mark.parametrize(
    ("course", "weight", "overweight", "moved"),
    [
        (1, -30, [(1, 1, 100, 120)], []),
        (2, 10, [(1, 1, 100, 120)], [(1, 1, 2)]),
        (1, 10, [], []),
    ],
)
def test_only_valid_weight_decrease_offsets_increase(
    run, course, weight, overweight, moved
):
    edits = [(1, "update", 2, 1, None, 70), (2, "update", 1, course, None, weight)]
    assert (
        run("check_weight_updates", _build_incomplete_course(category_edits=edits))
        == overweight
    )
    assert (
        run("check_category_moves", _build_incomplete_course(category_edits=edits))
        == moved
    )


def test_dry_runs_report_invalid_score_entries(run):
    entries = [
        make_entry(1, "update", 4, 1, 1, 50),
        make_entry(2, "update", 4, 2, 1, "50.01"),
        make_entry(3, "update", 4, 5, 2, 99),
        make_entry(4, "update", 1, 1, 1, 11, minute=1),
        make_entry(5, "update", 1, 1, 1, 10, minute=2),
        make_entry(6, "update", 1, 2, 1, -1),
        make_entry(7, "insert", 9, 1, 1, 5),
        make_entry(8, "insert", 4, 3, None, 99),
    ]
    tables = _build_incomplete_course(score_entries=entries * 2)
    assert run("check_score_course", tables) == [(3, 4, 2), (7, 9, 1)]
    assert run("check_score_cap", tables) == [(2, 4, 50.01, 50), (4, 1, 11, 10)]
    assert run(
        "check_score_updates", tables, "assignment_id", "student_id", "rule"
    ) == [
        (1, 2, "out_of_range"),
        (4, 2, "score_over_max"),
        (4, 5, "score_course_mismatch"),
    ]


def test_weight_gate_and_dry_runs_reflect_store_changes(spark, tmp_path, store_dir):
    edits = [(1, "insert", None, 1, "Viva", 10)]
    changes = [(1, 1, 1, 100)]
    tables = _build_incomplete_course(category_edits=edits, weight_changes=changes)
    data_dir = write_tables(tmp_path / "input", **tables)
    assert values(JOBS["check_weight_inserts"](spark, data_dir, store_dir)) == [
        (1, 1, 110)
    ]
    JOBS["set_weights"](spark, data_dir, store_dir, weight=10, category_id=3)
    for dirs in ([data_dir, store_dir], [store_dir]):
        violations_df = JOBS["check_weight_totals"](spark, *dirs)
        assert values(violations_df) == [(1, "weights_not_100", 3, 90)]
        for job_name in (
            "check_weight_inserts",
            "check_score_cap",
            "suspicious_score_entries",
        ):
            assert JOBS[job_name](spark, *dirs).isEmpty()
        (impact,) = values(
            JOBS["reweight_impact"](spark, *dirs).filter("student_id = 1")
        )
        assert impact[2:4] == (None, 80)


def test_detects_null_and_duplicate_primary_keys(run):
    ids = [
        ("students", 7),
        ("students", 7),
        ("students", 8),
        ("students", None),
        ("Students", 8),
    ]
    lines = _build_import_lines(
        *((table, {"student_id": n}) for table, n in ids), ("courses", {"course_id": 8})
    )
    assert run("check_primary_keys", lines) == [
        (1, "students", "repeated_id", 7, 2),
        (2, "students", "repeated_id", 7, 2),
        (4, "students", "null_id", None, None),
    ]


def test_unique_keys_ignore_case_and_accents_but_not_spaces(run):
    # These email addresses are synthetic.
    emails = [
        "zoë@x.example",
        "ZOE@x.example",
        "zoe@x.example ",
        None,
        None,
        "Zoe@x.example",
    ]
    lines = _build_import_lines(*(("students", {"email": email}) for email in emails))
    assert run("check_unique_keys", lines) == [(2, "students", 1), (6, "students", 1)]


def test_detects_foreign_key_and_composite_key_violations(run):
    lines = _build_import_lines(
        ("students", {"student_id": 1}),
        ("courses", {"course_id": 1}),
        ("enrollments", {"student_id": 1, "course_id": 1}),
        ("enrollments", {"student_id": 2, "course_id": 3}),
        ("categories", {"category_id": 5, "course_id": 1}),
        ("assignments", {"assignment_id": 6, "category_id": 5, "course_id": 1}),
        ("assignments", {"assignment_id": 7, "category_id": 5, "course_id": 3}),
        ("scores", {"assignment_id": 6, "student_id": 1, "course_id": 3}),
        ("scores", {"assignment_id": 7, "student_id": 2, "course_id": 3}),
        ("scores", {"assignment_id": 9, "student_id": 9}),
    )
    assert run("check_foreign_keys", lines) == [
        (4, "enrollments", "course_id", 3),
        (4, "enrollments", "student_id", 2),
        (7, "assignments", "course_id", 3),
    ]
    assert run("check_composite_keys", lines) == [
        (7, "assignments", "category_course_mismatch", 3),
        (8, "scores", "not_enrolled", 3),
        (8, "scores", "score_course_mismatch", 3),
    ]


def test_flat_profile_flags_values_over_100(run):
    entries = [
        make_entry(1, "insert", 4, 1, None, 100),
        make_entry(2, "other", 9, 9, 1, "100.01"),
        make_entry(3, "other", None, None, None, None),
    ]
    assert run(
        "check_flat_profile", _build_incomplete_course(score_entries=entries)
    ) == [
        ("assignments", 2, "max_points_range"),
        ("score_entries", 2, "no_such_assignment"),
        ("score_entries", 2, "no_such_student"),
        ("score_entries", 2, "score_range"),
        ("scores", 10, "score_range"),
    ]


def test_defaults_fill_only_missing_values(run):
    inputs = [(None, "2024-02-29"), (0, "2025-02-29"), (5, None)]
    requests = [(n, 1, 1, "Quiz", *fields) for n, fields in enumerate(inputs)]
    actual = run(
        "apply_defaults",
        {"assignment_requests": requests * 2},
        "max_points",
        "due_date",
    )
    assert actual == [(100, date(2024, 2, 29)), (0, None), (5, None)]


def test_score_at_cap_is_matched_but_not_changed(run):
    expected = [
        (1, 2, 2, 1, 0),
        (2, 3, 3, 1, 1),
        (3, 2, 1, 1, 0),
        (4, 3, 3, 1, 1),
        (5, 1, 1, 1, 1),
    ]
    assert run("rows_affected", _build_incomplete_course()) == expected


def test_history_skips_unchanged_scores_and_keeps_zero_duration_versions(
    spark, tmp_path
):
    updates = [(40, 1), (45, 2), (46, 2), (51, 3), (46, 4)]
    entries = [
        make_entry(n, "update", 4, 1, 1, *update) for n, update in enumerate(updates, 1)
    ]
    history_df = JOBS["score_history"](
        spark, write_tables(tmp_path, **_build_incomplete_course(score_entries=entries))
    )
    minute_exprs = [
        f"(bigint({name}) - {NOON.timestamp()}) / 60"
        for name in ("valid_from", "valid_to")
    ]
    exam_df = history_df.filter("student_id = 1 AND assignment_id = 4").orderBy(
        "version_no"
    )
    versions = exam_df.selectExpr("score", "entry_id", *minute_exprs).collect()
    assert versions == [(40, None, None, 2), (45, 2, 2, 2), (46, 3, 2, None)]


def test_category_averages_are_means_of_ratios(run):
    averages = run("category_averages", _build_incomplete_course(), "category_average")
    assert averages == pytest.approx([80, 80, 70, 50, 98, 100 / 3, 50.35, 0])
    after_drop = run(
        "category_averages_after_drop",
        _build_incomplete_course(),
        "category_average_after_drop",
    )
    assert after_drop == pytest.approx([95, 80, 70, 50, 98, 100 / 3, 50.35, 0])


def test_category_weight_is_split_across_scored_assignments(run):
    breakdown = run(
        "grade_breakdown",
        _build_incomplete_course(),
        "effective_weight",
        "grade_points",
    )
    assert [weight for weight, _ in breakdown] == [
        10,
        10,
        10,
        50,
        20,
        15,
        15,
        50,
        30,
        30,
        50,
    ]
    expected_points = [9, 5, 10, 40, 14, 7.5, 7.5, 49, 10, 15.105, 0]
    assert [points for _, points in breakdown] == pytest.approx(expected_points)


def test_dropping_lowest_score_can_change_ranks(run):
    tables = _build_incomplete_course()
    tables["scores"].append((12, 5, 2, 1, 75))
    assert run("drop_policy_impact", tables) == [(1, 4, 1, 1.13, 4.5, 2)]


def test_outliers_exclude_boundary_scores_and_small_classes(run):
    course_scores = ["24.99", 25, 40, 40, 40, 45, 45, 45, 50, 50, 50, 65, "65.01"], [
        0,
        *[90] * 8,
    ]
    courses = [
        ("Geo", "1", "Fall", 2025, dict(enumerate(scores))) for scores in course_scores
    ]
    outliers = run("score_outliers", _build_graded_courses(*courses))
    assert outliers == [
        (1, 1, 0, 24.99, 40, 50, "low"),
        (13, 1, 12, 65.01, 40, 50, "high"),
    ]


def test_year_percentile_uses_midrank_for_ties(run):
    percentiles = run(
        "approx_grade_percentiles", OFFERINGS, "final_grade", "year_percentile"
    )
    expected = {50: 25, 50.01: 75, 0: 50 / 6, 70: 25, 80: 50, 90: 500 / 6}
    assert dict(percentiles) == pytest.approx(expected)
