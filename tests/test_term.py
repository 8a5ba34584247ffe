"""End-to-end tests of the term pipeline on clean data, from initial reports to final grades."""

from __future__ import annotations

from collections import Counter

import pytest

from tallymark import Store
from tallymark.operators.gate import WeightGateError
from tallymark.plans.changes import assignments, scores, weights
from tallymark.plans.reports import grades, listings
from tallymark.plans.runs import term
from tests.examples import make_entry, fully_graded_term
from tests.support import assert_same_rows, collect_by_key, values, write_tables


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("term"), **fully_graded_term())


@pytest.fixture(scope="module")
def finished(spark, data_dir, tmp_path_factory) -> Store:
    store_dir = str(tmp_path_factory.mktemp("store"))
    term.run_all_tasks(spark, data_dir, store_dir, assignment_id=9)
    return Store(spark, store_dir)


def test_reports_reflect_tables_before_changes(finished):
    assert Counter(values(finished.read("table_contents"), "table_name")) == {
        "students": 10,
        "courses": 3,
        "enrollments": 14,
        "categories": 10,
        "assignments": 15,
        "scores": 84,
    }
    stats_df = finished.read("assignment_stats").filter("assignment_id = 9")
    assert values(stats_df) == [(9, "Task 9", 92.43, 100, 85)]
    roster_df = (
        finished.read("course_roster").filter("course_id = 1").orderBy("sort_position")
    )
    assert values(roster_df, "student_id") == [1, 2, 4, 5, 7, 3, 6]
    assert finished.read("score_sheet").filter("course_id = 1").count() == 63


def test_changes_are_persisted_to_store(spark, finished):
    assignments_df = listings.course_assignments(spark, finished.root, course_id=1)
    assert values(assignments_df, "assignment_id") == [*range(1, 10), 16]
    assert values(assignments_df, "assignment_name", "max_points")[-1] == (
        "Extra reading",
        100,
    )
    assert values(finished.read("weight_preview")) == [(1, 4, 100)]
    reweighted_df = listings.course_weights(spark, finished.root, course_id=1)
    assert values(reweighted_df, "weight_percentage") == [15, 25, 40, 20]
    for report in (listings.assignment_scores, listings.assignment_scores_named):
        curved_df = report(spark, finished.root, assignment_id=9)
        assert values(curved_df, "score") == [99, 87, 100, 89, 96, 100, 88]


def test_run_report_counts_only_changed_rows(finished):
    assert collect_by_key(finished.read("run_report"), "step", "row_count") == {
        "term: add_assignments": 1,
        "term: reweight_courses": 3,
        "term: curve_scores": 6,
        "term: curve_scores_by_name": 0,
    }


def test_final_grades_reflect_changes(finished):
    grades_df = finished.read("final_grades").filter("course_id = 1 AND student_id = 3")
    assert values(grades_df, "final_grade", "final_grade_with_drop") == [(97.27, 98.33)]
    assert finished.read("gate_failures").isEmpty()


def test_single_task_starts_from_fresh_copy(spark, data_dir, finished):
    grades_df = term.run_all_tasks(spark, data_dir, finished.root, task="final_grades")
    student_df = grades_df.filter("course_id = 1 AND student_id = 3")
    assert values(student_df, "final_grade", "final_grade_with_drop") == [
        (97.18, 98.30)
    ]
    with pytest.raises(ValueError, match="Choose from"):
        term.run_all_tasks(spark, data_dir, task="nothing")


def test_run_filters_by_course_and_student(spark, data_dir, store_dir):
    grades_df = term.run_all_tasks(
        spark, data_dir, store_dir, course_id=2, student_id=8
    )
    assert values(grades_df, "course_id", "student_id", "final_grade") == [(2, 8, 87)]
    store = Store(spark, store_dir)
    assert values(store.read("score_sheet").orderBy("sort_position"), "score") == [
        88,
        79,
        90,
    ]
    assert values(store.read("run_report").orderBy("version"), "row_count") == [
        0,
        0,
        9,
        0,
    ]


def test_restart_applies_changes_exactly_once(
    spark, data_dir, store_dir, finished, monkeypatch
):
    write_curve = term.write_curve

    def interrupt_second_curve(tx, curve, **scope):
        write_curve(tx, curve, **scope)
        if curve.name_contains:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(term, "write_curve", interrupt_second_curve)
        term.run_all_tasks(spark, data_dir, store_dir, assignment_id=9)
    term.run_all_tasks(spark, data_dir, store_dir, assignment_id=9)

    restarted_store = Store(spark, store_dir)
    for table in ("assignments", "scores", "final_grades", "run_report"):
        assert_same_rows(restarted_store.read(table), finished.read(table))


def test_flat_run_skips_weight_gate_but_rejects_max_points_over_100(spark, tmp_path):
    tables = fully_graded_term()
    tables["categories"][0] = (1, 1, "Participation", 5)
    tables["assignment_requests"] = [
        (1, 1, 2, "Long essay", 150),
        (2, 1, 2, "Short essay", 100),
    ]
    data_dir = write_tables(tmp_path, **tables)
    assignments_df = term.flat_run_all_tasks(spark, data_dir, task="add_assignments")
    assert values(assignments_df.filter("assignment_id > 15"), "assignment_name") == [
        "Short essay"
    ]


def test_add_categories_rejects_weight_total_over_100(spark, tmp_path):
    edits = [(1, "insert", None, 1, "Bonus", 5), (2, "insert", None, 1, "Bonus", 0)]
    data_dir = write_tables(tmp_path, **fully_graded_term(), category_edits=edits)
    outcomes_df = weights.add_categories(spark, data_dir)
    assert sorted(values(outcomes_df)) == [
        (1, 1, "weights_over_100", None),
        (2, 1, "accepted", 11),
    ]


def test_weight_decrease_is_persisted_then_fails_weight_gate(
    spark, tmp_path, store_dir
):
    data_dir = write_tables(
        tmp_path, **fully_graded_term(), category_edits=[(1, "update", 4, 1, None, 10)]
    )
    assert values(weights.update_categories(spark, data_dir, store_dir)) == [
        (1, 4, "accepted", 90)
    ]

    version = Store(spark, store_dir).version
    for job in (grades.final_grades, assignments.add_assignments):
        with pytest.raises(WeightGateError, match=r"1 \(weights_not_100\)"):
            job(spark, data_dir, store_dir, stop_on_failure=True)
    assert Store(spark, store_dir).version == version

    assert set(
        values(grades.final_grades(spark, data_dir, store_dir), "course_id")
    ) == {2, 3}
    assert values(Store(spark, store_dir).read("gate_failures")) == [
        (1, "weights_not_100", 4, 90)
    ]


def test_unknown_course_fails_with_no_categories(spark, data_dir):
    with pytest.raises(WeightGateError, match=r"99 \(no_categories\)"):
        grades.final_grades_with_drop(
            spark, data_dir, course_id=99, stop_on_failure=True
        )


def test_invalid_scores_are_rejected_with_violated_rule(spark, tmp_path):
    entries = [
        make_entry(1, "insert", 1, 8, 1, 90),
        make_entry(2, "insert", 1, 1, 2, 90),
        make_entry(3, "insert", 1, 1, 1, 105),
        make_entry(4, "insert", 1, 1, 1, 100),
    ]
    outcomes_df = scores.add_scores(
        spark, write_tables(tmp_path, **fully_graded_term(), score_entries=entries)
    )
    assert collect_by_key(outcomes_df, "entry_id", "outcome") == {
        1: "not_enrolled",
        2: "score_course_mismatch",
        3: "score_over_max",
        4: "duplicate_key",
    }
