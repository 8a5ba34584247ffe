"""Tests that a store persists its profile and enforces it on subsequent changes."""

from __future__ import annotations

import pytest

from tallymark import FLAT, STRICT, Store, read_book
from tallymark.plans.changes import assignments, curves, scores, weights
from tallymark.plans.reports.grades import final_grades
from tallymark.plans.runs.load import flat_rebuild_and_load, rebuild_and_load
from tallymark.plans.runs.profiles import enforce_school_profiles
from tests.examples import make_entry, partially_graded_course
from tests.support import assert_same_rows, collect_by_key, values, write_tables


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write the partially graded course with student 4's enrollment removed."""
    tables = partially_graded_course()
    del tables["enrollments"][3]
    entries = [
        make_entry(1, "update", 5, 2, 1, 10, minute=1),
        make_entry(2, "insert", 5, 2, 1, 20, minute=2),
        make_entry(3, "insert", 5, 2, 1, 30, minute=3),
        make_entry(4, "insert", 5, 4, None, 40),
    ]
    return write_tables(
        tmp_path_factory.mktemp("input"), **tables, score_entries=entries
    )


@pytest.fixture(scope="module")
def root(spark, data_dir, tmp_path_factory) -> str:
    root_dir = str(tmp_path_factory.mktemp("profiles"))
    enforce_school_profiles(spark, data_dir, root_dir)
    return root_dir


def test_rerun_preserves_state_of_each_profile_store(spark, data_dir, root):
    result_df = enforce_school_profiles(spark, data_dir, root).filter(
        "student_id IN (2, 4)"
    )
    assert sorted(values(result_df)) == [
        ("flat", 2, 1, 7, None, False),
        ("flat", 2, 4, 51, None, False),
        ("flat", 2, 5, 22, 2, False),
        ("flat", 4, 5, 42, 4, False),
        ("strict", 2, 1, 5, None, True),
        ("strict", 2, 2, 100, None, False),
        ("strict", 2, 4, 49, None, True),
        ("strict", 2, 5, 22, 2, False),
    ]
    flat_store = Store(spark, f"{root}/flat")
    assert "course_id" not in flat_store.read("scores").columns
    rejected = collect_by_key(
        flat_store.read("score_entry_quarantine"), "entry_id", "rule"
    )
    assert rejected == {1: "no_such_score", 3: "duplicate_key"}
    assert (
        values(flat_store.read("score_migration_quarantine"), "rule") == ["orphan"] * 3
    )


@pytest.mark.parametrize(
    ("profile", "outcome"), [("flat", "accepted"), ("strict", "not_enrolled")]
)
def test_only_flat_store_accepts_score_for_unenrolled_student(
    spark, root, profile, outcome
):
    row = {"assignment_id": 4, "student_id": 4, "course_id": 1, "score": 33}
    assert values(
        scores.add_scores(spark, f"{root}/{profile}", row=row), "outcome"
    ) == [outcome]


def test_strict_store_rejects_curve_above_max_points(spark, root, store_dir):
    curves.curve_scores_fixed_cap(spark, f"{root}/strict", store_dir, assignment_id=4)
    assert_same_rows(
        read_book(spark, store_dir).scores, read_book(spark, f"{root}/strict").scores
    )
    rejected_df = Store(spark, store_dir).read("refused_curves")
    assert values(rejected_df, "assignment_id", "rule") == [(4, "score_over_max")]


@pytest.mark.parametrize(
    ("profile", "total", "outcome", "work"),
    [("flat", 130, "accepted", ["Quiz"]), ("strict", 100, "weights_over_100", [])],
)
def test_only_strict_store_enforces_weight_total(
    spark, root, store_dir, profile, total, outcome, work
):
    source_dir = f"{root}/{profile}"
    reweighted_df = weights.reweight_by_name(
        spark, source_dir, store_dir, new_weights={"Exam": 80}
    )
    assert set(values(reweighted_df, "course_total")) == {total}
    new_category = {"course_id": 1, "category_name": "Viva", "weight_percentage": 5}
    outcomes_df = weights.add_categories(spark, source_dir, store_dir, row=new_category)
    assert values(outcomes_df, "outcome") == [outcome]

    weights.reweight_by_name(spark, source_dir, store_dir, new_weights={"Exam": 1})
    new_assignment = {"course_id": 1, "category_id": 1, "assignment_name": "Quiz"}
    assignments_df = assignments.add_assignments(
        spark, source_dir, store_dir, row=new_assignment
    )
    assert (
        values(assignments_df.filter("request_id IS NOT NULL"), "assignment_name")
        == work
    )
    assert final_grades(spark, store_dir).isEmpty() == (profile == "strict")


@pytest.mark.parametrize(
    ("job", "profile"), [(rebuild_and_load, STRICT), (flat_rebuild_and_load, FLAT)]
)
def test_load_persists_profile(spark, data_dir, store_dir, job, profile):
    job(spark, data_dir, store_dir)
    assert (
        Store(spark, store_dir).profile is profile
        and Store(spark, data_dir).profile is None
    )
