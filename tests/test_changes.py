"""Test what write jobs persist to the store and how they behave on reruns."""

from __future__ import annotations

import pytest

from tallymark import Store, read_book
from tallymark.operators import audits, grading
from tallymark.plans.changes import assignments, curves, scores, students, weights
from tallymark.plans.runs.export import export_tables
from tests.examples import make_entry, partially_graded_course
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    values,
    write_tables,
)


@pytest.fixture
def patchy(tmp_path):
    """Return a function that writes the partially graded course with the given staging rows.

    Each call writes to a new directory.
    """

    def write_input(**staging_tables) -> str:
        input_dir = tmp_path / f"input{len(list(tmp_path.iterdir()))}"
        return write_tables(input_dir, **partially_graded_course(), **staging_tables)

    return write_input


def _read_exam_scores(spark, store_dir) -> dict:
    exam_scores = read_book(spark, store_dir).only(assignment_id=4).scores
    return collect_by_key(exam_scores, "student_id", "score")


def _read_category_weights(spark, store_dir) -> dict:
    return collect_by_key(
        read_book(spark, store_dir).categories, "category_name", "weight_percentage"
    )


def _get_report_counts(spark, store_dir) -> list:
    report = Store(spark, store_dir).read("run_report").orderBy("version", "measure")
    return values(report, "measure", "row_count")


@pytest.mark.parametrize(
    ("job", "options", "expected"),
    [
        (curves.curve_scores, {}, {1: 42, 2: 50, 5: 2}),
        (curves.curve_scores, {"points": -0.1}, {1: 39.9, 2: 48.9, 5: 0}),
        (curves.curve_scores_fixed_cap, {}, {1: 42, 2: 51, 5: 2}),
        (curves.curve_scores_by_name, {}, {1: 42, 2: 49, 5: 0}),
        (curves.curve_scores_by_name, {"name_contains": "%"}, {1: 40, 2: 49, 5: 0}),
        (
            curves.curve_scores_by_name_fixed_cap,
            {"name_contains": "ENA"},
            {1: 40, 2: 51, 5: 0},
        ),
    ],
)
def test_curve_changes_only_target_assignment(
    spark, patchy, store_dir, job, options, expected
):
    data_dir = patchy()
    result = job(spark, data_dir, store_dir, assignment_id=4, **options)
    assert _read_exam_scores(spark, store_dir) == expected
    other_scores = read_book(spark, data_dir).scores.filter("assignment_id <> 4")
    unchanged = result.filter("assignment_id <> 4 AND NOT changed")
    assert collect_by_key(unchanged, "score_id", "score") == collect_by_key(
        other_scores, "score_id", "score"
    )


def test_curve_is_reapplied_only_with_new_run_id(spark, patchy, store_dir):
    data_dir = patchy()
    first_result = curves.curve_scores(spark, data_dir, store_dir)
    assert_same_rows(
        curves.curve_scores(spark, data_dir, store_dir, points="2.00"), first_result
    )
    curves.curve_scores(spark, data_dir, store_dir, run_id="again")
    assert _read_exam_scores(spark, store_dir) == {1: 44, 2: 50, 5: 4}
    assert _get_report_counts(spark, store_dir) == [
        ("rows_changed", 10),
        ("rows_changed", 8),
    ]


def test_curve_requests_are_applied_in_order_exactly_once(spark, patchy, store_dir):
    queue = [(2, 4, -5, None), (1, 4, None, ""), (3, 99, 2, None)]
    curves.apply_curve_requests(spark, patchy(curve_requests=queue), store_dir)
    assert _read_exam_scores(spark, store_dir) == {1: 37, 2: 45, 5: 0}
    curves.apply_curve_requests(
        spark, patchy(curve_requests=[*queue, (4, 4, 1, "z")]), store_dir
    )
    assert _read_exam_scores(spark, store_dir) == {1: 38, 2: 45, 5: 1}
    log = collect_by_key(
        Store(spark, store_dir).read("curve_request_log"), "curve_id", "outcome"
    )
    assert log == {1: "applied", 2: "applied", 3: "no_such_assignment", 4: "applied"}


def test_reweighting_zeroes_unlisted_categories_and_reports_rejections(
    spark, patchy, store_dir
):
    changes = [
        (1, 1, 1, 50),
        (2, 1, 2, 50),
        (3, 1, 77, 10),
        (4, 99, 1, 100),
        (5, None, 1, 5),
    ]
    weights.reweight_courses(spark, patchy(weight_changes=changes), store_dir)
    assert _read_category_weights(spark, store_dir) == {
        "Labs": 50,
        "Exam": 50,
        "Essay": 0,
    }
    store = Store(spark, store_dir)
    rejected = collect_by_key(
        store.read("refused_weight_proposals"), "course_id", "outcome"
    )
    assert rejected == {99: "weights_not_100", None: "bad_rows"}
    assert (
        collect_by_key(
            store.read("weight_preview"), "course_id", "supplied_total_weight"
        )[1]
        == 110
    )


def test_update_is_rejected_when_unlisted_weights_push_total_over_100(
    spark, patchy, store_dir
):
    weights.update_weights(
        spark, patchy(weight_changes=[(1, 1, 1, 50), (2, 1, 2, 50)]), store_dir
    )
    assert _read_category_weights(spark, store_dir) == {
        "Labs": 30,
        "Exam": 50,
        "Essay": 20,
    }
    rejected = Store(spark, store_dir).read("refused_weight_updates")
    assert values(rejected, "course_id", "proposed_total") == [(1, 120)]


def test_constant_weight_can_lower_total_but_not_exceed_100(spark, patchy, store_dir):
    data_dir = patchy()
    weights.set_weights(spark, data_dir, store_dir, weight=10, category_id=3)
    rejected = weights.set_weights(
        spark, data_dir, store_dir, weight="33.34", course_id=1
    )
    assert set(values(rejected, "outcome")) == {"weights_over_100"}
    assert _read_category_weights(spark, store_dir) == {
        "Labs": 30,
        "Exam": 50,
        "Essay": 10,
    }


def test_reweight_by_name_does_not_validate_total(spark, patchy, store_dir):
    data_dir = patchy()
    weights.reweight_by_name(
        spark, data_dir, store_dir, course_id=2, new_weights={"Exam": 1}
    )
    weights.reweight_by_name(
        spark, data_dir, store_dir, course_id=1, new_weights={"LÁBS": 50.5}
    )
    assert _read_category_weights(spark, store_dir) == {
        "Labs": 50.5,
        "Exam": 50,
        "Essay": 20,
    }
    with pytest.raises(ValueError, match="within 0..100"):
        weights.reweight_by_name(spark, data_dir, store_dir, new_weights={"Labs": 101})


def test_staging_overwrites_previously_staged_weights(spark, patchy, store_dir):
    weights.stage_weights(spark, patchy(weight_changes=[(1, 1, 1, 50)]), store_dir)
    weights.stage_weights(
        spark, patchy(weight_changes=[(2, 1, 2, 9), (3, 1, 2, 8)]), store_dir
    )
    assert values(spark.sql("SELECT * FROM staged_weights")) == [(2, 1, 2, 9)]


def test_category_edits_of_each_type_apply_cumulatively(spark, patchy, store_dir):
    edits = [
        (1, "set_all", None, 1, None, 10),
        (2, "set_all", None, 1, None, 34),
        (3, "update", 1, 1, None, 81),
        (4, "update", 2, 1, None, 0),
        (5, "update", 1, 1, None, 81),
        (6, "insert", None, 1, "Viva", 10),
        (7, "insert", None, 1, "VIVA", 9),
    ]
    data_dir = patchy(category_edits=edits)
    for job in (
        weights.set_course_weights,
        weights.update_categories,
        weights.add_categories,
    ):
        job(spark, data_dir, store_dir)
    assert _read_category_weights(spark, store_dir) == {
        "Labs": 81,
        "Exam": 0,
        "Essay": 10,
        "VIVA": 9,
    }
    store = Store(spark, store_dir)
    for queue, edit_id in {
        "course_weight": 2,
        "category_update": 3,
        "category_insert": 6,
    }.items():
        rejected = values(store.read(f"{queue}_quarantine"), "edit_id", "rule")
        assert rejected == [(edit_id, "weights_over_100")]


def test_corrections_with_no_net_effect_leave_row_unchanged(spark, patchy, store_dir):
    entries = [
        make_entry(1, "update", 4, 1, 1, 40, minute=9),
        make_entry(2, "update", 4, 1, 1, 45, minute=1),
        make_entry(3, "update", 4, 2, 1, 30),
        make_entry(4, "update", 4, 3, 1, 30),
    ]
    scores.update_scores(spark, patchy(score_entries=entries), store_dir)
    assert _read_exam_scores(spark, store_dir) == {1: 40, 2: 30, 5: 0}
    assert _get_report_counts(spark, store_dir) == [("rows_changed", 1)]
    rejected = Store(spark, store_dir).read("score_update_quarantine")
    assert values(rejected, "entry_id", "rule") == [(4, "no_such_score")]


def test_upsert_ignores_stale_entries_in_later_batch(spark, patchy, store_dir):
    first_batch = [
        make_entry(1, "update", 4, 1, 1, 41, minute=5),
        make_entry(2, "update", 4, 2, 1, 49, minute=5),
    ]
    second_batch = [make_entry(n, "insert", 4, n - 2, 1, 7) for n in (3, 4, 5)]
    for entries in (first_batch, second_batch):
        scores.upsert_scores(spark, patchy(score_entries=entries), store_dir)
    assert _read_exam_scores(spark, store_dir) == {1: 41, 2: 49, 3: 7, 5: 0}
    assert [count for _, count in _get_report_counts(spark, store_dir)] == [1, 0, 0, 1]


def test_replayed_upsert_does_not_revert_curve(spark, patchy, store_dir):
    data_dir = patchy(
        score_entries=[make_entry(1, "update", 4, 1, 1, 30)], curve_requests=[(1, 4, 1)]
    )
    for job in (scores.upsert_scores, curves.curve_scores, curves.apply_curve_requests):
        job(spark, data_dir, store_dir)
    scores.upsert_scores(spark, data_dir, store_dir)
    assert _read_exam_scores(spark, store_dir)[1] == 33


@pytest.mark.parametrize(
    ("job", "table", "quarantine"),
    [
        (assignments.add_assignments, "assignments", "assignment_request_quarantine"),
        (weights.add_categories, "categories", "category_insert_quarantine"),
        (weights.reweight_courses, "categories", "refused_weight_proposals"),
        (scores.add_scores, "scores", "score_insert_quarantine"),
        (scores.upsert_scores, "scores", "score_upsert_quarantine"),
        (scores.migrate_scores_to_strict, "scores", "score_migration_quarantine"),
        (students.upsert_students, "students", "student_import_quarantine"),
    ],
)
def test_job_is_idempotent(spark, school_dir, store_dir, job, table, quarantine):
    job(spark, school_dir, store_dir)
    first_snapshot = Store(spark, store_dir)
    job(spark, school_dir, store_dir)
    second_snapshot = Store(spark, store_dir)

    updated = first_snapshot.book().table(table)
    assert not updated.exceptAll(read_book(spark, school_dir).table(table)).isEmpty()
    assert collect_by_key(updated, updated.columns[0], updated.columns[1])
    assert not first_snapshot.read(quarantine).isEmpty()
    assert_same_rows(second_snapshot.book().table(table), updated)
    assert_same_rows(second_snapshot.read(quarantine), first_snapshot.read(quarantine))


def test_incremental_regrade_matches_full_regrade(spark, school_dir, store_dir):
    for _ in range(2):
        scores.regrade_changed_students(spark, school_dir, store_dir)
        store = Store(spark, store_dir)
        assert_same_rows(store.read("grades"), grading.course_grades(store.book()))
        curves.curve_scores(spark, school_dir, store_dir)


def test_migrated_scores_satisfy_strict_constraints(
    spark, school, school_dir, store_dir
):
    scores.migrate_scores_to_strict(spark, school_dir, store_dir)
    store = Store(spark, store_dir)
    assert (
        audits.strict_violations(store.book()).filter("table_name = 'scores'").isEmpty()
    )
    quarantined_count = store.read("score_migration_quarantine").count()
    assert store.read("scores").count() + quarantined_count == len(school["scores"])


def test_consecutive_curves_report_only_their_own_changes(spark, patchy, store_dir):
    data_dir = patchy()
    for run in range(9):
        assignment_id, num_changed = [(2, 3), (5, 1)][run % 2]
        result = curves.curve_scores(
            spark, data_dir, store_dir, assignment_id, run_id=f"run {run}"
        )
        assert (
            values(result.filter("changed"), "assignment_id")
            == [assignment_id] * num_changed
        )


def test_assignments_retain_request_ids_across_batches(spark, patchy, store_dir):
    for request_id in range(1, 10):
        data_dir = patchy(
            assignment_requests=[(request_id, 1, 1, f"Quiz {request_id}")]
        )
        result = assignments.add_assignments(spark, data_dir, store_dir)
    assert values(result.orderBy("assignment_id"), "request_id") == [None] * 5 + [
        *range(1, 10)
    ]


def test_replay_after_migration_or_export_does_not_revert_curve(
    spark, patchy, store_dir
):
    data_dir = patchy(score_entries=[make_entry(1, "update", 4, 1, 1, 30)])
    for job in (
        scores.upsert_scores,
        curves.curve_scores,
        scores.migrate_scores_to_strict,
    ):
        job(spark, data_dir, store_dir)
    export_tables(spark, store_dir, f"{store_dir}-copy")
    for target_dir in (store_dir, f"{store_dir}-copy"):
        scores.upsert_scores(spark, data_dir, target_dir)
        assert _read_exam_scores(spark, target_dir)[1] == 32


def test_late_correction_is_ordered_by_event_time(spark, patchy, store_dir):
    def apply_correction(entry_id: int, score: int, minute: int) -> dict:
        data_dir = patchy(
            score_entries=[make_entry(entry_id, "update", 4, 1, 1, score, minute)]
        )
        return collect_by_key(
            scores.update_scores(spark, data_dir, store_dir), "entry_id", "score_before"
        )

    assert apply_correction(1, 45, minute=60) == {1: 40}
    curves.curve_scores(spark, patchy(), store_dir)
    assert apply_correction(2, 5, minute=1) == {2: 40, 1: 5}
    assert _read_exam_scores(spark, store_dir)[1] == 47
    assert apply_correction(3, 9, minute=90) == {2: 40, 1: 5, 3: 47}
    assert _read_exam_scores(spark, store_dir)[1] == 9


def test_corrections_split_across_runs_match_single_run(
    spark, school, school_dir, tmp_path
):
    for batch in range(3):
        tables = school | {"score_entries": school["score_entries"][batch::3]}
        data_dir = write_tables(tmp_path / f"part{batch}", **tables)
        result = scores.update_scores(spark, data_dir, f"{tmp_path}/split")
    assert_matches_sql(result, "update_scores", school_dir)
    scores.update_scores(spark, school_dir, f"{tmp_path}/whole")
    multi_run, single_run = (
        read_book(spark, f"{tmp_path}/{name}") for name in ("split", "whole")
    )
    assert_same_rows(multi_run.scores, single_run.scores)


def test_single_rows_can_be_submitted_without_a_queue(spark, patchy, store_dir):
    data_dir = patchy(assignment_requests=[(1, 1, 1, "Queued")])
    category = {"course_id": 1, "category_name": "Viva", "weight_percentage": 0}
    added = weights.add_categories(spark, data_dir, store_dir, row=category)
    assert values(added) == [(-1, 1, "accepted", 4)]
    assignment = {
        "course_id": 1,
        "category_id": 4,
        "assignment_name": "Oral",
        "due_date": "2025-05-05",
    }
    result = assignments.add_assignments(spark, data_dir, store_dir, row=assignment)
    assert values(
        result.filter("assignment_id > 5"), "assignment_id", "max_points"
    ) == [(6, 100)]

    score_row = {"assignment_id": 6, "student_id": 2, "course_id": 1, "score": 77.5}
    for _ in range(2):
        validated = scores.add_scores(spark, data_dir, store_dir, row=score_row)
    assert collect_by_key(validated, "entry_id", "outcome") == {
        -1: "accepted",
        -2: "duplicate_key",
    }
    corrected = scores.update_scores(
        spark, data_dir, store_dir, row=score_row | {"score": 80}
    )
    assert values(corrected, "outcome", "score_before") == [("changed", 77.5)]
    with pytest.raises(ValueError, match="cannot set: points"):
        scores.add_scores(spark, data_dir, store_dir, row={"points": 5})


def test_request_for_course_without_categories_fails_validation(
    spark, patchy, store_dir
):
    data_dir = patchy(assignment_requests=[(1, 2, 1, "Quiz"), (2, 1, 9, "Quiz")])
    assignments.add_assignments(spark, data_dir, store_dir)
    rejected = Store(spark, store_dir).read("assignment_request_quarantine")
    rules = collect_by_key(rejected, "request_id", "rule")
    assert rules == {1: "no_categories", 2: "category_course_mismatch"}


@pytest.mark.parametrize(("proposed", "exam"), [(100, 0), (99, 50)])
def test_only_valid_proposal_resets_weights(spark, patchy, store_dir, proposed, exam):
    weights.set_weights(spark, patchy(weight_changes=[(1, 1, 1, proposed)]), store_dir)
    assert _read_category_weights(spark, store_dir)["Exam"] == exam
