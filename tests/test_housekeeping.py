"""Test the nightly run, yearly archiving and school merges, with reruns. All data is synthetic."""

from __future__ import annotations

import pytest

from tallymark import Store, read_book
from tallymark.model import STORED_TABLE_NAMES
from tallymark.operators import audits, grading
from tallymark.operators.frames import union_all
from tallymark.plans.runs import archive, merge, nightly
from tests.examples import make_entry, partially_graded_course
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    values,
    write_tables,
)


def test_nightly_run_applies_each_queue_once_in_order(spark, tmp_path, store_dir):
    edits = [
        (1, "update", 2, 1, None, 70),
        (2, "set_all", None, 1, None, 10),
        (3, "insert", None, 1, "Viva", 5),
        (4, "set_all", None, 1, None, 25),
        (5, "update", 4, 1, None, 0),
    ]
    data_dir = write_tables(
        tmp_path / "input",
        **partially_graded_course(),
        category_edits=edits,
        score_entries=[
            make_entry(1, "insert", 4, 3, 1, 47),
            make_entry(2, "insert", 5, 3, 1, 101),
        ],
        curve_requests=[(1, 4, 5, "LUCA"), (2, 4, -10, None)],
    )
    for _ in range(2):
        grades = nightly.apply_queues_and_regrade(
            spark, data_dir, store_dir, student_id=3
        )
        assert values(grades) == [(1, 3, 100, 28.33)]
    store = Store(spark, store_dir)
    rejected = collect_by_key(store.read("category_edit_quarantine"), "edit_id", "rule")
    assert rejected == {1: "weights_over_100", 5: "no_such_category"}
    assert values(store.read("score_upsert_quarantine"), "rule") == ["score_over_max"]
    assert store.read("gate_failures").isEmpty() and store.read("violations").isEmpty()


def test_incomplete_archive_aborts_and_succeeds_on_rerun(
    spark, school_dir, store_dir, monkeypatch
):
    original_rows_at = archive._rows_at
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="archive lacks"
    ):
        patch.setattr(
            archive, "_rows_at", lambda *args: original_rows_at(*args).limit(3)
        )
        archive.archive_past_years(spark, school_dir, store_dir)
    assert Store(spark, store_dir).version == 0

    for _ in range(2):
        result = archive.archive_past_years(spark, school_dir, store_dir)
        assert_matches_sql(result, "archive_past_years", school_dir)
    years = set(values(result, "place")) - {"live"}
    store_dirs = [store_dir, *(f"{store_dir}/archives/{year}" for year in years)]
    books = [read_book(spark, path) for path in store_dirs]
    assert years and all(audits.find_key_violations(book).isEmpty() for book in books)
    original_grades = grading.course_grades(read_book(spark, school_dir))
    assert_same_rows(union_all(map(grading.course_grades, books)), original_grades)


def test_school_merge_matches_on_natural_key_and_is_idempotent(
    spark, tmp_path, store_dir
):
    student = {"first_name": "Ada", "last_name": "Roe"}
    course = {"course_number": "101", "course_name": "Streams", "course_year": "2025"}
    assignment = {"course_id": 70, "max_points": "80"}
    lines = [
        ("students", {"student_id": 90, "email": "KIM3@example.org", **student}),
        ("students", {"student_id": 91, "email": "ada@example.org", **student}),
        (
            "courses",
            {"course_id": 70, "department": "géo", "semester": "AUTUMN", **course},
        ),
        ("enrollments", {"enrollment_id": 1, "student_id": 90, "course_id": 70}),
        ("enrollments", {"enrollment_id": 2, "student_id": 91, "course_id": 70}),
        (
            "categories",
            {"category_id": 8, "category_name": "exam", "weight_percentage": "60"},
        ),
        (
            "categories",
            {"category_id": 9, "category_name": "Viva", "weight_percentage": "40"},
        ),
        (
            "assignments",
            {
                "assignment_id": 1,
                "category_id": 8,
                "assignment_name": "EXAM",
                **assignment,
            },
        ),
        (
            "assignments",
            {
                "assignment_id": 2,
                "category_id": 9,
                "assignment_name": "Essay",
                **assignment,
            },
        ),
        (
            "scores",
            {"score_id": 1, "assignment_id": 1, "student_id": 90, "score": "51"},
        ),
        (
            "scores",
            {"score_id": 2, "assignment_id": 1, "student_id": 91, "score": "50"},
        ),
        ("scores", {"score_id": 3, "assignment_id": 2, "student_id": 91, "score": "1"}),
    ]
    rows = [
        {"line_id": line_id, "target_table": table, "course_id": 70} | fields
        for line_id, (table, fields) in enumerate(lines)
    ]
    data_dir = write_tables(
        tmp_path / "input", **partially_graded_course(), import_rows=rows
    )
    merged = merge.merge_imported_school(spark, data_dir, store_dir).orderBy("line_id")
    assert values(merged, "outcome", "merged_id", "course_id", "student_id") == [
        ("matched", 3, None, 3),
        ("inserted", 6, None, 6),
        ("matched", 1, 1, None),
        ("matched", 3, 1, 3),
        ("inserted", 6, 1, 6),
        ("matched", 2, 1, None),
        ("weights_over_100", None, 1, None),
        ("matched", 4, 1, None),
        ("orphan", None, 1, None),
        ("score_over_max", None, 1, 3),
        ("inserted", 12, 1, 6),
        ("orphan", None, 1, 6),
    ]
    first_snapshot = Store(spark, store_dir)
    assert values(first_snapshot.read("scores").filter("score_id > 11")) == [
        (12, 4, 6, 1, 50)
    ]
    assert sorted(values(first_snapshot.read("merge_quarantine"), "line_id")) == [
        6,
        8,
        9,
        11,
    ]

    rerun = merge.merge_imported_school(spark, data_dir, store_dir)
    assert "inserted" not in values(rerun, "outcome")
    for name in STORED_TABLE_NAMES:
        assert_same_rows(Store(spark, store_dir).read(name), first_snapshot.read(name))


def test_detects_duplicate_keys_and_foreign_key_violations(spark, tmp_path):
    tables = partially_graded_course()
    tables["students"].append((6, "Kim", "Roe", "KIM1@example.org"))
    tables["scores"].append((50, 1, 77, 1, 5))
    violations = values(
        audits.find_key_violations(read_book(spark, write_tables(tmp_path, **tables)))
    )
    assert sorted(violations) == [
        ("scores", 50, "no_such_student"),
        ("students", 6, "duplicate_key"),
    ]
