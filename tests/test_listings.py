"""Test name sorting, optional ID filters, wide score sheet CSV output and table export."""

from __future__ import annotations

import csv
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tallymark import STRICT, Store, read_book
from tallymark.jobs import discover_jobs
from tallymark.plans.reports import listings
from tallymark.plans.runs.export import export_tables
from tests.examples import partially_graded_course
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    configured,
    values,
    write_tables,
)


def _list_part_files(store: Store, table: str) -> list[Path]:
    (table_dir,) = store.folders(table)
    return sorted(Path(urlparse(table_dir).path).glob("part-*"))


def test_name_sort_ignores_case_and_accents_and_puts_punctuation_first(spark, tmp_path):
    names = [
        " Zed",
        "de Luca",
        "De-Luca",
        "DELUCA",
        "Ébert",
        "Eddy",
        "O'Dun",
        "Oak",
        "Zed",
        "Ива",
    ]
    students = [
        (100 - n, "Kim", name, f"{n}@example.org") for n, name in enumerate(names)
    ]
    enrollments = [(student[0], student[0], 1) for student in students]
    tables = partially_graded_course() | {
        "students": students,
        "enrollments": enrollments,
    }
    roster = listings.course_roster(
        spark, write_tables(tmp_path, **tables), course_id=1
    )
    assert values(roster.orderBy("sort_position"), "last_name") == names


def test_score_sheet_interleaves_students_with_same_name(spark, tmp_path):
    tables = partially_graded_course()
    tables["students"][4] = (5, "KIM", "De Lúca", "kim5@example.org")
    sheet = listings.score_sheet(spark, write_tables(tmp_path, **tables)).orderBy(
        "sort_position"
    )
    assert values(sheet, "sort_position") == list(range(1, 26))
    assert values(sheet, "assignment_id", "student_id")[:4] == [
        (1, 3),
        (1, 5),
        (2, 3),
        (2, 5),
    ]
    assert values(sheet, "score").count(None) == 14


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("score_sheet", "course_id"),
        ("marking_progress", "course_id"),
        ("missing_work", "student_id"),
        ("assignment_stats", "assignment_id"),
    ],
)
def test_optional_id_filter_matches_filtering_full_report(
    spark, school_dir, name, column
):
    job = discover_jobs()[name]
    full_report = job(spark, school_dir)
    filter_id = full_report.first()[column]
    filtered_report = job(spark, school_dir, **{column: filter_id})
    assert_same_rows(
        filtered_report, full_report.filter(full_report[column] == filter_id)
    )


def test_wide_score_sheet_is_written_as_csv_with_header(spark, tmp_path, store_dir):
    listings.score_sheet_wide(
        spark, write_tables(tmp_path, **partially_graded_course()), store_dir
    )
    files = _list_part_files(Store(spark, store_dir), "score_sheet_csv")
    header, *lines = csv.reader(
        line for file in files for line in file.read_text().splitlines()
    )
    assert header == [
        "course_id",
        "student_id",
        "Lab A",
        'Lab "B"',
        "Lab C, long",
        "Exam",
        "Essay",
    ]
    assert lines[3:] == [
        ["1", "4", "", "", "", "", ""],
        ["1", "5", "", "100.70", "", "0.00", ""],
    ]


def test_export_matches_source_and_is_sorted_by_id(spark, school_dir, store_dir):
    with configured(spark, {"spark.sql.files.maxRecordsPerFile": 30}):
        assert_matches_sql(
            export_tables(spark, school_dir, store_dir), "export_tables", school_dir
        )
    store = Store(spark, store_dir)
    original = read_book(spark, school_dir)
    for table in STRICT.tables:
        assert_same_rows(spark.table(table.name), original.table(table.name))
        ids = pq.read_table(_list_part_files(store, table.name))[table.id].to_pylist()
        assert ids == sorted(ids)
