"""Tests for physical plans when no table is small enough to broadcast."""

from __future__ import annotations

import re

import pytest

from tallymark.plans.insights import what_if
from tallymark.plans.quality import raw_load
from tallymark.plans.reports import grades, listings
from tests.support import configured


@pytest.fixture
def plan(spark, school_dir, capsys):
    def explain(job, **options) -> str:
        no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": -1}
        with configured(
            spark, no_broadcast_conf | {"spark.sql.maxMetadataStringLength": 1000}
        ):
            job(spark, school_dir, **options).explain()
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain


def _find_table_scans(plan_text: str, table: str) -> list[str]:
    return [line for line in plan_text.splitlines() if f"/{table}.parquet" in line]


@pytest.mark.parametrize(
    "job",
    [
        grades.final_grades,
        grades.final_grades_with_drop,
        grades.grade_progress,
        what_if.curve_impact,
        what_if.reweight_impact,
    ],
)
def test_grading_scans_scores_once_and_shuffles_by_course_and_student_once(plan, job):
    plan_text = plan(job)
    (scan,) = _find_table_scans(plan_text, "scores")
    assert "struct<assignment_id:bigint,student_id:bigint,score:decimal(7,2)>" in scan
    assert plan_text.count("hashpartitioning(course_id, student_id") == 1
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition|Python|Pandas|Arrow", plan_text
    )


def test_dropping_lowest_score_uses_no_window(plan):
    assert "Window" not in plan(grades.final_grades_with_drop)


def test_optional_id_filters_are_pushed_down(plan):
    (scan,) = _find_table_scans(
        plan(listings.assignment_stats, assignment_id=7), "scores"
    )
    assert "EqualTo(assignment_id,7)" in scan
    (scan,) = _find_table_scans(plan(grades.final_grades, student_id=8), "scores")
    assert "EqualTo(student_id,8)" in scan
    (scan,) = _find_table_scans(
        plan(listings.course_roster, course_id=9), "enrollments"
    )
    assert "EqualTo(course_id,9)" in scan


def test_score_sheet_numbers_rows_before_fan_out_join(plan):
    plan_text = plan(listings.score_sheet)
    assert "Window" not in plan_text[: plan_text.index("_lane")]


@pytest.mark.parametrize(
    "job", [raw_load.check_not_null, raw_load.check_types, raw_load.check_ranges]
)
def test_value_checks_scan_once_and_shuffle_only_violations(plan, job):
    plan_text = plan(job)
    assert (
        len(_find_table_scans(plan_text, "import_rows"))
        == plan_text.count("Exchange")
        == 1
    )
    assert plan_text.index("Exchange") < plan_text.index("Filter")
