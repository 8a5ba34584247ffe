"""Tests for exam groups and slots on edge-case graphs, with and without block partitioning."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations, pairwise

import pytest

from tallymark import settings
from tallymark.jobs import load_sql
from tallymark.plans.insights import exams
from tests.support import (
    assert_matches_sql,
    collect_by_key,
    configured,
    connect_duckdb,
    sample_dir,
    write_tables,
)


@pytest.fixture(scope="module")
def tangle_dir(tmp_path_factory) -> str:
    """Write a course graph: a long shuffled chain, a star, a 12-course clique, isolated nodes."""
    chain = random.Random(1).sample(range(150), 150)
    timetables = [
        *pairwise(chain),
        *[(199, spoke) for spoke in range(150, 199)],
        range(200, 212),
    ]
    timetables += combinations(range(209, 215), 2)
    courses = [
        (n, "GEO", str(n), "Rivers", ["Fall", "FALL"][n % 2], 2025) for n in range(220)
    ]
    pairs = [
        (student, course)
        for student, timetable in enumerate(timetables)
        for course in timetable
    ]
    enrollments = [(n, *pair) for n, pair in enumerate(pairs)]
    return write_tables(
        tmp_path_factory.mktemp("tangle"), courses=courses, enrollments=enrollments
    )


def _get_validated_slots(spark, data_dir: str) -> dict:
    neighbours = defaultdict(set)
    with connect_duckdb(data_dir) as connection:
        course_ids = {row[0] for row in connection.sql("FROM courses").fetchall()}
        for course_a, course_b, *_ in connection.sql(
            load_sql("course_overlap")
        ).fetchall():
            neighbours[course_a].add(course_b)
            neighbours[course_b].add(course_a)

    slots = collect_by_key(
        exams.exam_slots(spark, data_dir), "course_id", "conflicts", "slot"
    )
    assert slots.keys() == course_ids
    for course_id, (conflicts, slot) in slots.items():
        neighbour_slots = {slots[neighbour][1] for neighbour in neighbours[course_id]}
        assert conflicts == len(neighbours[course_id])
        assert (
            slot >= 1
            and slot not in neighbour_slots
            and neighbour_slots >= set(range(1, slot))
        )
    return slots


def test_assigns_earliest_free_slot_to_each_course(spark, school_dir):
    _get_validated_slots(spark, sample_dir("sf0.01"))
    _get_validated_slots(spark, school_dir)


def test_block_partitioning_preserves_slots(spark, tangle_dir):
    expected = _get_validated_slots(spark, tangle_dir)
    with configured(spark, {settings.MAX_GROUP_ROWS: 60}):
        assert _get_validated_slots(spark, tangle_dir) == expected


def test_exam_groups_finds_connected_components_across_blocks(spark, tangle_dir):
    with configured(spark, {settings.MAX_GROUP_ROWS: 60}):
        assert_matches_sql(
            exams.exam_groups(spark, tangle_dir), "exam_groups", tangle_dir
        )
