"""Test that jobs limit shuffles and rows per task when broadcast joins are disabled."""

from __future__ import annotations

import re
from datetime import date
from itertools import product

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tallymark import Store, read_book, settings
from tallymark.jobs import discover_jobs
from tallymark.learning import baseline
from tallymark.operators.entries import validate_updates
from tallymark.plans.bookkeeping import log_decisions
from tallymark.plans.reports import listings
from tallymark.plans.runs import archive
from tallymark.sources.key_filter import KeyBloomFilter, split_anti_join
from tallymark.sources.writing import MAX_CONCURRENT_WRITERS
from tests.examples import make_entry
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    configured,
    make_df,
    values,
    write_tables,
)

STUDENTS, COURSES, WORK = 200, 4, 50
SCORE_COUNT = STUDENTS * COURSES * WORK
LARGE_SCALE_SETTINGS = {
    settings.MAX_BROADCAST_KEYS: 60,
    settings.TASK_ROWS: 2000,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(scope="module")
def full_school(tmp_path_factory) -> str:
    """Write a synthetic school with a few missing or invalid scores and entries for one course."""
    students = range(1, STUDENTS + 1)
    courses = range(1, COURSES + 1)
    course_by_assignment = {n + 1: n // WORK + 1 for n in range(COURSES * WORK)}
    score_keys = enumerate(product(course_by_assignment, students), start=1)
    scores = [
        [n, a, s, course_by_assignment[a], n % 97]
        for n, (a, s) in score_keys
        if n % 101
    ]
    scores[5][3], scores[20_000][3], scores[30_000][4] = None, 1, 101
    entry_keys = enumerate(product([1, 2, 3], students[::2]), start=1)
    return write_tables(
        tmp_path_factory.mktemp("full_school"),
        students=[
            (s, "Kim", "Ito" if s % 50 else "Quill", f"{s}@example.org")
            for s in students
        ],
        courses=[(c, "GEO", f"10{c}", "Rivers", "Autumn", 2022 + c) for c in courses],
        enrollments=[
            (n, s, c) for n, (s, c) in enumerate(product(students, courses)) if n
        ],
        categories=[(c, c, "Tests", 100) for c in courses],
        assignments=[
            (a, c, c, f"Lab {a}", 100, date(2025, 3, a % 5 + 1))
            for a, c in course_by_assignment.items()
        ],
        scores=[tuple(score) for score in scores],
        score_entries=[
            make_entry(n, "update" if n % 4 else "insert", a, s, 1, n % 103, n)
            for n, (a, s) in entry_keys
        ],
    )


@pytest.fixture
def large(spark):
    with configured(spark, LARGE_SCALE_SETTINGS):
        yield spark


def _get_shuffle_records_written(spark) -> int:
    executor = spark._jsc.sc().env().metricsSystem().getSourcesByName("executor").head()
    return executor.metricRegistry().counter("shuffleRecordsWritten").getCount()


@pytest.mark.parametrize("merging", [True, False])
def test_rewriting_large_table_with_small_splits_avoids_full_shuffle(large, merging):
    cores = large.sparkContext.defaultParallelism
    row_count = cores * settings.store_buckets(large) * settings.task_rows(large)
    store = Store(large)
    with store.transaction("fill") as tx:
        tx.replace(
            "numbers",
            large.range(0, row_count, 1, 3 * cores).withColumn("new", F.lit(False)),
        )
    before = _get_shuffle_records_written(large)
    small_split_conf = {"spark.sql.files.maxPartitionBytes": "1m"}
    with configured(large, small_split_conf), store.transaction("rewrite") as tx:
        if merging:
            tx.merge("numbers", large.range(5).withColumn("new", F.lit(True)), ["id"])
        else:
            tx.cluster("numbers", "id")
    assert _get_shuffle_records_written(large) - before < row_count / 10
    expected = large.range(row_count).withColumn(
        "new", (F.col("id") < 5) & F.lit(merging)
    )
    assert_same_rows(store.read("numbers"), expected)


@pytest.mark.parametrize("limit", [0, 60, 1000])
def test_key_filter_has_no_false_negatives_at_any_broadcast_limit(spark, limit):
    df = spark.range(4000).selectExpr("id", "nullif(id % 2000, 7) AS key")
    keys = spark.range(200).selectExpr("cast(nullif(id % 150, 7) AS int) AS key")
    with configured(spark, {settings.MAX_BROADCAST_KEYS: limit}):
        unshuffled, shuffled = split_anti_join(df, keys)
        candidates = KeyBloomFilter(keys).candidates(df)
    expected = df.join(keys, "key", "left_anti")
    assert_same_rows(
        unshuffled.unionByName(shuffled).select(*expected.columns), expected
    )
    assert candidates.filter("key < 150 OR key IS NULL").count() == 300


@pytest.mark.parametrize(
    "name",
    [
        "grade_progress",
        "category_averages",
        "category_averages_after_drop",
    ],
)
def test_scores_per_task_are_bounded(large, full_school, name):
    result = discover_jobs()[name](large, full_school)
    sizes = values(result.groupBy(F.spark_partition_id()).count(), "count")
    assert (
        max(sizes) / sum(sizes) * SCORE_COUNT
        < 2 * LARGE_SCALE_SETTINGS[settings.TASK_ROWS]
    )
    assert_matches_sql(result, name, full_school)


@pytest.mark.parametrize("name", ["category_averages_after_drop", "final_grades"])
def test_assignment_join_avoids_sort_and_bounds_partition_size(
    large, full_school, capsys, name
):
    with configured(large, {settings.TASK_ROWS: 400}):
        result = discover_jobs()[name](large, full_school)
    result.explain()
    plan = re.sub(r"#\d+L?", "", capsys.readouterr().out)
    assert "Sort [assignment_id" not in plan
    (num_partitions,) = set(
        re.findall(r"hashpartitioning\(assignment_id, (\d+)\)", plan)
    )
    assert SCORE_COUNT / int(num_partitions) <= 8 * 400
    assert_matches_sql(result, name, full_school)


@pytest.mark.parametrize("chosen", [{}, {MAX_CONCURRENT_WRITERS: "3"}])
def test_sift_uses_concurrent_writers_and_restores_session_config(
    spark, monkeypatch, chosen
):
    writer_limits = []
    original_save = DataFrameWriter.save

    def save_spy(*args, **kwargs):
        writer_limits.append(spark.conf.get(MAX_CONCURRENT_WRITERS))
        original_save(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", save_spy)
    with configured(spark, chosen), Store(spark).transaction("sift") as tx:
        assert tx.sift("numbers", spark.range(9), F.col("id") < 4).result().count() == 9
        assert spark.conf.get(MAX_CONCURRENT_WRITERS, None) == chosen.get(
            MAX_CONCURRENT_WRITERS
        )
    assert writer_limits == [chosen.get(MAX_CONCURRENT_WRITERS, "16")]
    assert tx.store.read("numbers").count() == 4


def test_score_sheet_cells_are_not_shuffled(large, full_school, capsys):
    sheet = listings.score_sheet(large, full_school)
    sheet.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert exchange_inputs
    assert not any(
        "first_name" in cols and "assignment_name" in cols for cols in exchange_inputs
    )
    assert_matches_sql(sheet, "score_sheet", full_school)


def test_archive_verification_scales_partitions_with_row_count(large):
    expected = large.range(SCORE_COUNT).selectExpr("'2024' AS place", "id AS row_id")
    unarchived = archive._find_unarchived_rows(
        expected, expected.filter("row_id <> 77")
    )
    assert values(unarchived) == [("2024", 77)]
    assert (
        unarchived.rdd.getNumPartitions()
        >= 2 * SCORE_COUNT / LARGE_SCALE_SETTINGS[settings.TASK_ROWS]
    )


def test_residual_shuffle_contains_only_keys_and_residual(
    large, full_school, monkeypatch, capsys
):
    monkeypatch.setattr(baseline, "materialize", lambda df: df)
    book = read_book(large, full_school)
    baseline.Baseline.fit(book.scores, book.assignments).residuals.explain("formatted")
    plan = re.sub(r"#\d+L?", "", capsys.readouterr().out)
    exchange_inputs = re.findall(
        r": \[(.*)\]\nArguments: hashpartitioning\(course_id, student_id", plan
    )
    assert exchange_inputs == ["course_id, student_id, residual"]


def test_new_decision_log_avoids_shuffle_and_supports_upserts(large):
    store = Store(large)

    def write_decisions(count: int, outcome: str) -> None:
        decisions = large.range(count).selectExpr(
            "id", f"if(id < 2, '{outcome}', 'accepted') outcome"
        )
        with store.transaction("decide") as tx:
            log_decisions(tx, "request", decisions, revise_by=["id"])

    before = _get_shuffle_records_written(large)
    write_decisions(3, "late")
    assert _get_shuffle_records_written(large) == before
    write_decisions(1, "early")
    rejected = [(0, "early"), (1, "late")]
    assert sorted(values(store.read("request_log"))) == [*rejected, (2, "accepted")]
    assert sorted(values(store.read("request_quarantine"))) == rejected


def test_update_validation_does_not_shuffle_queued_inserts(large, full_school):
    entry_keys = enumerate(product(range(1, 11), range(1, STUDENTS + 1)), start=2)
    inserts = [make_entry(n, "insert", a, s, 1, 5) for n, (a, s) in entry_keys]
    queued = make_df(
        large, "score_entries", [make_entry(1, "update", 1, 2, 1, 50), *inserts]
    )
    before = _get_shuffle_records_written(large)
    validated = validate_updates(queued, read_book(large, full_school))
    assert values(validated, "entry_id", "outcome", "score_before") == [
        (1, "changed", 2)
    ]
    assert _get_shuffle_records_written(large) - before < len(inserts) / 10
