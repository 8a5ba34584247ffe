"""Test sketch estimates and sampling against exact results."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymark import settings
from tallymark.operators import assessment, sketches
from tallymark.plans.insights import marking, summaries
from tests.support import (
    assert_same_rows,
    configured,
    connect_duckdb,
    make_df,
    sample_dir,
    values,
)


@pytest.fixture(params=["sample", "hostile"])
def data_dir(request, school_dir) -> str:
    return school_dir if request.param == "hostile" else sample_dir("sf0.01")


def _query_scores(data_dir: str):
    query = """
        SELECT c.course_id, lower(department) AS department, course_year, student_id,
               100 * score / max_points AS percent
        FROM scores JOIN assignments a USING (assignment_id)
        JOIN courses c ON c.course_id = a.course_id
    """
    with connect_duckdb(data_dir) as connection:
        return connection.sql(query).df()


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    percents_by_course = _query_scores(data_dir).groupby("course_id")["percent"]
    rows = summaries.approx_score_quantiles(spark, data_dir).collect()
    assert {
        row.course_id: row.score_count for row in rows
    } == percents_by_course.size().to_dict()
    for row in rows:
        percents = percents_by_course.get_group(row.course_id)
        for quantile, value in {0.1: row.p10, 0.5: row.p50, 0.9: row.p90}.items():
            assert (percents < value - 1e-6).mean() <= quantile + 0.01
            assert (percents <= value + 1e-6).mean() >= quantile - 0.01


def test_distinct_student_counts_are_within_five_percent(spark, data_dir):
    scores = _query_scores(data_dir)
    rows = summaries.approx_distinct_students(spark, data_dir).collect()
    assert sum(row.score_count for row in rows) == len(scores)
    for row in rows:
        dept_scores = scores[scores.department == row.department]
        in_year = dept_scores[
            dept_scores.course_year == row.course_year
        ].student_id.nunique()
        to_date = dept_scores[
            dept_scores.course_year <= row.course_year
        ].student_id.nunique()
        assert row.students_in_year == pytest.approx(in_year, rel=0.05, abs=2)
        assert row.students_to_date == pytest.approx(to_date, rel=0.05, abs=2)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    """Courses 1 to 100 each get course_id / 10,000 of the deliveries; the rest get one each."""
    total = 1_000_000
    frequent = spark.range(1, 101).select(
        "id", F.explode(F.sequence(F.lit(1), F.col("id") * 100))
    )
    long_tail = spark.range(1000, 1000 + total - 505_000)
    entries = frequent.select("id").union(long_tail).repartition(7).toDF("course_id")

    rows = sketches.busiest_courses(entries, 0.005).collect()
    assert set(range(50, 101)) <= {row.course_id for row in rows} <= set(range(25, 101))
    for row in rows:
        assert row.total_deliveries == total
        assert row.estimated_deliveries == pytest.approx(
            row.course_id * 100, abs=0.0025 * total
        )


def test_busiest_courses_count_duplicates_and_skip_null_course_ids(
    spark, school, school_dir
):
    deliveries = Counter(
        row[4] for row in school["score_entries"] if row[4] is not None
    )
    total = deliveries.total()
    expected = {
        (course, n, total) for course, n in deliveries.items() if n >= 0.00375 * total
    }
    assert set(values(summaries.approx_busiest_courses(spark, school_dir))) == expected


def test_moderation_sample_is_unbiased_five_percent_per_assignment(spark, data_dir):
    with connect_duckdb(data_dir) as connection:
        scores = connection.sql("FROM scores").df().set_index("score_id")
    by_assignment = (
        scores.reset_index().set_index(scores.index.values).groupby("assignment_id")
    )
    sample = marking.moderation_sample(spark, data_dir).toPandas()

    assert sample.score_id.is_unique
    draws = sample.groupby("assignment_id").draw_no.apply(sorted).to_dict()
    sizes = by_assignment.size()
    assert draws == {
        key: list(range(1, math.ceil(n / 20) + 1)) for key, n in sizes.items()
    }
    assert (sample.score_count.values == sizes[sample.assignment_id].values).all()
    for column in ("score_id", "score"):
        ranks = by_assignment[column].rank()[sample.score_id].values
        percentile_ranks = (ranks - 0.5) / sample.score_count.values
        assert abs(percentile_ranks.mean() - 0.5) <= 2 / np.sqrt(len(sample))


def test_moderation_sample_is_deterministic_per_seed(spark, school):
    scores = make_df(spark, "scores", school["scores"])
    reordered = make_df(
        spark, "scores", random.Random(1).sample(school["scores"], scores.count())
    )
    expected = assessment.sample_for_moderation(scores, 3, seed=1).toArrow()
    with configured(spark, {settings.MAX_GROUP_ROWS: 4}):
        assert_same_rows(
            assessment.sample_for_moderation(reordered, 3, seed=1), expected
        )
    reseeded = assessment.sample_for_moderation(scores, 3, seed=2).toArrow()
    assert set(reseeded["score_id"]) != set(expected["score_id"])
