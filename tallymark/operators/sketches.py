"""Approximate aggregations backed by sketches, whose state stays small at any row count."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymark.book import Book
from tallymark.functions.ratios import score_ratio
from tallymark.operators.grading import join_scores_to_assignments
from tallymark.operators.ordering import cumulative_frame
from tallymark.operators.standings import offerings
from tallymark.sources.scratch import materialize

# Gives a relative rank error of about 0.001 to 0.002.
QUANTILE_ACCURACY = 1000
# 2**14 HyperLogLog registers give a standard error of 0.8 percent.
REGISTER_BITS = 14
# A frequent-items sketch with COUNTERS_PER_SHARE / share counters has an error below share / 4.
COUNTERS_PER_SHARE = 16


def score_quantiles(book: Book) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of each course's score percentages."""
    quantiles = F.percentile_approx(
        score_ratio() * 100, [0.1, 0.5, 0.9], QUANTILE_ACCURACY
    )
    return (
        join_scores_to_assignments(book)
        .groupBy("course_id")
        .agg(
            F.count("*").alias("score_count"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(["p10", "p50", "p90"])
            ],
        )
    )


def distinct_students(book: Book) -> DataFrame:
    """Estimate distinct graded students per department, both yearly and cumulatively.

    Cumulative counts come from merging the yearly HyperLogLog sketches.
    """
    course_assignments = book.assignments.join(offerings(book), "course_id")
    assignment_lookup = materialize(
        course_assignments.select("assignment_id", "department", "course_year")
    )
    yearly_sketches = (
        book.scores.join(assignment_lookup, "assignment_id")
        .groupBy("department", "course_year")
        .agg(
            F.count("*").alias("score_count"),
            F.hll_sketch_agg("student_id", REGISTER_BITS).alias("students"),
        )
    )
    cumulative_window = cumulative_frame(
        Window.partitionBy("department").orderBy("course_year")
    )
    return yearly_sketches.select(
        "department",
        "course_year",
        "score_count",
        F.hll_sketch_estimate("students").alias("students_in_year"),
        F.hll_sketch_estimate(
            F.hll_union_agg("students").over(cumulative_window)
        ).alias("students_to_date"),
    )


def busiest_courses(entries: DataFrame, share: float) -> DataFrame:
    """Return all courses with at least ``share`` of the deliveries, and none below ``share / 2``.

    Only one frequent-items sketch per task is shuffled. The threshold is midway between the two
    bounds, so its distance from each exceeds the sketch's maximum error.
    """
    threshold = 0.75 * share
    top_k = F.call_function(
        "approx_top_k",
        F.col("course_id"),
        F.lit(math.ceil(2 / share)),
        F.lit(math.ceil(COUNTERS_PER_SHARE / share)),
    )
    return (
        entries.filter(F.isnotnull("course_id"))
        .agg(top_k.alias("top"), F.count("*").alias("total_deliveries"))
        .select(
            F.inline("top").alias("course_id", "estimated_deliveries"),
            "total_deliveries",
        )
        .filter(F.col("estimated_deliveries") >= F.col("total_deliveries") * threshold)
    )
