"""Weight gate: a course can be graded or get new assignments only if its weights total exactly 100."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymark.model import FULL_WEIGHT, TOTAL
from tallymark.operators.skew import join_summary

_MAX_ERROR_EXAMPLES = 5


class WeightGateError(ValueError):
    """Raised when courses fail the weight gate and the caller asked to fail fast."""


def course_totals(categories: DataFrame) -> DataFrame:
    """Return ``category_count`` and ``total_weight`` for each course that has categories."""
    return categories.groupBy("course_id").agg(
        F.count("*").alias("category_count"),
        F.sum("weight_percentage").cast(TOTAL).alias("total_weight"),
    )


def passing_courses(categories: DataFrame) -> DataFrame:
    has_full_weight = F.col("total_weight") == FULL_WEIGHT
    return course_totals(categories).filter(has_full_weight).select("course_id")


def filter_to_passing_courses(df: DataFrame, categories: DataFrame) -> DataFrame:
    return join_summary(df, passing_courses(categories), "course_id", "left_semi")


def get_totals_for_courses(course_ids: DataFrame, categories: DataFrame) -> DataFrame:
    """Return totals for the given distinct courses, with zeros for those without categories."""
    return course_ids.join(course_totals(categories), "course_id", "left").select(
        "course_id",
        F.coalesce("category_count", F.lit(0)).alias("category_count"),
        F.coalesce("total_weight", F.lit(0).cast(TOTAL)).alias("total_weight"),
    )


def gate_status() -> Column:
    """Classify a course's totals as ``no_categories``, ``weights_not_100`` or ``ok``."""
    return (
        F.when(F.col("category_count") == 0, "no_categories")
        .when(F.col("total_weight") != FULL_WEIGHT, "weights_not_100")
        .otherwise("ok")
    )


def courses_to_check(courses: DataFrame, course_id: int | None) -> DataFrame:
    """Return all courses, or only ``course_id`` if given, even if it is not in ``courses``."""
    if course_id is None:
        return courses
    return courses.sparkSession.range(1).select(
        F.lit(course_id).cast("bigint").alias("course_id")
    )


def gate_failures(course_ids: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the given distinct courses that fail the gate, with the violated rule and totals."""
    statuses = get_totals_for_courses(
        course_ids.select("course_id"), categories
    ).select("course_id", gate_status().alias("rule"), "category_count", "total_weight")
    return statuses.filter(F.col("rule") != "ok")


def raise_on_failures(failures: DataFrame) -> None:
    """Raise ``WeightGateError`` with a few example courses if ``failures`` is not empty."""
    if examples := failures.take(_MAX_ERROR_EXAMPLES):
        details = ", ".join(f"{row.course_id} ({row.rule})" for row in examples)
        raise WeightGateError(f"Courses fail the weight gate, among them {details}.")
