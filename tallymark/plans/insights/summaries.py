"""Approximate dashboard aggregates, computed in a single pass with a small, bounded error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymark.model import SCORE_ENTRIES
from tallymark.operators import sketches, standings
from tallymark.sources.store import read_book
from tallymark.sources.tables import read_table


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lower, median and upper score percentages per course (about 0.2% rank error)."""
    return sketches.score_quantiles(read_book(spark, data_dir))


def approx_distinct_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly and cumulative counts of distinct students marked by each department."""
    return sketches.distinct_students(read_book(spark, data_dir))


def approx_grade_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each final grade's percentile within its year, using a histogram to avoid a sort."""
    return standings.year_percentiles(read_book(spark, data_dir))


def approx_busiest_courses(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Return courses with roughly ``share`` or more of all entry deliveries, duplicates included."""
    return sketches.busiest_courses(read_table(spark, data_dir, SCORE_ENTRIES), share)
