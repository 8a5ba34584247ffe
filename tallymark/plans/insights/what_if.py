"""Simulate how a policy or pending change would affect grades, without persisting anything."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymark.functions.amounts import Amount
from tallymark.model import WEIGHT_CHANGES
from tallymark.operators import impact
from tallymark.operators.curves import DEFAULT_POINTS
from tallymark.sources.store import read_book
from tallymark.sources.tables import read_table


def reweight_impact(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compare each student's grade before and after applying the valid weight proposals."""
    changes = read_table(spark, data_dir, WEIGHT_CHANGES)
    return impact.reweight_impact(read_book(spark, data_dir, store_dir), changes)


def curve_impact(
    spark: SparkSession, data_dir: str, points: Amount = DEFAULT_POINTS
) -> DataFrame:
    """Compute how curving each assignment in isolation would change its students' mean grade."""
    return impact.curve_impact(read_book(spark, data_dir), points)


def drop_policy_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the grade increases and rank changes per course from dropping lowest scores."""
    return impact.drop_policy_impact(read_book(spark, data_dir))
