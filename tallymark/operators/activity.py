"""Aggregates of grading activity over time that can be computed incrementally and merged."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymark.functions.clock import more_than, period_number, utc_date
from tallymark.operators.ordering import preceding_frame

DAY_KEY = ["course_id", "entry_day"]
DAY_COUNTS = ["on_time", "corrections", "too_late"]
LATENESS_THRESHOLD = timedelta(hours=168)
SESSION_GAP = timedelta(minutes=30)


def compute_daily_counts(entries: DataFrame) -> DataFrame:
    """Count entries by course and UTC entry date. Expects deduplicated entries."""
    is_late = more_than(LATENESS_THRESHOLD, "entered_at", "received_at")
    return (
        entries.filter(F.isnotnull("course_id"))
        .groupBy("course_id", utc_date("entered_at").alias("entry_day"))
        .agg(
            F.count_if(~is_late).alias("on_time"),
            F.count_if(~is_late & (F.col("kind") == "update")).alias("corrections"),
            F.count_if(is_late).alias("too_late"),
        )
    )


def merge_daily_counts(new_counts: DataFrame, existing_counts: DataFrame) -> DataFrame:
    """Return the rows of ``new_counts`` with any matching ``existing_counts`` added to them."""
    old_counts = existing_counts.withColumnsRenamed(
        {name: f"old_{name}" for name in DAY_COUNTS}
    )
    sums = [
        (F.col(name) + F.zeroifnull(f"old_{name}")).alias(name) for name in DAY_COUNTS
    ]
    return new_counts.join(old_counts, DAY_KEY, "left").select(*DAY_KEY, *sums)


def aggregate_entry_windows(entries: DataFrame) -> DataFrame:
    """Aggregate deduplicated entries by assignment and 30-minute tumbling window.

    The window length equals the session gap, so a window never spans two sessions.
    """
    return (
        entries.filter(F.isnotnull("assignment_id"))
        .groupBy(
            "assignment_id", period_number("entered_at", SESSION_GAP).alias("period")
        )
        .agg(
            F.min("entered_at").alias("first_entered"),
            F.max("entered_at").alias("last_entered"),
            F.count("*").alias("entry_count"),
        )
        .drop("period")
    )


def merge_sessions(intervals: DataFrame) -> DataFrame:
    """Merge entry windows and existing sessions that overlap or are at most ``SESSION_GAP`` apart.

    An assignment has at most two intervals per half hour, regardless of its entry count.
    """
    window = Window.partitionBy("assignment_id").orderBy(
        "first_entered", "last_entered"
    )
    previous_end = F.max("last_entered").over(preceding_frame(window))
    is_new_session = F.coalesce(
        more_than(SESSION_GAP, previous_end, "first_entered"), F.lit(True)
    )
    return (
        intervals.withColumn("opened", F.when(is_new_session, F.col("first_entered")))
        .withColumn("session", F.max("opened").over(window))
        .groupBy("assignment_id", F.col("session").alias("first_entered"))
        .agg(
            F.max("last_entered").alias("last_entered"),
            F.sum("entry_count").alias("entry_count"),
        )
    )
