"""Dry-run checks that validate a batch of changes before it is applied.

If ``store_dir`` is given, the batch is validated against that store's current tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymark.model import CATEGORY_EDITS, SCORE_ENTRIES
from tallymark.operators import change_checks
from tallymark.operators.skew import deduplicate_deliveries
from tallymark.sources.store import read_book
from tallymark.sources.tables import read_table


def check_weight_inserts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return new categories whose course total would exceed 100 if the whole batch were applied."""
    edits = read_table(spark, data_dir, CATEGORY_EDITS)
    return change_checks.find_overweight_inserts(
        edits, read_book(spark, data_dir, store_dir).categories
    )


def check_weight_updates(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return courses whose total would exceed 100 after each category's latest weight update.

    Updates that set a negative weight or change the course are ignored, as they are never applied.
    """
    before = read_book(spark, data_dir, store_dir).categories
    edits = change_checks.filter_eligible_weight_edits(
        read_table(spark, data_dir, CATEGORY_EDITS), before
    )
    after = change_checks.preview_category_updates(edits, before)
    return change_checks.find_overweight_updates(before, after)


def check_category_moves(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return categories whose latest update would move them to another course."""
    before = read_book(spark, data_dir, store_dir).categories
    after = change_checks.preview_category_updates(
        read_table(spark, data_dir, CATEGORY_EDITS), before
    )
    return change_checks.find_moved_categories(before, after)


def check_score_course(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return score entries whose assignment does not belong to the referenced course."""
    entries = read_table(spark, data_dir, SCORE_ENTRIES)
    invalid = change_checks.find_course_mismatches(
        entries, read_book(spark, data_dir, store_dir).assignments
    )
    return deduplicate_deliveries(invalid, "entry_id").select(
        "entry_id", "assignment_id", "course_id"
    )


def check_score_cap(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return score entries that match their assignment's course but exceed its ``max_points``."""
    entries = read_table(spark, data_dir, SCORE_ENTRIES)
    invalid = change_checks.find_scores_over_cap(
        entries, read_book(spark, data_dir, store_dir).assignments
    )
    projected = invalid.select("entry_id", "assignment_id", "score", "max_points")
    return deduplicate_deliveries(projected, "entry_id")


def check_score_updates(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return stored scores whose latest correction has the wrong course or is out of range."""
    book = read_book(spark, data_dir, store_dir)
    entries = read_table(spark, data_dir, SCORE_ENTRIES)
    corrected = change_checks.preview_score_corrections(entries, book.scores)
    return change_checks.find_score_violations(corrected, book.assignments)
