"""Dry-run checks on a whole batch of changes, or on a table's before and after snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymark.functions.amounts import to_cents, from_cents
from tallymark.model import FULL_WEIGHT, SCORES
from tallymark.operators.entries import (
    ENTRY_ORDER,
    SCORE_KEY,
    get_latest_entries,
    with_max_points,
)
from tallymark.operators.gate import course_totals
from tallymark.operators.ordering import with_window_columns, running_total
from tallymark.operators.skew import join_summary


def _filter_complete_rows(
    df: DataFrame, kind: str, *required_columns: str
) -> DataFrame:
    return df.filter(F.col("kind") == kind).dropna(subset=list(required_columns))


def find_overweight_inserts(edits: DataFrame, categories: DataFrame) -> DataFrame:
    """Return inserts that leave a course's total weight above 100 if all earlier ones are applied.

    Negative weights can never be stored, so they do not reduce the running total.
    """
    inserts = (
        _filter_complete_rows(edits, "insert", "course_id")
        .filter("weight_percentage >= 0")
        .distinct()
    )
    running_weight = running_total(to_cents("weight_percentage"))
    with_running_weight = with_window_columns(
        inserts, ["course_id"], ["edit_id"], offered=running_weight
    )
    projected_total = from_cents(
        F.zeroifnull(to_cents("total_weight")) + F.col("offered")
    )
    return (
        join_summary(
            with_running_weight, course_totals(categories), "course_id", "left"
        )
        .select("edit_id", "course_id", projected_total.alias("projected_total"))
        .filter(F.col("projected_total") > FULL_WEIGHT)
    )


def filter_eligible_weight_edits(edits: DataFrame, categories: DataFrame) -> DataFrame:
    """Keep edits that can count towards a total: non-negative weight and no change of course."""
    same_course_edits = edits.join(
        categories, ["category_id", "course_id"], "left_semi"
    )
    return same_course_edits.filter("weight_percentage >= 0")


def preview_category_updates(edits: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the categories with each one's latest complete update applied, without validation."""
    latest_updates = (
        _filter_complete_rows(
            edits, "update", "category_id", "course_id", "weight_percentage"
        )
        .groupBy("category_id")
        .agg(F.max(F.struct("edit_id", "course_id", "weight_percentage")).alias("edit"))
    )
    new_values = {
        name: F.coalesce(f"edit.{name}", name)
        for name in ("course_id", "weight_percentage")
    }
    return (
        categories.join(latest_updates, "category_id", "left")
        .withColumns(new_values)
        .drop("edit")
    )


def find_moved_categories(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the categories whose course differs between two versions of the table."""
    new_courses = after.select("category_id", F.col("course_id").alias("new_course_id"))
    joined = before.select("category_id", "course_id").join(new_courses, "category_id")
    return joined.filter("course_id <> new_course_id")


def find_overweight_updates(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return courses with a changed weight whose original categories total over 100 afterwards."""
    new_weights = after.select(
        "category_id", F.col("weight_percentage").alias("new_weight")
    )
    return (
        before.join(new_weights, "category_id")
        .groupBy("course_id")
        .agg(
            F.count_if(F.col("new_weight") != F.col("weight_percentage")).alias(
                "weights_changed"
            ),
            from_cents(F.sum(to_cents("weight_percentage"))).alias("total_before"),
            from_cents(F.sum(to_cents("new_weight"))).alias("total_after"),
        )
        .filter((F.col("weights_changed") > 0) & (F.col("total_after") > FULL_WEIGHT))
    )


def find_course_mismatches(df: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return rows whose assignment and course ids are both non-null but match no assignment."""
    join_key = ["assignment_id", "course_id"]
    return (
        df.dropna(subset=join_key)
        .join(assignments, join_key, "left_anti")
        .select(*df.columns)
    )


def find_scores_over_cap(df: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return rows that match their assignment's course and whose score exceeds ``max_points``."""
    enriched = with_max_points(df, assignments).select(*df.columns, "max_points")
    return enriched.filter("score > max_points")


def preview_score_corrections(entries: DataFrame, scores: DataFrame) -> DataFrame:
    """Apply each stored score's latest complete correction and return the rows that would change."""
    corrections = _filter_complete_rows(
        entries, "update", *SCORE_KEY, "course_id", "score"
    )
    values = F.struct("course_id", "score")
    existing = scores.select(*SCORE_KEY, "score_id", values.alias("stored"))
    return (
        get_latest_entries(
            corrections.select(*SCORE_KEY, "course_id", "score", *ENTRY_ORDER)
        )
        .join(existing, SCORE_KEY)
        .filter(values != F.col("stored"))
        .select(*SCORES.columns)
    )


def find_score_violations(df: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return scores in the wrong course or outside 0..max_points, with the first failed ``rule``."""
    rule = (
        F.when(F.isnull("max_points"), "score_course_mismatch")
        .when(F.col("score") > F.col("max_points"), "score_over_max")
        .when(F.col("score") < 0, "out_of_range")
    )
    validated = with_max_points(df, assignments).select(*df.columns, rule.alias("rule"))
    return validated.filter(F.isnotnull("rule"))
