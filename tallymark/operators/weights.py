"""Category weight changes, validated on the final result rather than per edit."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymark.functions.amounts import Amount, amount_literal
from tallymark.functions.text import with_collation
from tallymark.model import FULL_WEIGHT, TOTAL, WEIGHT, WEIGHT_CHANGES
from tallymark.operators.frames import any_of
from tallymark.operators.gate import course_totals
from tallymark.operators.repeats import with_first_occurrence
from tallymark.operators.skew import join_summary

# The standard weighting of a flat-profile course, by category name.
STANDARD_WEIGHTS = {"Participation": 15, "Homework": 25, "Tests": 40, "Projects": 20}

_CATEGORY_KEY = ["course_id", "category_id"]


def _in_range(weight_column: str = "new_weight_percentage") -> Column:
    return F.col(weight_column).between(0, FULL_WEIGHT)


def _weight_literal(weight: Amount) -> Column:
    if not 0 <= float(weight) <= FULL_WEIGHT:
        raise ValueError(f"A weight must be within 0..{FULL_WEIGHT}, not {weight}.")
    return amount_literal(weight, WEIGHT)


def _set_weight(categories: DataFrame, new_weight: Column) -> DataFrame:
    """Apply ``new_weight`` where it is not null, and flag modified rows in ``changed``."""
    weight = F.coalesce(new_weight.cast(WEIGHT), "weight_percentage")
    return categories.withColumns(
        {"weight_percentage": weight, "changed": weight != F.col("weight_percentage")}
    )


def _apply_decisions(
    categories: DataFrame, decisions: DataFrame, new_weight: Column
) -> DataFrame:
    """Set ``new_weight`` in the courses whose outcome is ``applied``."""
    outcomes = decisions.select("course_id", "outcome")
    with_outcomes = join_summary(categories, outcomes, "course_id", "left")
    updated = _set_weight(
        with_outcomes, F.when(F.col("outcome") == "applied", new_weight)
    )
    return updated.fillna({"outcome": "untouched"})


def stage(changes: DataFrame) -> DataFrame:
    """Validate each proposed weight, setting ``outcome`` to ``staged`` or a rejection reason."""
    has_nulls = any_of(
        F.isnull(name) for name in [*_CATEGORY_KEY, "new_weight_percentage"]
    )
    validated = changes.distinct().withColumn(
        "fault", F.when(has_nulls, "null_value").when(~_in_range(), "out_of_range")
    )
    with_first_id = with_first_occurrence(
        validated, _CATEGORY_KEY, "change_id", validated.filter(F.isnull("fault"))
    )
    duplicate_error = F.when(
        F.col("change_id") > F.col("first_holder"), "duplicate_key"
    )
    outcome = F.coalesce("fault", duplicate_error, F.lit("staged"))
    return with_first_id.select(*WEIGHT_CHANGES.columns, outcome.alias("outcome"))


def staged_rows(staging: DataFrame) -> DataFrame:
    return staging.filter(F.col("outcome") == "staged").drop("outcome")


def preview_proposals(changes: DataFrame) -> DataFrame:
    """Return the row count and total weight of each course's proposal, including invalid rows."""
    return (
        changes.distinct()
        .groupBy("course_id")
        .agg(
            F.count("*").alias("rows_supplied"),
            F.sum("new_weight_percentage").cast(TOTAL).alias("supplied_total_weight"),
        )
    )


def validate_proposals(staging: DataFrame, categories: DataFrame) -> DataFrame:
    """Return each proposal's total and outcome: ``bad_rows``, ``weights_not_100`` or ``applied``.

    Only the course's own categories are summed, so a proposal for an unknown course totals 0.
    """
    course_categories = categories.select(*_CATEGORY_KEY, F.lit(True).alias("is_own"))
    matched_weight = F.when(F.col("is_own"), F.col("new_weight_percentage"))
    total = F.coalesce(F.sum(matched_weight), F.lit(0)).cast(TOTAL)
    outcome = (
        F.when(F.bool_or(F.col("outcome") != "staged"), "bad_rows")
        .when(total != FULL_WEIGHT, "weights_not_100")
        .otherwise("applied")
    )
    proposals = staging.join(course_categories, _CATEGORY_KEY, "left").groupBy(
        "course_id"
    )
    return proposals.agg(outcome.alias("outcome"), total.alias("proposed_total"))


def replace_weightings(
    categories: DataFrame, staging: DataFrame, decisions: DataFrame
) -> DataFrame:
    """Return all categories after applying accepted proposals. Categories they omit get weight 0."""
    proposed = categories.join(staged_rows(staging), _CATEGORY_KEY, "left")
    replaced = _apply_decisions(
        proposed, decisions, F.coalesce("new_weight_percentage", F.lit(0))
    )
    return replaced.select(*categories.columns, "outcome", "changed")


def propose_weight_updates(categories: DataFrame, changes: DataFrame) -> DataFrame:
    """Add each category's first valid ``new_weight_percentage`` from ``changes``, or null."""
    first_valid_changes = (
        changes.filter(_in_range())
        .groupBy(*_CATEGORY_KEY)
        .agg(
            F.min_by("new_weight_percentage", "change_id").alias(
                "new_weight_percentage"
            )
        )
    )
    return categories.join(first_valid_changes, _CATEGORY_KEY, "left")


def propose_constant_weight(
    categories: DataFrame, condition: Column, weight: Amount
) -> DataFrame:
    """Set ``new_weight_percentage`` to ``weight`` where ``condition`` holds, and null elsewhere."""
    return categories.withColumn(
        "new_weight_percentage", F.when(condition, _weight_literal(weight))
    )


def vet_updates(updates: DataFrame, max_total: float) -> DataFrame:
    """Return each updated course's total weight, marked ``applied`` unless above ``max_total``."""
    totals = updates.groupBy("course_id").agg(
        F.count("new_weight_percentage").alias("weights_listed"),
        F.sum(F.coalesce("new_weight_percentage", "weight_percentage"))
        .cast(TOTAL)
        .alias("proposed_total"),
    )
    outcome = F.when(F.col("proposed_total") > max_total, "weights_over_100").otherwise(
        "applied"
    )
    return totals.filter("weights_listed > 0").withColumn("outcome", outcome)


def apply_updates(updates: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return all categories after applying accepted updates. Omitted ones keep their weight."""
    updated = _apply_decisions(updates, decisions, F.col("new_weight_percentage"))
    return updated.drop("new_weight_percentage")


def propose_weights_by_name(
    categories: DataFrame, weights: Mapping[str, Amount], course_id: int | None = None
) -> DataFrame:
    """Add ``new_weight_percentage`` by looking up each category's name in ``weights``."""
    category_name = with_collation("category_name")
    matches = [
        F.when(category_name == name, _weight_literal(weight))
        for name, weight in weights.items()
    ]
    in_scope = F.lit(True) if course_id is None else F.col("course_id") == course_id
    new_weight = F.when(in_scope, F.coalesce(*matches, F.lit(None).cast(WEIGHT)))
    return categories.withColumn("new_weight_percentage", new_weight)


def validate_set_all_edits(
    edits: DataFrame, categories: DataFrame, max_total: float
) -> DataFrame:
    """Validate ``set_all`` edits, setting ``outcome`` to ``usable`` or the violated rule."""
    requests = edits.filter(F.col("kind") == "set_all").distinct()
    with_totals = join_summary(requests, course_totals(categories), "course_id", "left")
    weight = F.col("weight_percentage")
    outcome = (
        F.when(F.isnull("course_id") | weight.isNull(), "null_value")
        .when(F.isnull("category_count"), "no_categories")
        .when(weight * F.col("category_count") > max_total, "weights_over_100")
        .when(~_in_range("weight_percentage"), "out_of_range")
        .otherwise("usable")
    )
    return with_totals.select(*edits.columns, outcome.alias("outcome"))


def apply_latest_weights(
    categories: DataFrame, edits: DataFrame, key: str
) -> DataFrame:
    """Return all categories, applying the weight from the latest edit that matches on ``key``."""
    latest_weights = edits.groupBy(key).agg(
        F.max_by("weight_percentage", "edit_id").alias("new_weight")
    )
    joined = join_summary(categories, latest_weights, key, "left")
    return _set_weight(joined, F.col("new_weight")).select(
        *categories.columns, "changed"
    )
