"""Matching another school's rows to stored rows by natural key and remapping their ids."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymark.book import Book
from tallymark.model import CATEGORIES, FULL_WEIGHT, SCORES, STRICT, Table
from tallymark.operators.frames import any_of
from tallymark.operators.gate import course_totals
from tallymark.operators.ordering import assign_ids
from tallymark.operators.repeats import natural_key
from tallymark.operators.skew import join_summary
from tallymark.sources.scratch import materialize


def merge_lines(
    lines: DataFrame, table: Table, merged_parents: Mapping[str, DataFrame], book: Book
) -> DataFrame:
    """Remap valid import lines to the ids in ``book``, adding ``imported_id`` and ``outcome``.

    ``merged_parents`` holds the merge results for the parent tables. A line that is neither
    ``matched`` nor ``inserted`` gets a null id, so lines that reference it become orphans.
    """
    parents = [other for other in STRICT.tables if other.id in table.columns[1:]]
    lines = lines.select("line_id", *table.columns).withColumnRenamed(
        table.id, "imported_id"
    )
    for parent in parents:
        lines = _remap_foreign_key(lines, parent.id, merged_parents[parent.name])

    existing = book.table(table.name)
    existing_keys = existing.select(table.id, *natural_key(table))
    join_key = existing_keys.columns[1:]
    is_orphan = any_of(F.isnull(parent.id) for parent in parents)
    outcome = F.when(is_orphan, "orphan").when(F.isnotnull(table.id), "matched")
    lines = (
        lines.select("*", *natural_key(table))
        .join(existing_keys, join_key, "left")
        .withColumns(
            {"outcome": outcome, table.id: F.when(~is_orphan, F.col(table.id))}
        )
        .drop(*join_key)
    )
    if table is CATEGORIES:
        lines = _reject_overweight(materialize(lines), existing)
    elif table is SCORES:
        max_points = book.assignments.select("assignment_id", "max_points")
        with_max_points = lines.join(max_points, "assignment_id", "left")
        lines = _reject_where(
            with_max_points, F.col("score") > F.col("max_points"), "score_over_max"
        )

    lines = materialize(
        lines.select("line_id", "imported_id", "outcome", *table.columns)
    )
    inserts = (
        lines.filter(F.isnull("outcome"))
        .drop(table.id)
        .withColumn("outcome", F.lit("inserted"))
    )
    matched_or_rejected = lines.filter(F.isnotnull("outcome"))
    return matched_or_rejected.unionByName(
        assign_ids(inserts, "line_id", existing, table.id)
    )


def _remap_foreign_key(lines: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    id_mapping = parents.select(
        F.col("imported_id").alias(column), F.col(column).alias("translated")
    )
    return (
        lines.join(id_mapping, column, "left")
        .drop(column)
        .withColumnRenamed("translated", column)
    )


def _reject_where(lines: DataFrame, condition: Column, rule: str) -> DataFrame:
    return lines.withColumn("outcome", F.coalesce("outcome", F.when(condition, rule)))


def _reject_overweight(lines: DataFrame, existing: DataFrame) -> DataFrame:
    """Reject all new categories of a course if its new and existing weights total over 100."""
    combined = (
        lines.filter(F.isnull("outcome")).select(*existing.columns).union(existing)
    )
    with_totals = join_summary(lines, course_totals(combined), "course_id", "left")
    return _reject_where(
        with_totals, F.col("total_weight") > FULL_WEIGHT, "weights_over_100"
    )
