"""Validation of raw import lines against a profile's rules before they are loaded into a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymark.book import Book
from tallymark.functions.parsing import out_of_range, type_problem, parse_field
from tallymark.model import FULL_WEIGHT, ForeignKey, Profile, Table
from tallymark.operators.frames import any_of
from tallymark.operators.gate import course_totals
from tallymark.operators.raw_checks import select_table_lines
from tallymark.operators.repeats import with_first_occurrence
from tallymark.operators.skew import join_summary
from tallymark.sources.scratch import materialize


def validate_lines(
    import_rows: DataFrame, table: Table, profile: Profile, loaded: Book
) -> DataFrame:
    """Parse the table's lines and set ``fault`` to the first rule each violates, or null.

    ``loaded`` holds the accepted rows of the parent tables. Lines that reference a rejected
    parent are rejected as orphans.
    """
    lines = (
        select_table_lines(import_rows, table)
        .drop("target_table")
        .distinct()
        .select(
            "line_id",
            *[parse_field(field).alias(field.name) for field in table.fields],
            _row_level_violation(table).alias("fault"),
        )
    )
    columns = lines.columns
    for key in _minimal_foreign_keys(table):
        lines = _reject_orphans(lines, key, loaded.table(key.parent))
    if profile.cross_row_rules and table.name == "scores":
        lines = _reject_where(
            lines, F.col("score") > F.col("max_points"), "score_over_max"
        )
    lines = _reject_duplicates(materialize(lines.select(*columns)), table)
    if profile.cross_row_rules and table.name == "categories":
        lines = _reject_invalid_weight_totals(materialize(lines))
    return lines.select(*columns)


def _reject_where(lines: DataFrame, condition: Column, rule: str) -> DataFrame:
    return lines.withColumn("fault", F.coalesce("fault", F.when(condition, rule)))


def _row_level_violation(table: Table) -> Column:
    """Return a raw line's first null, type or range violation, checked in that order."""
    has_missing_value = any_of(
        F.isnull(field.name) for field in table.fields if field.required
    )
    type_errors = [type_problem(field) for field in table.fields]
    has_type_error = any_of(
        error.isNotNull() for error in type_errors if error is not None
    )
    is_out_of_range = any_of(
        out_of_range(field, parse_field(field))
        for field in table.fields
        if field.low is not None
    )
    return (
        F.when(has_missing_value, "null_value")
        .when(has_type_error, "bad_type")
        .when(is_out_of_range, "out_of_range")
    )


def _minimal_foreign_keys(table: Table) -> list[ForeignKey]:
    """Return the foreign keys not implied by a wider composite key.

    For example, a loaded category implies that its course is loaded.
    """
    keys = table.foreign_keys
    return [
        key
        for key in keys
        if not any(set(key.columns) < set(other.columns) for other in keys)
    ]


def _reject_orphans(lines: DataFrame, key: ForeignKey, parents: DataFrame) -> DataFrame:
    """Reject lines with no matching parent. The parent's columns are kept for later checks."""
    joined = lines.join(
        parents.withColumn("has_parent", F.lit(True)), list(key.columns), "left"
    )
    return _reject_where(joined, F.isnull("has_parent"), "orphan").drop("has_parent")


def _reject_duplicates(lines: DataFrame, table: Table) -> DataFrame:
    """Reject lines that duplicate the id or unique key of an earlier, otherwise valid line."""
    valid_lines = lines.filter(F.isnull("fault"))
    for key in ([table.id], table.unique_key):
        with_first_line = with_first_occurrence(
            lines, key, "line_id", holders=valid_lines
        )
        is_duplicate = F.col("line_id") > F.col("first_holder")
        lines = _reject_where(with_first_line, is_duplicate, "duplicate_key").drop(
            "first_holder"
        )
    return lines


def _reject_invalid_weight_totals(lines: DataFrame) -> DataFrame:
    totals = course_totals(lines.filter(F.isnull("fault")))
    joined = join_summary(lines, totals, "course_id", "left")
    return _reject_where(
        joined, F.col("total_weight") != FULL_WEIGHT, "weights_not_100"
    )
