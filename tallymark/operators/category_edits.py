"""Validate and apply category edits one by one, in order.

Under the strict profile, no edit may take a course's total weight above 100.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymark.book import Book
from tallymark.functions.amounts import to_cents, from_cents
from tallymark.functions.parsing import out_of_range, too_long
from tallymark.functions.text import with_collation
from tallymark.model import CATEGORIES
from tallymark.operators.edit_replay import replay_edits
from tallymark.operators.frames import any_of, union_all
from tallymark.operators.gate import course_totals, get_totals_for_courses
from tallymark.operators.ordering import assign_ids
from tallymark.operators.skew import join_summary
from tallymark.sources.scratch import materialize


def _filter_by_kind(edits: DataFrame, kind: str) -> DataFrame:
    return edits.filter(F.col("kind") == kind).distinct()


def _insert_violation() -> Column:
    has_nulls = any_of(F.isnull(name) for name in CATEGORIES.columns[1:])
    name_too_long = too_long(CATEGORIES.field("category_name"))
    return F.when(has_nulls, "null_value").when(name_too_long, "bad_type")


def _to_replay_edits(edits: DataFrame, **overrides: Column) -> DataFrame:
    """Project edits to the ``replay_edits`` input schema, excluding the course totals."""
    defaults = {
        "course_id": F.col("course_id"),
        "target": F.lit(0),
        "weight": F.coalesce(to_cents("weight_percentage"), F.lit(0)),
        "eligible": F.lit(True),
        "held": F.lit(0),
    }
    columns = [column.alias(name) for name, column in (defaults | overrides).items()]
    return edits.select("edit_id", "kind", *columns)


def _prepare_inserts(inserts: DataFrame, categories: DataFrame) -> DataFrame:
    """Prepare inserts for replay, identifying each collated name by the id of its first edit."""
    key = ["course_id", "name_key"]
    name_key = with_collation("category_name").alias("name_key")
    valid_inserts = inserts.filter(_insert_violation().isNull()).select("*", name_key)
    name_ids = (
        valid_inserts.select(*key, "edit_id")
        .unionByName(categories.select("course_id", name_key), allowMissingColumns=True)
        .groupBy(*key)
        .agg(
            F.min("edit_id").alias("name_id"),
            F.some(F.isnull("edit_id")).alias("is_stored"),
        )
        .filter(F.isnotnull("name_id"))
    )
    joined = join_summary(valid_inserts, name_ids, key)
    return _to_replay_edits(
        joined, target=F.col("name_id"), held=F.col("is_stored").cast("bigint")
    )


def _prepare_updates(updates: DataFrame, categories: DataFrame) -> DataFrame:
    """Prepare updates for replay under their category's course, even if they specify another."""
    existing = categories.select(
        "category_id",
        F.col("course_id").alias("own_course"),
        to_cents("weight_percentage").alias("stored_weight"),
    )
    return _to_replay_edits(
        updates.join(existing, "category_id"),
        course_id=F.col("own_course"),
        target=F.col("category_id"),
        eligible=F.equal_null("course_id", "own_course")
        & F.isnotnull("weight_percentage"),
        held=F.col("stored_weight"),
    )


def _replay_course_edits(edits: DataFrame, totals: DataFrame, book: Book) -> DataFrame:
    """Replay edits for the courses in ``totals``; ``too_heavy`` flags those over the weight limit."""
    initial_state = totals.select(
        "course_id",
        to_cents("total_weight").alias("total"),
        F.col("category_count").alias("size"),
    )
    max_total_cents = book.profile.max_total_weight * 100
    replayed = replay_edits(
        join_summary(edits, initial_state, "course_id"), max_total_cents
    )
    return replayed.withColumn("too_heavy", F.col("projected") > max_total_cents)


def _weight_out_of_range() -> Column:
    return out_of_range(CATEGORIES.field("weight_percentage"))


def validate_inserts(edits: DataFrame, book: Book) -> DataFrame:
    """Return each ``insert`` edit with its ``outcome`` and, if accepted, a new ``category_id``."""
    inserts = _filter_by_kind(edits, "insert").drop("category_id")
    totals = get_totals_for_courses(book.courses.select("course_id"), book.categories)
    replayed = _replay_course_edits(
        _prepare_inserts(inserts, book.categories), totals, book
    )
    decisions = materialize(replayed.select("edit_id", "too_heavy", "accepted"))
    new_ids = assign_ids(
        decisions.filter("accepted").select("edit_id"),
        "edit_id",
        book.categories,
        "category_id",
    )
    outcome = (
        _insert_violation()
        .when(F.isnull("accepted"), "orphan")
        .when(F.col("too_heavy"), "weights_over_100")
        .when(_weight_out_of_range(), "out_of_range")
        .when(~F.col("accepted"), "duplicate_key")
        .otherwise("accepted")
    )
    validated = inserts.join(decisions, "edit_id", "left").join(
        new_ids, "edit_id", "left"
    )
    return validated.select(*edits.columns, outcome.alias("outcome"))


def validate_updates(edits: DataFrame, book: Book) -> DataFrame:
    """Return each ``update`` edit with its ``outcome`` and the ``course_total`` right after it."""
    updates = _filter_by_kind(edits, "update")
    prepared = _prepare_updates(updates, book.categories)
    replayed = _replay_course_edits(prepared, course_totals(book.categories), book)
    decisions = replayed.select(
        "edit_id", "eligible", "too_heavy", "accepted", "total_after"
    )
    outcome = (
        F.when(F.isnull("accepted"), "no_such_category")
        .when(F.isnull("course_id") | F.isnull("weight_percentage"), "null_value")
        .when(~F.col("eligible"), "category_moved")
        .when(F.col("too_heavy"), "weights_over_100")
        .when(~F.col("accepted"), "out_of_range")
        .otherwise("accepted")
    )
    return updates.join(decisions, "edit_id", "left").select(
        *edits.columns,
        outcome.alias("outcome"),
        from_cents(F.col("total_after")).alias("course_total"),
    )


def validate_edits(edits: DataFrame, book: Book) -> DataFrame:
    """Return each edit with its ``outcome`` when all three kinds are replayed in one sequence."""
    prepared = union_all(
        [
            _prepare_inserts(_filter_by_kind(edits, "insert"), book.categories),
            _prepare_updates(_filter_by_kind(edits, "update"), book.categories),
            _to_replay_edits(
                _filter_by_kind(edits, "set_all").filter(
                    F.isnotnull("weight_percentage")
                )
            ),
        ]
    )
    totals = get_totals_for_courses(book.courses.select("course_id"), book.categories)
    decisions = _replay_course_edits(prepared, totals, book).select(
        "edit_id", "eligible", "too_heavy", "accepted"
    )
    kind = F.col("kind")
    outcome = (
        F.when(F.col("accepted"), "accepted")
        .when(~kind.isin("insert", "update", "set_all"), "unknown_kind")
        .when(F.isnull("course_id") | F.isnull("weight_percentage"), "null_value")
        .when((kind == "insert") & _insert_violation().isNotNull(), _insert_violation())
        .when(F.isnull("accepted") & (kind == "update"), "no_such_category")
        .when(F.isnull("accepted"), "orphan")
        .when(~F.col("eligible"), "category_moved")
        .when(F.col("too_heavy"), "weights_over_100")
        .when(_weight_out_of_range(), "out_of_range")
        .when(kind == "insert", "duplicate_key")
        .otherwise("no_categories")
    )
    validated = edits.distinct().join(decisions, "edit_id", "left")
    return validated.select(*edits.columns, outcome.alias("outcome"))


def apply_category_edits(categories: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return all categories with accepted edits applied. New rows have ``added_by`` but no id yet."""
    versioned_weight = F.struct("edit_id", "weight_percentage")

    def get_latest_edits(kind: str, key: str) -> DataFrame:
        return (
            accepted.filter(F.col("kind") == kind)
            .groupBy(key)
            .agg(F.max(versioned_weight).alias(kind))
        )

    inserted = accepted.filter("kind = 'insert'").select(
        "course_id", "category_name", versioned_weight.alias("insert")
    )
    updated = categories.join(
        get_latest_edits("update", "category_id"), "category_id", "left"
    )
    combined = updated.unionByName(inserted, allowMissingColumns=True)
    latest_weight = F.greatest("insert", "update", "set_all")["weight_percentage"]
    weight = F.coalesce(latest_weight, "weight_percentage")
    return join_summary(
        combined, get_latest_edits("set_all", "course_id"), "course_id", "left"
    ).select(
        *CATEGORIES.columns[:-1],
        weight.alias("weight_percentage"),
        F.col("insert.edit_id").alias("added_by"),
        (~weight.eqNullSafe(F.col("weight_percentage"))).alias("changed"),
    )
