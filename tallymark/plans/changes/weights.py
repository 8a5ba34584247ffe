"""Jobs that update categories and their weights.

Flat-profile stores do not cap a course's total weight, so ``weights_over_100`` never applies there.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymark.functions.amounts import Amount
from tallymark.model import CATEGORIES, CATEGORY_EDITS, FLAT, WEIGHT_CHANGES
from tallymark.operators import category_edits, gate, weights
from tallymark.operators.ordering import assign_missing_ids
from tallymark.operators.skew import join_summary
from tallymark.plans.bookkeeping import (
    log_decisions,
    read_pending_rows,
    report_counts,
    filter_unprocessed,
)
from tallymark.sources.scratch import materialize
from tallymark.sources.store import Store, Transaction
from tallymark.sources.tables import read_table

STAGED_WEIGHTS = "staged_weights"


def _read_changes(
    spark: SparkSession, data_dir: str, course_id: int | None
) -> DataFrame:
    changes = read_table(spark, data_dir, WEIGHT_CHANGES)
    return (
        changes
        if course_id is None
        else changes.filter(F.col("course_id") == course_id)
    )


def write_categories(tx: Transaction, categories: DataFrame) -> DataFrame:
    """Overwrite the categories table, report the ``changed`` count, and return the written rows."""
    written = tx.replace("categories", categories).result()
    report_counts(tx, written, rows_changed=F.col("changed"))
    return written


def _write_staging(tx: Transaction, changes: DataFrame) -> DataFrame:
    staging = materialize(weights.stage(changes))
    tx.replace(STAGED_WEIGHTS, weights.staged_rows(staging))
    return staging


def write_reweighting(tx: Transaction, changes: DataFrame) -> DataFrame:
    """Stage, preview and validate the weight proposals, then write the accepted weights."""
    categories = tx.store.book().categories
    tx.replace("weight_preview", weights.preview_proposals(changes))
    staging = _write_staging(tx, changes)
    decisions = weights.validate_proposals(staging, categories)
    tx.replace(
        "refused_weight_proposals", decisions.filter(F.col("outcome") != "applied")
    )
    return write_categories(
        tx, weights.replace_weightings(categories, staging, decisions)
    )


def _write_updates(tx: Transaction, updates: DataFrame, max_total: float) -> DataFrame:
    decisions = weights.vet_updates(updates, max_total)
    tx.replace(
        "refused_weight_updates", decisions.filter(F.col("outcome") != "applied")
    )
    return write_categories(tx, weights.apply_updates(updates, decisions))


def _commit_updates(store: Store, step: str, updates: DataFrame) -> DataFrame:
    with store.transaction(step) as tx:
        updated = _write_updates(tx, updates, store.book().profile.max_total_weight)
    return updated.select("category_id", "course_id", "weight_percentage", "outcome")


def write_weights_by_name(
    tx: Transaction,
    course_id: int | None = None,
    new_weights: Mapping[str, Amount] = weights.STANDARD_WEIGHTS,
) -> DataFrame:
    """Write weights by category name, validating totals only if the store is explicitly strict."""
    updates = weights.propose_weights_by_name(
        tx.store.book().categories, new_weights, course_id
    )
    return _write_updates(tx, updates, (tx.store.profile or FLAT).max_total_weight)


def write_category_edits(tx: Transaction, edits: DataFrame) -> None:
    """Apply unprocessed edits of all kinds in a single sequence and quarantine rejected ones."""
    book = tx.store.book()
    validated = category_edits.validate_edits(
        filter_unprocessed(tx.store, "category_edit", edits), book
    )
    accepted = log_decisions(tx, "category_edit", validated)
    edited = category_edits.apply_category_edits(book.categories, accepted)
    write_categories(
        tx, assign_missing_ids(edited, "added_by", book.categories, "category_id")
    )


def stage_weights(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Overwrite ``staged_weights`` with complete, in-range rows, keeping the first per category.

    The table is also registered as a view. Returns every proposed row with its outcome.
    """
    store = Store(spark, store_dir, source=data_dir)
    with store.transaction("stage_weights") as tx:
        staging = _write_staging(tx, read_table(spark, data_dir, WEIGHT_CHANGES))
    store.create_views(STAGED_WEIGHTS)
    return staging


def weight_preview(
    spark: SparkSession, data_dir: str, course_id: int | None = None
) -> DataFrame:
    """Return the row count and total proposed weight per course, without enforcing any rules."""
    return weights.preview_proposals(_read_changes(spark, data_dir, course_id))


def reweight_courses(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    course_id: int | None = None,
) -> DataFrame:
    """Replace all weights of each course whose proposal is valid and totals 100.

    Categories omitted from a proposal are set to 0, and ids from other courses are ignored. Returns
    all resulting categories with their course's outcome: ``applied``, ``untouched``, ``bad_rows``
    or ``weights_not_100``. Rejected proposals, including those for unknown courses, are written to
    ``refused_weight_proposals``.
    """
    store = Store(spark, store_dir, source=data_dir)
    with store.transaction("reweight_courses") as tx:
        categories = write_reweighting(tx, _read_changes(spark, data_dir, course_id))
    return categories.select(*CATEGORIES.columns, "outcome")


def update_weights(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    course_id: int | None = None,
) -> DataFrame:
    """Update only the listed weights, rejecting courses whose total would exceed 100.

    Returns all resulting categories. Rejected courses are written to ``refused_weight_updates``.
    """
    store = Store(spark, store_dir, source=data_dir)
    changes = _read_changes(spark, data_dir, course_id)
    updates = weights.propose_weight_updates(store.book().categories, changes)
    return _commit_updates(store, "update_weights", updates)


def set_weights(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    weight: Amount = 0,
    course_id: int | None = None,
    category_id: int | None = None,
) -> DataFrame:
    """Set one category, or all in a course, to ``weight`` unless the total would exceed 100.

    If neither id is given, targets the courses whose ``weight_changes`` proposal would be accepted,
    freeing up weight to redistribute one edit at a time. The output matches ``update_weights``.
    """
    store = Store(spark, store_dir, source=data_dir)
    categories = store.book().categories
    if category_id is not None:
        is_target = F.col("category_id") == category_id
    elif course_id is not None:
        is_target = F.col("course_id") == course_id
    else:
        staging = weights.stage(read_table(spark, data_dir, WEIGHT_CHANGES))
        valid_proposals = weights.validate_proposals(staging, categories).filter(
            "outcome = 'applied'"
        )
        categories = join_summary(
            categories, valid_proposals.drop("outcome"), "course_id", "left"
        )
        is_target = F.isnotnull("proposed_total")
    return _commit_updates(
        store,
        "set_weights",
        weights.propose_constant_weight(categories, is_target, weight),
    )


def reweight_by_name(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    course_id: int | None = None,
    new_weights: Mapping[str, Amount] = weights.STANDARD_WEIGHTS,
) -> DataFrame:
    """Set weights by category name, as flat-profile schools do.

    Returns all resulting categories with their course total to expose anomalies. Only strict stores
    validate totals, rejecting courses that would exceed 100 into ``refused_weight_updates``.
    """
    store = Store(spark, store_dir, source=data_dir)
    with store.transaction("reweight_by_name") as tx:
        categories = write_weights_by_name(tx, course_id, new_weights)
    return join_summary(categories, gate.course_totals(categories), "course_id").select(
        *CATEGORIES.columns, "changed", F.col("total_weight").alias("course_total")
    )


def set_course_weights(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Set every category in a course to the weight from its latest valid ``set_all`` edit.

    Returns all resulting categories. Invalid edits are written to ``course_weight_quarantine``.
    """
    store = Store(spark, store_dir, source=data_dir)
    categories = store.book().categories
    edits = filter_unprocessed(
        store, "course_weight", read_table(spark, data_dir, CATEGORY_EDITS)
    )
    with store.transaction("set_course_weights") as tx:
        validated = weights.validate_set_all_edits(
            edits, categories, store.book().profile.max_total_weight
        )
        accepted = log_decisions(tx, "course_weight", validated, passing=["usable"])
        updated = write_categories(
            tx, weights.apply_latest_weights(categories, accepted, "course_id")
        )
    return updated.select("category_id", "course_id", "weight_percentage", "changed")


def add_categories(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    row: Mapping[str, object] | None = None,
) -> DataFrame:
    """Append new categories in order, rejecting duplicate names and totals above 100.

    Returns each ``insert`` edit with its new id, if any, and the first matching outcome:
    ``null_value``, ``bad_type``, ``orphan``, ``weights_over_100``, ``out_of_range``,
    ``duplicate_key`` or ``accepted``. Rejected edits do not count towards the total or reserve a
    name, and are written to ``category_insert_quarantine``.

    Pass ``row`` with ``course_id``, ``category_name`` and ``weight_percentage`` to submit a single
    category instead of reading the queue.
    """
    store = Store(spark, store_dir, source=data_dir)
    edits = read_pending_rows(
        store, "category_insert", data_dir, CATEGORY_EDITS, row, kind="insert"
    )
    with store.transaction("add_categories") as tx:
        validated = category_edits.validate_inserts(edits, store.book())
        accepted = log_decisions(tx, "category_insert", validated)
        tx.append("categories", accepted.select(*CATEGORIES.columns))
        report_counts(tx, accepted, rows_inserted=F.lit(True))
    log = store.read("category_insert_log")
    return log.select("edit_id", "course_id", "outcome", "category_id")


def update_categories(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply weight updates sequentially, rejecting course changes and totals above 100.

    Returns each ``update`` edit with the running course total and the first matching outcome:
    ``no_such_category``, ``null_value``, ``category_moved``, ``weights_over_100``,
    ``out_of_range`` or ``accepted``. Rejected edits are written to ``category_update_quarantine``.
    """
    store = Store(spark, store_dir, source=data_dir)
    categories = store.book().categories
    edits = filter_unprocessed(
        store, "category_update", read_table(spark, data_dir, CATEGORY_EDITS)
    )
    with store.transaction("update_categories") as tx:
        validated = category_edits.validate_updates(edits, store.book())
        accepted = log_decisions(tx, "category_update", validated)
        write_categories(
            tx, weights.apply_latest_weights(categories, accepted, "category_id")
        )
    log = store.read("category_update_log")
    return log.select("edit_id", "category_id", "outcome", "course_total")
