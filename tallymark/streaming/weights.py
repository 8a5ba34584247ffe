"""Streaming job that updates each course's gate status from category edits."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymark.book import Book
from tallymark.model import CATEGORIES, CATEGORY_EDITS
from tallymark.operators.category_edits import apply_category_edits, validate_edits
from tallymark.operators.frames import upsert_rows
from tallymark.operators.gate import gate_status, get_totals_for_courses
from tallymark.sources.scratch import materialize
from tallymark.sources.store import Store, Transaction
from tallymark.streaming.runner import Batch, Feed, follow

COURSE_GATES = "course_gates"
_EDITED_CATEGORIES = "course_gates_categories"
_EDIT_LOG = "course_gates_edits"

TableWriter = Callable[[str, DataFrame], Future[DataFrame]]


def _initial_progress(courses: DataFrame) -> DataFrame:
    return courses.selectExpr(
        "course_id", "0L AS edits_accepted", "bigint(NULL) AS last_edit_id"
    )


def _save_state(write: TableWriter, progress: DataFrame, categories: DataFrame) -> None:
    """Write the categories, weight totals and last edit id for the courses in ``progress``."""
    saved_df = write(
        _EDITED_CATEGORIES, categories.select(*CATEGORIES.columns)
    ).result()
    gates = get_totals_for_courses(progress.select("course_id"), saved_df).join(
        progress, "course_id"
    )
    write(COURSE_GATES, gates.withColumn("gate", gate_status()))


def _apply_edits(write: TableWriter, book: Book, edits: DataFrame) -> None:
    """Validate ``edits``, apply the accepted ones to ``book.categories`` and save the state.

    ``book.courses`` must hold each course's previous ``edits_accepted`` and ``last_edit_id``.
    """
    validated = materialize(validate_edits(edits, book))
    is_accepted = F.col("outcome") == "accepted"
    edit_stats = validated.groupBy("course_id").agg(
        F.count_if(is_accepted).alias("accepted"), F.max("edit_id").alias("reached")
    )
    progress = book.courses.join(edit_stats, "course_id", "left").select(
        "course_id",
        (F.col("edits_accepted") + F.zeroifnull("accepted")).alias("edits_accepted"),
        F.greatest("last_edit_id", "reached").alias("last_edit_id"),
    )
    _save_state(
        write,
        progress,
        apply_category_edits(book.categories, validated.filter(is_accepted)),
    )


def _build_gates(tx: Transaction) -> None:
    book = tx.store.book().replace(courses=_initial_progress(tx.store.book().courses))
    if tx.store.has(_EDIT_LOG):
        _apply_edits(tx.replace, book, tx.store.read(_EDIT_LOG))
    else:
        _save_state(tx.replace, book.courses, book.categories)


def _refresh_gates(tx: Transaction, batch: Batch) -> None:
    edits = tx.append(_EDIT_LOG, batch.first_deliveries(_EDIT_LOG)).result()
    courses = batch.related(COURSE_GATES, "course_id")
    categories = batch.related(_EDITED_CATEGORIES, "course_id")

    min_edit_ids = edits.groupBy("course_id").agg(F.min("edit_id").alias("earliest"))
    out_of_order = min_edit_ids.join(courses, "course_id").filter(
        "earliest < last_edit_id"
    )
    replay_ids = materialize(out_of_order.select("course_id"))
    if not replay_ids.isEmpty():
        base_categories, edit_history = (
            batch.related(table, "course_id").join(replay_ids, "course_id", "left_semi")
            for table in ("categories", _EDIT_LOG)
        )
        courses = upsert_rows(courses, _initial_progress(replay_ids), ["course_id"])
        categories = categories.join(replay_ids, "course_id", "left_anti").unionByName(
            base_categories
        )
        edits = edits.unionByName(edit_history)
    book = tx.store.book().replace(courses=courses, categories=categories)
    _apply_edits(partial(tx.merge, key=["course_id"]), book, edits)


def stream_weight_totals(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    feed: Feed = Feed(),
) -> DataFrame:
    """Maintain ``course_gates`` as if all category edits so far had been applied in id order.

    Each course is updated incrementally from its saved state. Only an out-of-order edit (one that
    arrives after a higher id) can change earlier outcomes, so it triggers a replay of that course's
    edit log.
    """
    store = Store(spark, store_dir, source=data_dir)
    if not store.is_current(COURSE_GATES, ["courses", "categories"]):
        with store.transaction(f"build {COURSE_GATES}") as tx:
            _build_gates(tx)
    follow(store, COURSE_GATES, CATEGORY_EDITS, data_dir, feed, _refresh_gates)
    return store.read(COURSE_GATES).drop("last_edit_id")
