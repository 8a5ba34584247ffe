"""Jobs that insert, update and upsert scores."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymark.book import Book
from tallymark.model import SCORE_ENTRIES, SCORES, STRICT
from tallymark.operators import audits, entries, grading
from tallymark.operators.entries import APPLIED_UPDATES, ENTRY_ORDER, SCORE_KEY
from tallymark.operators.frames import upsert_materialized_rows
from tallymark.operators.grading import GRADE_INPUTS, GRADE_KEY
from tallymark.operators.skew import deduplicate_deliveries
from tallymark.plans.bookkeeping import (
    rebuild_if_stale,
    log_decisions,
    read_pending_rows,
    report_counts,
    filter_unprocessed,
)
from tallymark.sources.store import Store, Transaction, read_book
from tallymark.sources.tables import read_table

GRADES = "grades"


def _read_pending_entries(
    store: Store, data_dir: str, kind: str, row: Mapping[str, object] | None
) -> DataFrame:
    timestamps = dict.fromkeys(["entered_at", "received_at"], datetime.now(UTC))
    return read_pending_rows(
        store, f"score_{kind}", data_dir, SCORE_ENTRIES, row, kind=kind, **timestamps
    )


def _read_pruned_book(store: Store, incoming: DataFrame) -> Book:
    """Read the book with score lineage, pruned to the rows referenced by the incoming entries."""
    book_with_lineage = store.book().replace(scores=store.read("scores", traced=True))
    return entries.prune_book(book_with_lineage, incoming)


def _write_upserts(
    tx: Transaction, latest_entries: DataFrame, scores_with_lineage: DataFrame
) -> DataFrame:
    upserts = entries.build_score_upserts(
        latest_entries, scores_with_lineage, ids=tx.store.read("scores")
    )
    merged = tx.merge("scores", upserts, SCORE_KEY).result()
    status = F.col("status")
    report_counts(
        tx, merged, rows_inserted=status == "inserted", rows_changed=status == "changed"
    )
    return merged


def add_scores(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    row: Mapping[str, object] | None = None,
) -> DataFrame:
    """Insert scores that are in range, belong to enrolled students and do not already exist.

    Returns every ``insert`` entry with its new id, if any, and the first applicable outcome:
    ``null_value``, ``score_course_mismatch``, ``score_over_max``, ``out_of_range``,
    ``not_enrolled``, ``duplicate_key`` or ``accepted``. If a score has several valid entries, the
    earliest is kept. Rejected entries go to ``score_insert_quarantine``. A flat-profile store
    requires only an existing student and assignment and a score within 0..100.

    Pass ``row`` to submit a single score instead of reading the queue. It takes ``assignment_id``,
    ``student_id``, ``course_id`` and ``score``.
    """
    store = Store(spark, store_dir, source=data_dir)
    pending = _read_pending_entries(store, data_dir, "insert", row)
    with store.transaction("add_scores") as tx:
        accepted = log_decisions(
            tx, "score_insert", entries.validate_inserts(pending, store.book())
        )
        tx.append("scores", accepted.select(*SCORES.columns, *ENTRY_ORDER))
        report_counts(tx, accepted, rows_inserted=F.lit(True))
    insert_log = store.read("score_insert_log")
    return insert_log.select(
        "entry_id", "assignment_id", "student_id", "outcome", "score_id"
    )


def update_scores(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    row: Mapping[str, object] | None = None,
) -> DataFrame:
    """Apply corrections to stored scores in the order they were entered.

    Returns every ``update`` entry with the previous score and its outcome: ``changed``,
    ``unchanged``, ``no_such_score`` or a violated rule as in ``add_scores``. Ordering is preserved
    across runs, so a late-arriving correction never overwrites a newer one. Rejected entries go to
    ``score_update_quarantine``. Pass ``row`` to submit a single correction, as in ``add_scores``.
    """
    store = Store(spark, store_dir, source=data_dir)
    pending = _read_pending_entries(store, data_dir, "update", row)
    update_log = (
        store.read("score_update_log") if store.has("score_update_log") else None
    )
    with store.transaction("update_scores") as tx:
        validated = entries.validate_updates(pending, store.book(), update_log)
        applied = log_decisions(
            tx, "score_update", validated, APPLIED_UPDATES, revise_by=["entry_id"]
        )
        latest_entries = entries.get_latest_entries(
            applied.select(*SCORES.columns, *ENTRY_ORDER)
        )
        corrections = entries.resolve_score_changes(
            latest_entries, _read_pruned_book(store, applied).scores
        )
        corrected = tx.merge("scores", corrections, SCORE_KEY).result()
        report_counts(tx, corrected, rows_changed=F.col("status") == "changed")
    return store.read("score_update_log").select(
        "entry_id", "outcome", "score_id", "score_before"
    )


def write_entries_in_order(tx: Transaction, queued: DataFrame) -> None:
    """Apply new entries in order: inserts add missing scores and updates overwrite existing ones."""
    pending = filter_unprocessed(tx.store, "score_entry", queued)
    accepted = log_decisions(
        tx, "score_entry", entries.validate_in_order(pending, tx.store.book())
    )
    latest_entries = entries.get_latest_entries(
        accepted.select(*SCORES.columns[1:], *ENTRY_ORDER)
    )
    _write_upserts(tx, latest_entries, _read_pruned_book(tx.store, accepted).scores)


def merge_entries(tx: Transaction, data_dir: str) -> DataFrame:
    """Upsert the latest valid entry per score key, and return the merged rows with ``status``."""
    incoming = read_table(tx.store.spark, data_dir, SCORE_ENTRIES)
    pruned_book = _read_pruned_book(tx.store, incoming)
    validated = entries.check_entry_rules(incoming, pruned_book)
    invalid = validated.filter(F.isnotnull("fault")).withColumnRenamed("fault", "rule")
    tx.merge(
        "score_upsert_quarantine",
        deduplicate_deliveries(invalid, "entry_id"),
        ["entry_id"],
    )
    return _write_upserts(
        tx,
        entries.get_latest_entries(entries.select_valid_entries(validated)),
        pruned_book.scores,
    )


def upsert_scores(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert scores from the latest valid entry per student and assignment, regardless of kind.

    An entry is valid if its assignment belongs to its course, its student is enrolled in that
    course and its score is within 0..max_points. Returns all scores with their status for this run:
    ``inserted``, ``changed`` or ``unchanged``. Invalid entries go to ``score_upsert_quarantine``.
    """
    store = Store(spark, store_dir, source=data_dir)
    existing_scores = store.book().scores
    with store.transaction("upsert_scores") as tx:
        merged = merge_entries(tx, data_dir)
    all_scores = upsert_materialized_rows(existing_scores, merged, ["score_id"]).fillna(
        {"status": "unchanged"}
    )
    return all_scores.select(*SCORE_KEY, "score_id", "score", "status")


def regrade_changed_students(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge entries into the scores and incrementally refresh ``grades`` for affected students.

    The grade table is fully rebuilt first if it is missing or older than its inputs. Returns the
    affected students' old and new grades.
    """
    store = Store(spark, store_dir, source=data_dir)
    book = store.book()
    rebuild_if_stale(store, GRADES, GRADE_INPUTS, lambda: grading.course_grades(book))
    old_grades = store.read(GRADES).select(
        *GRADE_KEY, F.col("final_grade").alias("old_grade")
    )

    with store.transaction("regrade_changed_students") as tx:
        merged = merge_entries(tx, data_dir)
        updated_book = book.replace(scores=tx.read("scores"))
        affected_scores = grading.join_scores_to_assignments(
            book.replace(scores=merged)
        )
        new_grades = tx.merge(
            GRADES, grading.course_grades(updated_book, only=affected_scores), GRADE_KEY
        ).result()
    comparison = new_grades.join(old_grades, GRADE_KEY, "left")
    return comparison.select(
        *GRADE_KEY, "old_grade", F.col("final_grade").alias("new_grade")
    )


def score_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write ``score_history`` for appeals: every version of each score with its validity interval.

    The scores in ``data_dir`` are the initial versions, and valid entries supply the later ones.
    """
    store = Store(spark, store_dir, source=data_dir)
    incoming = read_table(spark, data_dir, SCORE_ENTRIES)
    with store.transaction("score_history") as tx:
        tx.replace(
            "score_history", entries.score_history(incoming, read_book(spark, data_dir))
        )
    return store.read("score_history")


def write_strict_scores(tx: Transaction) -> DataFrame:
    """Migrate the store to the strict profile, and return every score with its ``outcome``."""
    tx.profile = STRICT
    book = tx.store.book(traced=True)
    if not book.profile.cross_row_rules:
        tx.replace("assignments", book.assignments)
    is_rejected = F.col("outcome").isin("score_over_max", "not_enrolled")
    migrated = tx.sift(
        "scores", audits.validate_score_migration(book), ~is_rejected
    ).result()
    rejected = migrated.filter(is_rejected).withColumnRenamed("outcome", "rule")
    tx.append("score_migration_quarantine", rejected)
    return migrated.select(*SCORES.columns, "outcome")


def migrate_scores_to_strict(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rewrite the scores under the strict rules, taking each score's course from its assignment.

    Returns every score's outcome: ``kept``, ``filled`` or ``corrected`` for its course id, or
    ``score_over_max`` or ``not_enrolled`` if it was moved to ``score_migration_quarantine``. The
    store validates all subsequent changes against the strict rules.
    """
    with Store(spark, store_dir, source=data_dir).transaction(
        "migrate_scores_to_strict"
    ) as tx:
        return write_strict_scores(tx)
