"""Jobs that curve stored scores by adding points, applying each curve exactly once.

Adding points is not idempotent, so the store tracks each curve by its settings and ``run_id``.
Repeating a call is a no-op. To intentionally reapply a curve, pass a new ``run_id``.

If the store has a profile and a fixed cap would let a score violate its rules, the entire
assignment is skipped and recorded in ``refused_curves``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymark.book import Book
from tallymark.functions.amounts import Amount
from tallymark.model import CURVE_REQUESTS, FLAT_CAP
from tallymark.operators import curve_queue, curves
from tallymark.operators.curves import DEFAULT_NAME_FILTER, DEFAULT_POINTS, Curve
from tallymark.operators.entries import SCORE_KEY
from tallymark.operators.frames import flag_matches, upsert_materialized_rows
from tallymark.plans.bookkeeping import (
    log_decisions,
    report_counts,
    run_once,
    filter_unprocessed,
)
from tallymark.sources.store import Store, Transaction, read_book
from tallymark.sources.tables import read_table

REJECTED_CURVES = "refused_curves"
_SCORE_IDS = ["score_id", "assignment_id", "student_id"]


def _read_book_with_lineage(store: Store) -> Book:
    """Read the book with score lineage, so a redelivered entry cannot overwrite a curved score."""
    return store.book().replace(scores=store.read("scores", traced=True))


def write_curve(
    tx: Transaction,
    curve: Curve,
    assignment_id: int | None = None,
    course_id: int | None = None,
) -> None:
    """Write the curved scores, recording the step in ``curved_by`` for those that changed."""
    book = _read_book_with_lineage(tx.store).only(
        course_id=course_id, assignment_id=assignment_id
    )
    rejected_assignments = None
    if tx.store.profile and curve.cap is not None:
        rejections = curves.find_rejected_assignments(book, curve).withColumn(
            "step", F.lit(tx.step)
        )
        rejected_assignments = tx.append(REJECTED_CURVES, rejections).result()
    curved_by = F.when(F.col("changed"), tx.step).otherwise(F.col("curved_by"))
    curved = curves.apply_curve(book, curve, rejected_assignments).withColumn(
        "curved_by", curved_by
    )
    if assignment_id is None and course_id is None:
        write_future = tx.replace("scores", curved)
    else:
        write_future = tx.merge(
            "scores", curved.filter("changed"), ["assignment_id", "student_id"]
        )
    report_counts(tx, write_future.result(), rows_changed=F.col("changed"))


def _apply_curve_once(
    store: Store, curve: Curve, assignment_id: int | None, run_id: str
) -> DataFrame:
    scope = (
        "all assignments" if assignment_id is None else f"assignment {assignment_id}"
    )
    step = f"curve {run_id}: {curve} on {scope}"
    run_once(store, step, lambda tx: write_curve(tx, curve, assignment_id))

    scores = store.read("scores", traced=True)
    is_changed = F.col("curved_by").eqNullSafe(step).alias("changed")
    if curve.name_contains is None:
        return scores.select(*_SCORE_IDS, "score", is_changed)
    with_names = scores.join(store.book().students, "student_id")
    return with_names.select(*_SCORE_IDS, "last_name", "score", is_changed)


def curve_scores(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    assignment_id: int | None = None,
    points: Amount = DEFAULT_POINTS,
    run_id: str = "first",
) -> DataFrame:
    """Add points to every score, capped at its assignment's maximum, and return all scores."""
    store = Store(spark, store_dir, source=data_dir)
    return _apply_curve_once(store, Curve(points), assignment_id, run_id)


def curve_scores_by_name(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    assignment_id: int | None = None,
    points: Amount = DEFAULT_POINTS,
    name_contains: str = DEFAULT_NAME_FILTER,
    run_id: str = "first",
) -> DataFrame:
    """Add points, up to the maximum, for students whose last name contains ``name_contains``."""
    store = Store(spark, store_dir, source=data_dir)
    return _apply_curve_once(store, Curve(points, name_contains), assignment_id, run_id)


def curve_scores_fixed_cap(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    assignment_id: int | None = None,
    points: Amount = DEFAULT_POINTS,
    cap: Amount = FLAT_CAP,
    run_id: str = "first",
) -> DataFrame:
    """Add points to every score, up to a fixed cap, as flat-profile schools do."""
    store = Store(spark, store_dir, source=data_dir)
    return _apply_curve_once(store, Curve(points, cap=cap), assignment_id, run_id)


def curve_scores_by_name_fixed_cap(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    assignment_id: int | None = None,
    points: Amount = DEFAULT_POINTS,
    name_contains: str = DEFAULT_NAME_FILTER,
    cap: Amount = FLAT_CAP,
    run_id: str = "first",
) -> DataFrame:
    """Add points, up to a fixed cap, for students whose last name contains ``name_contains``."""
    store = Store(spark, store_dir, source=data_dir)
    return _apply_curve_once(
        store, Curve(points, name_contains, cap), assignment_id, run_id
    )


def rows_affected(
    spark: SparkSession,
    data_dir: str,
    points: Amount = DEFAULT_POINTS,
    name_contains: str = DEFAULT_NAME_FILTER,
) -> DataFrame:
    """Dry-run a curve for all students followed by a curve filtered by name.

    Returns the matched and changed row counts per assignment.
    """
    return curves.rows_affected(read_book(spark, data_dir), points, name_contains)


def write_curve_requests(tx: Transaction, queued: DataFrame) -> DataFrame:
    """Apply and log unprocessed curve requests, and return the scores they matched."""
    book = _read_book_with_lineage(tx.store)
    requests = filter_unprocessed(tx.store, "curve_request", queued)
    flagged = flag_matches(
        requests.distinct(), book.assignments.select("assignment_id"), "known"
    )
    outcome = (
        F.when(F.col("known"), "applied")
        .otherwise("no_such_assignment")
        .alias("outcome")
    )
    validated = flagged.select(*requests.columns, outcome)
    applied = log_decisions(tx, "curve_request", validated, passing=["applied"])
    matched_scores = tx.merge(
        "scores", curve_queue.apply_queue(book, applied), SCORE_KEY
    ).result()
    report_counts(
        tx, matched_scores, rows_matched=F.lit(True), rows_changed=F.col("changed")
    )
    return matched_scores


def apply_curve_requests(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply queued curves in order, and return all scores with this run's match count in ``hits``.

    Each matching request adds its points and clamps the score to 0..max_points, so requests are
    cumulative. Requests are logged to ``curve_request_log`` in the same commit as the scores, so
    later runs process only new ones.
    """
    store = Store(spark, store_dir, source=data_dir)
    existing_scores = store.book().scores
    with store.transaction("apply_curve_requests") as tx:
        matched_scores = write_curve_requests(
            tx, read_table(spark, data_dir, CURVE_REQUESTS)
        )
    all_scores = upsert_materialized_rows(
        existing_scores, matched_scores, ["score_id"]
    ).fillna({"hits": 0, "changed": False})
    return all_scores.select(*_SCORE_IDS, "score", "hits", "changed")
