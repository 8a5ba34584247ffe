"""Jobs that validate and insert new assignments."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymark.model import ASSIGNMENT_REQUESTS, ASSIGNMENTS, Profile
from tallymark.operators import assignment_requests, gate
from tallymark.plans.bookkeeping import log_decisions, read_pending_rows, report_counts
from tallymark.sources.store import Store, Transaction
from tallymark.sources.tables import read_table


def pending_requests(
    store: Store, data_dir: str, row: Mapping[str, object] | None = None
) -> DataFrame:
    return read_pending_rows(
        store, "assignment_request", data_dir, ASSIGNMENT_REQUESTS, row
    )


def write_assignments(tx: Transaction, pending: DataFrame, profile: Profile) -> None:
    """Append the requests that pass the profile's rules, keeping ``request_id`` for lineage."""
    validated = assignment_requests.validate_requests(pending, tx.store.book(), profile)
    accepted = log_decisions(tx, "assignment_request", validated)
    tx.append("assignments", accepted.select(*ASSIGNMENTS.columns, "request_id"))
    report_counts(tx, accepted, rows_inserted=F.lit(True))


def add_assignments(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    stop_on_failure: bool = False,
    row: Mapping[str, object] | None = None,
) -> DataFrame:
    """Add requested assignments to courses whose weights total 100, and return all assignments.

    A request needs a category in its course, a name unique within that course, positive points
    (default 100) and a valid or null date. New ids continue from the maximum stored id in request
    order. Rejected requests go to ``assignment_request_quarantine``. With ``stop_on_failure``, a
    request for a course that fails the weight gate raises ``WeightGateError`` before anything is
    written. A flat-profile store skips the gate but rejects assignments worth over 100 points.

    Pass ``row`` to submit a single assignment instead of reading the queue. It takes ``course_id``,
    ``category_id``, ``assignment_name`` and optionally ``max_points`` and ``due_date``.
    """
    store = Store(spark, store_dir, source=data_dir)
    book = store.book()
    pending = pending_requests(store, data_dir, row)
    if stop_on_failure and book.profile.cross_row_rules:
        course_ids = pending.select("course_id").dropna().distinct()
        gate.raise_on_failures(gate.gate_failures(course_ids, book.categories))
    with store.transaction("add_assignments") as tx:
        write_assignments(tx, pending, book.profile)
    return store.read("assignments", traced=True)


def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each assignment request as it would be stored, with defaults for missing values."""
    requests = read_table(spark, data_dir, ASSIGNMENT_REQUESTS).distinct()
    return assignment_requests.apply_defaults(requests)
