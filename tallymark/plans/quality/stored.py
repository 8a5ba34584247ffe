"""Checks on the stored tables. Each returns an empty DataFrame if the tables are valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymark.model import ASSIGNMENT_REQUESTS, SCORE_ENTRIES
from tallymark.operators import audits, gate
from tallymark.sources.store import Store, Transaction, read_book
from tallymark.sources.tables import read_table


def check_weight_totals(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    stop_on_failure: bool = False,
) -> DataFrame:
    """Return stored or requested courses that have no categories or whose weights do not total 100.

    If ``stop_on_failure`` is set, any such course raises ``WeightGateError`` to prevent downstream
    steps from running.
    """
    book = read_book(spark, data_dir, store_dir)
    requested = (
        read_table(spark, data_dir, ASSIGNMENT_REQUESTS).select("course_id").dropna()
    )
    courses = book.courses.select("course_id").union(requested).distinct()
    failures = gate.gate_failures(courses, book.categories)
    if stop_on_failure:
        gate.raise_on_failures(failures)
    return failures


def check_flat_profile(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return assignments, scores and score entries that violate the flat profile's rules."""
    entries = read_table(spark, data_dir, SCORE_ENTRIES)
    return audits.flat_violations(read_book(spark, data_dir, store_dir), entries)


def write_audit(tx: Transaction) -> DataFrame:
    """Write ``violations`` and ``violation_counts``, and return the violations."""
    violations = tx.replace(
        "violations", audits.strict_violations(tx.store.book())
    ).result()
    counts = violations.groupBy("table_name", "rule").agg(
        F.count("*").alias("violations")
    )
    tx.replace("violation_counts", counts)
    return violations


def audit_stored_tables(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write strict-profile violations to ``violations``, with totals in ``violation_counts``."""
    with Store(spark, store_dir, source=data_dir).transaction(
        "audit_stored_tables"
    ) as tx:
        return write_audit(tx)
