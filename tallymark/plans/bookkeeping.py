"""Shared helpers for write jobs: skipping processed requests, quarantining and reporting."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymark.model import Table
from tallymark.operators import gate
from tallymark.sources.store import Store, Transaction
from tallymark.sources.tables import read_table

RUN_REPORT = "run_report"
GATE_FAILURES = "gate_failures"

_log = logging.getLogger(__name__)


def filter_unprocessed(store: Store, queue: str, requests: DataFrame) -> DataFrame:
    """Return the requests whose id (the first column) is not yet in the queue's log."""
    if not store.has(f"{queue}_log"):
        return requests
    return requests.join(store.read(f"{queue}_log"), requests.columns[0], "left_anti")


def read_pending_rows(
    store: Store,
    queue: str,
    data_dir: str,
    table: Table,
    row: Mapping[str, object] | None,
    **defaults: object,
) -> DataFrame:
    """Return an input table's unprocessed rows, or only the manually supplied ``row`` if given.

    A manual row gets a negative id below any in the queue's log, so it cannot cause a queued row
    to be skipped as already processed.
    """
    if row is None:
        return filter_unprocessed(
            store, queue, read_table(store.spark, data_dir, table)
        )
    if unknown_columns := row.keys() - set(table.columns[1:]):
        raise ValueError(
            f"A row of {table.name} cannot set: {', '.join(sorted(unknown_columns))}."
        )
    log_table = f"{queue}_log"
    min_id = (
        store.has(log_table) and store.read(log_table).agg(F.min(table.id)).first()[0]
    )
    values = defaults | dict(row) | {table.id: min(min_id or 0, 0) - 1}
    columns = [
        F.lit(values.get(field.name)).cast(field.type).alias(field.name)
        for field in table.fields
    ]
    return store.spark.range(1).select(*columns)


def run_once(store: Store, step: str, write: Callable[[Transaction], object]) -> None:
    """Run ``write`` in a transaction named ``step``, unless that step is already committed."""
    if not store.applied(step):
        with store.transaction(step) as tx:
            write(tx)


def rebuild_if_stale(
    store: Store, table: str, inputs: Sequence[str], build: Callable[[], DataFrame]
) -> None:
    """Fully rebuild a derived table if it is missing or older than any of its ``inputs``."""
    if not store.is_current(table, inputs):
        with store.transaction(f"build {table}") as tx:
            tx.replace(table, build())


def log_decisions(
    tx: Transaction,
    queue: str,
    validated: DataFrame,
    passing: Sequence[str] = ("accepted",),
    revise_by: Sequence[str] = (),
) -> DataFrame:
    """Write to ``<queue>_log`` and ``<queue>_quarantine``, and return the requests that passed.

    If ``revise_by`` is given, decisions are upserted on that key. A new log has no rows to update,
    so it is appended to directly, avoiding staging and a shuffle.
    """
    should_upsert = revise_by and tx.store.has(f"{queue}_log")
    write = partial(tx.merge, key=revise_by) if should_upsert else tx.append
    logged = write(f"{queue}_log", validated).result()
    is_accepted = F.col("outcome").isin(*passing)
    write(
        f"{queue}_quarantine",
        logged.filter(~is_accepted).withColumnRenamed("outcome", "rule"),
    )
    return logged.filter(is_accepted)


def report_counts(tx: Transaction, df: DataFrame, **measures: Column) -> None:
    """Append the row count for each named condition to ``run_report``, including zero counts."""
    counts = df.agg(
        *[F.count_if(condition).alias(name) for name, condition in measures.items()]
    )
    unpivoted = counts.unpivot([], list(measures), "measure", "row_count")
    version = F.lit(tx.store.version + 1).alias("version")
    tx.append(RUN_REPORT, unpivoted.select(version, F.lit(tx.step).alias("step"), "*"))


def report_gate(
    tx: Transaction, course_ids: DataFrame, categories: DataFrame, stop_on_failure: bool
) -> None:
    """Write the courses that fail the weight gate, or raise ``GateError`` before any write."""
    failures = gate.gate_failures(course_ids, categories)
    if stop_on_failure:
        gate.raise_on_failures(failures)

    def warn_on_failures(future: Future[DataFrame]) -> None:
        if not future.exception() and (count := future.result().count()):
            _log.warning(
                "%d courses fail the gate: %s in %s",
                count,
                GATE_FAILURES,
                tx.store.root,
            )

    tx.replace(GATE_FAILURES, failures).add_done_callback(warn_on_failures)
