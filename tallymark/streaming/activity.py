"""Streaming aggregations of score entries into daily counts and marking sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymark.operators import activity
from tallymark.sources.store import Store, Transaction
from tallymark.streaming.runner import BARE_ENTRIES, Batch, Feed, follow

DAILY_ENTRIES = "daily_entries"
MARKING_SESSIONS = "marking_sessions"


def _deduplicate_batch(tx: Transaction, batch: Batch, table: str) -> DataFrame:
    """Return the entries not yet aggregated into ``table`` and record their ids as processed."""
    processed_ids_table = f"{table}_counted"
    new_entries = batch.first_deliveries(processed_ids_table)
    tx.append(processed_ids_table, new_entries.select("entry_id"))
    return new_entries


def _update_daily_counts(tx: Transaction, batch: Batch) -> None:
    counts = activity.compute_daily_counts(_deduplicate_batch(tx, batch, DAILY_ENTRIES))
    if tx.store.has(DAILY_ENTRIES):
        counts = activity.merge_daily_counts(
            counts, batch.related(DAILY_ENTRIES, "course_id")
        )
    tx.merge(DAILY_ENTRIES, counts, activity.DAY_KEY)


def stream_daily_entries(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    feed: Feed = Feed(),
) -> DataFrame:
    """Maintain ``daily_entries``, the entry counts per course and UTC day.

    Entries that arrive more than a week late are counted separately.
    """
    store = Store(spark, store_dir, source=data_dir)
    follow(store, DAILY_ENTRIES, BARE_ENTRIES, data_dir, feed, _update_daily_counts)
    return store.read(DAILY_ENTRIES)


def _update_sessions(tx: Transaction, batch: Batch) -> None:
    windows = activity.aggregate_entry_windows(
        _deduplicate_batch(tx, batch, MARKING_SESSIONS)
    )
    if tx.store.has(MARKING_SESSIONS):
        windows = windows.unionByName(batch.related(MARKING_SESSIONS, "assignment_id"))
    tx.merge(MARKING_SESSIONS, activity.merge_sessions(windows), ["assignment_id"])


def stream_marking_sessions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    feed: Feed = Feed(),
) -> DataFrame:
    """Maintain ``marking_sessions``: entries sessionized per assignment, at most 30 minutes apart.

    Open sessions are included, and a late-arriving entry can merge two sessions.
    """
    store = Store(spark, store_dir, source=data_dir)
    follow(store, MARKING_SESSIONS, BARE_ENTRIES, data_dir, feed, _update_sessions)
    return store.read(MARKING_SESSIONS)
