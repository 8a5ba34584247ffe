"""Build strict and flat databases from the same tables and enforce each profile's rules."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymark.concurrency import map_concurrently
from tallymark.functions.parsing import out_of_range
from tallymark.model import (
    FLAT,
    FLAT_ASSIGNMENTS,
    FLAT_CAP,
    FLAT_SCORES,
    SCORE_ENTRIES,
    Table,
)
from tallymark.operators.curves import Curve
from tallymark.operators.entries import SCORE_KEY
from tallymark.operators.frames import flag_matches, union_all
from tallymark.plans.bookkeeping import run_once
from tallymark.plans.changes.curves import REJECTED_CURVES, write_curve
from tallymark.plans.changes.scores import write_entries_in_order, write_strict_scores
from tallymark.sources.store import Store, Transaction
from tallymark.sources.tables import read_table

_CURVE_STEP = "curve up to 100"


def write_flat_tables(tx: Transaction) -> None:
    """Migrate the store to the flat profile, quarantining assignments and scores above 100."""
    tx.profile = FLAT
    book = tx.store.book(traced=True)

    def migrate_table(table: Table, df: DataFrame, quarantine_table: str) -> None:
        cast_cols = [
            F.col(field.name).cast(field.type) for field in table.fields + table.trace
        ]
        tx.replace(table.name, df.filter(F.isnull("rule")).select(*cast_cols))
        tx.append(quarantine_table, df.filter(F.isnotnull("rule")))

    invalid_max_points = out_of_range(FLAT_ASSIGNMENTS.field("max_points"))
    assignments = book.assignments.withColumn(
        "rule", F.when(invalid_max_points, "out_of_range")
    )
    migrate_table(FLAT_ASSIGNMENTS, assignments, "assignment_migration_quarantine")
    invalid_score = out_of_range(FLAT_SCORES.field("score"))
    violated_rule = F.when(invalid_max_points, "orphan").when(
        invalid_score, "out_of_range"
    )
    joined_df = book.scores.join(
        assignments.select("assignment_id", "max_points"), "assignment_id"
    )
    scores = joined_df.select(*book.scores.columns, violated_rule.alias("rule"))
    migrate_table(FLAT_SCORES, scores, "score_migration_quarantine")


def enforce_school_profiles(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Maintain strict and flat copies of the tables, and apply the same entries and curve to both.

    The copies are the ``strict`` and ``flat`` stores under ``store_dir``. Each starts with the rows
    that are valid under its profile and persists that profile, so later jobs on it enforce the same
    rules. Entries are applied in entry order; rejected ones go to ``score_entry_quarantine``. Each
    assignment is then curved by 2 points, capped at 100, unless any of its scores would violate a
    rule.

    Returns both copies' scores, with the entry that set each and whether its curve was rejected.
    """
    root = Store(spark, store_dir).root
    score_entries = read_table(spark, data_dir, SCORE_ENTRIES)
    migrations: dict[str, Callable[[Transaction], object]] = {
        "strict": write_strict_scores,
        "flat": write_flat_tables,
    }

    def run_profile(profile: str) -> DataFrame:
        store = Store(spark, f"{root}/{profile}", source=data_dir)
        run_once(store, f"become {profile}", migrations[profile])
        with store.transaction("apply score entries") as tx:
            write_entries_in_order(tx, score_entries)
        run_once(store, _CURVE_STEP, lambda tx: write_curve(tx, Curve(cap=FLAT_CAP)))

        rejected_df = store.read(REJECTED_CURVES).filter(F.col("step") == _CURVE_STEP)
        scores = store.book(traced=True).scores
        return flag_matches(
            scores, rejected_df.select("assignment_id"), "curve_refused"
        ).select(
            F.lit(profile).alias("profile"),
            *SCORE_KEY,
            "score",
            "entry_id",
            "curve_refused",
        )

    return union_all(map_concurrently(spark, run_profile, migrations))
