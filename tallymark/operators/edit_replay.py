"""Stateful, ordered replay of category edits, where each decision depends on the previous ones.

Courses are independent, so each is replayed in one scan of its sorted edits. A skewed course with
too many edits for one task is split into chunks that are scanned in parallel, initially all from
the stored state. Their decisions give each chunk a corrected start state, and chunks whose start
state changed are rescanned until none changes. At least one more chunk converges on every pass,
so the result is identical to a single scan. With the usual handful of categories, an incorrect
start state is soon overwritten and two or three passes suffice. Otherwise, each further pass
rescans only a course's first unconverged chunk, so no edit is scanned more than five times.

Input columns:

``course_id``, ``edit_id``, ``kind``
    ``kind`` is ``insert``, ``update`` or ``set_all``.
``target``
    The category for an update, a numeric surrogate for the name for an insert, otherwise 0.
``weight``, ``eligible``
    The new weight in hundredths, and whether the edit passes the stateless checks.
``total``, ``size``, ``held``
    The stored state: the course's total weight, its category count, and the target's value,
    which is a weight for an update and, for an insert, 1 if the name exists or 0 if not.

The output adds ``projected`` (the total if the edit were applied), ``accepted``, ``total_after``
and ``size_after``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymark import settings
from tallymark.functions.amounts import int_div
from tallymark.model import FULL_WEIGHT
from tallymark.operators.frames import any_of, upsert_rows, union_all
from tallymark.operators.ordering import (
    preceding_frame,
    group_size,
    with_window_columns,
    position,
    cumulative_frame,
)
from tallymark.operators.skew import find_skewed_groups, join_summary
from tallymark.sources.scratch import materialize

FULL_WEIGHT_CENTS = FULL_WEIGHT * 100
SPECULATIVE_PASSES = 4

_STATE_COLUMNS = ["total", "size", "held"]
_EDIT_COLUMNS = [
    "course_id",
    "edit_id",
    "kind",
    "target",
    "weight",
    "eligible",
    *_STATE_COLUMNS,
]
_DECISION_SCHEMA = {
    "projected": "bigint",
    "accepted": "boolean",
    "total_after": "bigint",
    "size_after": "bigint",
}
_CHUNK_KEY = ["course_id", "chunk"]
_TARGET_KEY = ["course_id", "kind", "target"]


def replay_edits(edits: DataFrame, ceiling: float = FULL_WEIGHT_CENTS) -> DataFrame:
    """Add decision columns to distinct, non-null edits, rejecting totals above ``ceiling``."""
    edits = materialize(edits.select(*_EDIT_COLUMNS))
    max_edits = settings.max_replay_edits(edits.sparkSession)
    skewed_courses = find_skewed_groups(edits, ["course_id"], max_edits)
    if skewed_courses.isEmpty():
        return _replay_unchunked(edits, ceiling)
    regular_edits = join_summary(edits, skewed_courses, "course_id", "left_anti")
    skewed_edits = materialize(
        join_summary(edits, skewed_courses, "course_id", "left_semi")
    )
    return _replay_unchunked(regular_edits, ceiling).union(
        _replay_in_chunks(skewed_edits, max_edits, ceiling)
    )


def _with_initial_state(edits: DataFrame, chunk_id: Column) -> DataFrame:
    start_columns = [F.col(name).alias(f"start_{name}") for name in _STATE_COLUMNS]
    return edits.select(*_EDIT_COLUMNS, chunk_id.alias("chunk"), *start_columns)


def _replay_unchunked(edits: DataFrame, ceiling: float) -> DataFrame:
    return _scan_chunks(_with_initial_state(edits, F.lit(0)), ceiling).select(
        *_EDIT_COLUMNS, *_DECISION_SCHEMA
    )


def _replay_in_chunks(
    edits: DataFrame, min_chunk_size: int, ceiling: float
) -> DataFrame:
    numbered = with_window_columns(
        edits, ["course_id"], ["edit_id"], place=position(), edits=group_size()
    )
    edits_per_partition = F.ceil(
        F.col("edits") / settings.shuffle_partitions(edits.sparkSession)
    )
    chunk_id = int_div(
        F.col("place") - 1, F.greatest(F.lit(min_chunk_size), edits_per_partition)
    )
    pending = _with_initial_state(numbered, chunk_id)
    scans = []
    summaries = None
    for iteration in count(1):
        scans.append(
            materialize(
                _scan_chunks(pending, ceiling).withColumn("turn", F.lit(iteration))
            )
        )
        updates = _summarise_chunks(scans[-1])
        summaries = materialize(
            updates if iteration == 1 else upsert_rows(summaries, updates, _CHUNK_KEY)
        )
        start_states = materialize(
            _correct_start_states(summaries, first_only=iteration >= SPECULATIVE_PASSES)
        )
        if start_states.isEmpty():
            break
        pending = (
            scans[0]
            .select(*_EDIT_COLUMNS, "chunk")
            .join(start_states, [*_TARGET_KEY, "chunk"])
        )
    latest_scans = summaries.select(*_CHUNK_KEY, "turn").distinct()
    converged = join_summary(
        union_all(scans), latest_scans, [*_CHUNK_KEY, "turn"], "left_semi"
    )
    return converged.select(*_EDIT_COLUMNS, *_DECISION_SCHEMA)


def _scan_chunks(chunks: DataFrame, ceiling: float) -> DataFrame:
    """Validate each chunk's edits in order, starting from the state in its ``start_`` columns."""
    input_columns = [
        *_CHUNK_KEY,
        "kind",
        "target",
        "weight",
        "eligible",
        *[f"start_{s}" for s in _STATE_COLUMNS],
    ]

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key = None
        for batch in batches:
            decisions = []
            for row in zip(*[batch[name].to_pylist() for name in input_columns]):
                (
                    course_id,
                    chunk_id,
                    kind,
                    target,
                    weight,
                    eligible,
                    start_total,
                    start_size,
                    start_value,
                ) = row
                if (course_id, chunk_id) != current_key:
                    current_key = (course_id, chunk_id)
                    total = start_total
                    size = start_size
                    new_names = set()
                    new_weights = {}
                    set_all_weight = None

                if kind == "insert":
                    projected = total + weight
                    applicable = not start_value and target not in new_names
                elif kind == "update":
                    old_weight = new_weights.get(
                        target,
                        start_value if set_all_weight is None else set_all_weight,
                    )
                    projected = total - old_weight + weight
                    applicable = True
                else:
                    projected, applicable = weight * size, size > 0

                within_limits = (
                    0 <= weight <= FULL_WEIGHT_CENTS and projected <= ceiling
                )
                accepted = eligible and applicable and within_limits
                if accepted:
                    total = projected
                    if kind == "insert":
                        new_names.add(target)
                        size += 1
                    elif kind == "update":
                        new_weights[target] = weight
                    else:
                        new_weights, set_all_weight = {}, weight
                decisions.append((projected, accepted, total, size))

            for name, values in zip(_DECISION_SCHEMA, zip(*decisions)):
                batch = batch.append_column(name, pa.array(values))
            yield batch

    schema = ", ".join(
        f"{name} {type_}" for name, type_ in [*chunks.dtypes, *_DECISION_SCHEMA.items()]
    )
    sorted_chunks = chunks.repartition(*_CHUNK_KEY).sortWithinPartitions(
        *_CHUNK_KEY, "edit_id"
    )
    return sorted_chunks.mapInArrow(scan_partition, schema)


def _summarise_chunks(scanned: DataFrame) -> DataFrame:
    """Return the start state, last accepted ``write`` and last total per chunk and target."""
    start_columns = [f"start_{name}" for name in _STATE_COLUMNS]
    return scanned.groupBy(
        *_TARGET_KEY, "chunk", "turn", *_STATE_COLUMNS, *start_columns
    ).agg(
        F.max(F.when(F.col("accepted"), F.struct("edit_id", "weight"))).alias("write"),
        F.max(F.struct("edit_id", "total_after")).alias("ending"),
    )


def _correct_start_states(summaries: DataFrame, first_only: bool) -> DataFrame:
    """Return the corrected start state for every target in chunks scanned from a stale one."""
    implied = materialize(_with_implied_start_states(summaries))
    is_stale = any_of(
        F.col(f"implied_{name}") != F.col(f"start_{name}") for name in _STATE_COLUMNS
    )
    stale_chunks = implied.filter(is_stale).select(*_CHUNK_KEY).distinct()
    if first_only:
        stale_chunks = stale_chunks.groupBy("course_id").agg(
            F.min("chunk").alias("chunk")
        )
    start_columns = [
        F.col(f"implied_{name}").alias(f"start_{name}") for name in _STATE_COLUMNS
    ]
    return implied.join(stale_chunks, _CHUNK_KEY, "left_semi").select(
        *_TARGET_KEY, "chunk", *start_columns
    )


def _with_implied_start_states(summaries: DataFrame) -> DataFrame:
    """Add each chunk's start state as implied by the decisions in earlier chunks.

    Each window partition has one row per chunk of a course.
    """
    is_insert = F.col("kind") == "insert"
    course_window = Window.partitionBy("course_id").orderBy("chunk")
    chunks = (
        summaries.groupBy(*_CHUNK_KEY, "total", "size")
        .agg(
            F.count(F.when(is_insert, F.col("write"))).alias("added"),
            F.max(F.when(F.col("kind") == "set_all", F.col("write"))).alias(
                "levelling"
            ),
            F.max("ending")["total_after"].alias("end_total"),
        )
        .withColumns(
            {
                "implied_size": F.col("size")
                + F.zeroifnull(F.sum("added").over(preceding_frame(course_window))),
                "last_levelling": F.max("levelling").over(
                    preceding_frame(course_window)
                ),
            }
        )
    )

    last_write = F.max("write").over(
        preceding_frame(Window.partitionBy(*_TARGET_KEY).orderBy("chunk"))
    )
    written_value = F.when(is_insert, F.when(last_write.isNotNull(), 1)).when(
        F.col("kind") == "update", F.greatest(last_write, "last_levelling")["weight"]
    )
    targets = summaries.join(
        chunks.select(*_CHUNK_KEY, "last_levelling"), _CHUNK_KEY
    ).withColumn("implied_held", F.coalesce(written_value, "held"))

    # A chunk with an accepted set_all resets the total. Any other chunk applies a delta to it.
    old_weight = F.when(is_insert, 0).otherwise(F.col("implied_held"))
    deltas = targets.groupBy(*_CHUNK_KEY).agg(
        F.sum(F.col("write.weight") - old_weight).alias("move")
    )
    cumulative_delta = F.sum("move").over(cumulative_frame(course_window))
    reset_base = F.when(F.isnotnull("levelling"), F.col("end_total") - F.col("moved"))
    base_total = F.coalesce(
        F.last(reset_base, ignorenulls=True).over(preceding_frame(course_window)),
        "total",
    )
    totals = (
        chunks.join(deltas.fillna({"move": 0}), _CHUNK_KEY)
        .withColumn("moved", cumulative_delta)
        .withColumn("implied_total", base_total + F.col("moved") - F.col("move"))
    )
    return targets.join(
        totals.select(*_CHUNK_KEY, "implied_total", "implied_size"), _CHUNK_KEY
    )
