"""Mixing a corpus to target weights by hierarchical allocation of a token budget.

The levels of the tree are columns, such as domain, language and source. A node divides its budget
among its children by weight. A child that cannot supply its share is capped at its capacity, and
the shortfall is redistributed to its siblings; only what they cannot cover moves up a level.

A leaf's documents form a stream of epochs, each in its own seeded order, and the leaf contributes
the shortest prefix of that stream that fills its budget. Only the cutoff hash of each prefix is
computed, so the texts can be selected with a filter instead of being sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymark import settings
from tallymark.llm.frames import checkpoint_and_cleanup, hash_to_unit_interval

WEIGHT_UNITS = 10**9
EXACT_DECIMAL_TYPE = "decimal(38, 0)"


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the mixture tree: a column and the weights of its values among siblings.

    Unlisted values and null have the ``default`` weight. A weight of 0 excludes the subtree.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if min([self.default, *self.weights.values()]) < 0:
            raise ValueError(f"A weight of {self.column} is negative.")

    def weight_of(self, value: Column) -> Column:
        weight_exprs = [
            F.when(value == name, round(weight * WEIGHT_UNITS))
            for name, weight in self.weights.items()
        ]
        return F.coalesce(
            *weight_exprs, F.lit(round(self.default * WEIGHT_UNITS))
        ).cast(EXACT_DECIMAL_TYPE)


@dataclass(frozen=True)
class MixtureConfig:
    """The levels of the mixture tree, from root to leaf, and the token budget to sample.

    The budget is ``tokens`` if that is given, else ``share`` of the corpus's tokens. No document
    is used more than ``max_epochs`` times, even if that leaves the budget unfilled.
    """

    levels: Sequence[MixtureLevel]
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 2
    seed: int = 0


def mix_sources(
    docs: DataFrame, config: MixtureConfig, n_tokens: Column | None = None
) -> DataFrame:
    """Return one row per sampled document and epoch, adding ``n_tokens`` and a 0-based ``epoch``.

    ``n_tokens`` counts a row's tokens and defaults to the word count. Documents are never split, so
    a leaf exceeds its budget by less than its last document. Rows with equal ``doc_id`` and text
    tie and are sampled together. Rows without tokens, such as null and empty texts, are dropped.
    Null is treated as a regular value at each level and as an id. Empty input returns no rows, and
    existing ``n_tokens`` and ``epoch`` columns are overwritten.
    """
    keyed_docs = _with_sampling_columns(docs, config, n_tokens)
    doc_stats = checkpoint_and_cleanup(keyed_docs.drop("row")).filter("tokens > 0")
    leaves = checkpoint_and_cleanup(_allocate_budgets(doc_stats, config))
    can_broadcast = leaves.count() <= settings.max_broadcast_keys(docs.sparkSession)

    def prepare_lookup(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if can_broadcast else checkpoint_and_cleanup(df)

    quotas = leaves.select(
        "leaf",
        F.expr("budget div available").alias("epochs"),
        F.expr("budget % available").alias("wanted"),
        F.ceil(F.sqrt("documents")).alias("bins"),
    )
    # Find the partial epoch's cutoff in two passes, by bin and then within one bin, so that no
    # window partition is much larger than the square root of a leaf's document count.
    sort_key = F.xxhash64(F.lit(config.seed), "epochs", "identity")
    binned = doc_stats.join(
        prepare_lookup(quotas.filter("wanted > 0")), "leaf"
    ).withColumns(
        {
            "ticket": sort_key,
            "bin": F.floor(hash_to_unit_interval(sort_key) * F.col("bins")),
        }
    )
    cutoff_bins = binned.drop("wanted").join(
        prepare_lookup(_find_budget_cutoffs(binned, "bin")), ["leaf", "bin"]
    )
    cutoffs = _find_budget_cutoffs(cutoff_bins, "ticket").select(
        "leaf", F.col("ticket").alias("cutoff")
    )
    sampling_plan = checkpoint_and_cleanup(
        quotas.select("leaf", "epochs").join(cutoffs, "leaf", "left")
    )

    num_copies = F.col("epochs") + F.when(sort_key <= F.col("cutoff"), 1).otherwise(0)
    copies = F.array_repeat(
        "tokens", F.when(F.col("tokens") > 0, num_copies).cast("int")
    )
    return keyed_docs.join(prepare_lookup(sampling_plan), "leaf").select(
        "row.*", F.posexplode(copies).alias("epoch", "n_tokens")
    )


def compute_leaf_budgets(
    docs: DataFrame, config: MixtureConfig, n_tokens: Column | None = None
) -> DataFrame:
    """Preview a mix: each leaf's ``path``, ``documents``, ``available`` tokens and ``budget``."""
    doc_stats = checkpoint_and_cleanup(
        _with_sampling_columns(docs, config, n_tokens).drop("row")
    ).filter("tokens > 0")
    return _allocate_budgets(doc_stats, config).select(
        "path", "documents", "available", "budget"
    )


def _with_sampling_columns(
    docs: DataFrame, config: MixtureConfig, n_tokens: Column | None
) -> DataFrame:
    token_count = (
        F.regexp_count("text", F.lit(r"\S+")) if n_tokens is None else n_tokens
    )
    keyed_docs = docs.select(
        F.struct("*").dropFields("epoch", "n_tokens").alias("row"),
        F.array(*[F.col(level.column).cast("string") for level in config.levels]).alias(
            "path"
        ),
        token_count.cast("long").alias("tokens"),
        F.xxhash64("doc_id", "text").alias("identity"),
    )
    return keyed_docs.withColumn("leaf", _ancestor_id(len(config.levels)))


def _ancestor_id(depth: int) -> Column:
    """Hash the first ``depth`` values of ``path`` into a node id."""
    return F.xxhash64(F.to_json(F.slice("path", 1, depth)))


def _allocate_budgets(doc_stats: DataFrame, config: MixtureConfig) -> DataFrame:
    """Allocate a ``budget`` to each leaf that is not excluded by a zero weight."""
    leaves = checkpoint_and_cleanup(
        doc_stats.groupBy("leaf", "path").agg(
            F.count("*").alias("documents"), F.sum("tokens").alias("available")
        )
    )
    default_budget = F.floor(F.sum("available") * config.share)
    total_budget = default_budget if config.tokens is None else F.lit(config.tokens)
    budgets = leaves.groupBy(_ancestor_id(0).alias("node")).agg(
        total_budget.cast("long").alias("budget")
    )

    weights = [
        level.weight_of(F.col("path")[depth])
        for depth, level in enumerate(config.levels)
    ]
    leaves = leaves.filter(F.array_min(F.array(*weights)) > 0)
    for depth, weight in enumerate(weights):
        children = leaves.groupBy(
            _ancestor_id(depth).alias("parent"),
            _ancestor_id(depth + 1).alias("node"),
            weight.alias("weight"),
        ).agg(
            (F.sum("available").cast(EXACT_DECIMAL_TYPE) * config.max_epochs).alias(
                "capacity"
            )
        )
        budgets = _split_parent_budgets(
            children.join(budgets.withColumnRenamed("node", "parent"), "parent")
        )
    return leaves.join(budgets.withColumnRenamed("node", "leaf"), "leaf")


def _split_parent_budgets(children: DataFrame) -> DataFrame:
    """Split each parent's ``budget`` into integer shares, capping each child at its capacity.

    Children saturate in order of capacity per weight. A child is saturated if its capacity is at
    most its share of the remaining budget. Rounding running totals makes the shares sum exactly.
    """
    weight = F.col("weight")
    capacity = F.col("capacity")
    budget = F.col("budget")
    parent_window = Window.partitionBy("parent")
    running_window = parent_window.orderBy(capacity.cast("double") / weight, "node")
    remaining_weight = (
        F.sum(weight).over(parent_window) - F.sum(weight).over(running_window) + weight
    )
    remaining_budget = budget - F.sum(capacity).over(running_window) + capacity
    children = children.withColumn(
        "short", capacity * remaining_weight <= weight * remaining_budget
    )

    unsaturated_weight = F.when(~F.col("short"), weight)
    saturated_capacity = F.sum(F.when(F.col("short"), capacity).otherwise(0)).over(
        parent_window
    )
    children = children.withColumns(
        {
            "pool": budget - saturated_capacity,
            "reached": F.sum(unsaturated_weight).over(running_window),
            "whole": F.sum(unsaturated_weight).over(parent_window),
        }
    )
    share = F.expr("pool * reached div whole - pool * (reached - weight) div whole")
    allocation = F.when(F.col("short"), capacity).otherwise(F.least(share, capacity))
    return children.select("node", allocation.cast("long").alias("budget"))


def _find_budget_cutoffs(doc_stats: DataFrame, order_col: str) -> DataFrame:
    """Find each leaf's ``order_col`` cutoff for ``wanted`` tokens, and the tokens needed from it."""
    token_sums = doc_stats.groupBy("leaf", "wanted", order_col).agg(
        F.sum("tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("leaf").orderBy(order_col)
    ) - F.col("tokens")
    remaining = token_sums.withColumn("wanted", F.col("wanted") - preceding_tokens)
    return remaining.filter("wanted BETWEEN 1 AND tokens").select(
        "leaf", order_col, "wanted"
    )
