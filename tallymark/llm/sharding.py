"""Stratified sharding: split a corpus into shards that each have the same mixture of sources.

Each source is ordered by a seeded hash, and its rows are spaced evenly over the unit interval.
Sorting all rows by that fractional rank interleaves the sources proportionally, so any contiguous
range, and therefore any shard, matches the overall source distribution.

No source is ranked in a single task. Both orderings are split into bins of roughly equal size, and
a row's rank is its bin's offset plus its position in the bin. The shard and slot for each position
are computed from the bin counts alone, so the texts are shuffled only once, to attach them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymark import settings
from tallymark.llm.frames import checkpoint_and_cleanup, hash_to_unit_interval

BINS_PER_PARTITION = 16


def interleave_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    source: str = "source",
    key: Sequence[str] = ("doc_id", "text"),
    seed: int = 0,
) -> DataFrame:
    """Add a 0-based ``shard`` and ``slot``, the row's consecutive 0-based position in its shard.

    Shard row counts differ by at most one. The result depends on the rows' ``key`` columns,
    sources and ``seed``, not on the input partitioning.

    Every row is assigned, regardless of nulls or text length. Null is treated as its own source.
    Duplicate rows each get a slot, and ties on the key are broken by the other columns. With fewer
    rows than shards, some shards are empty. Existing columns with the output names are overwritten.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    num_bins = BINS_PER_PARTITION * settings.shuffle_partitions(docs.sparkSession)
    docs = docs.drop("shard", "slot")
    binned = docs.select(
        F.struct("*").alias("row"),
        F.xxhash64(F.lit(seed), source).alias("stratum"),
        F.xxhash64(F.lit(seed), *key).alias("ticket"),
    ).withColumn("bin", F.floor(hash_to_unit_interval(F.col("ticket")) * num_bins))
    assignments = _assign_shard_slots(
        checkpoint_and_cleanup(_bin_offsets(binned, "bin", "stratum")),
        num_shards,
        num_bins,
    )

    # Sort each row just before its assignment, as a join on position would shuffle the texts again.
    bin_window = Window.partitionBy("stratum", "bin")
    docs_first = F.asc_nulls_last("ticket")
    tiebreaker = F.xxhash64(
        *[F.col("row")[name].cast("string") for name in docs.columns]
    )
    position = F.row_number().over(bin_window.orderBy(docs_first, tiebreaker))
    return (
        binned.unionByName(assignments, allowMissingColumns=True)
        .withColumn("place", F.coalesce("place", position))
        .withColumn(
            "seat", F.lead("seat").over(bin_window.orderBy("place", docs_first))
        )
        .filter(F.col("ticket").isNotNull())
        .select("row.*", "seat.*")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one new Parquet directory per shard. Reading its files by name gives slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _assign_shard_slots(
    source_bins: DataFrame, num_shards: int, num_bins: int
) -> DataFrame:
    """Assign a shard and slot (``seat``) to each 1-based position (``place``) in each source bin."""
    # A seeded phase offset per source keeps small sources from clustering at the same ranks.
    phase = hash_to_unit_interval(F.col("stratum"))
    fractional_rank = (F.col("offset") + F.col("place") - 1 + phase) / F.col("total")
    positions = (
        source_bins.repartition(num_bins // BINS_PER_PARTITION, "stratum", "bin")
        .withColumn("place", F.explode(F.sequence(F.lit(1), "count")))
        .select("stratum", "bin", "place", fractional_rank.alias("fraction"))
        .withColumn("corpus_bin", F.floor(F.col("fraction") * num_bins))
    )
    rank_window = Window.partitionBy("corpus_bin").orderBy("fraction", "stratum")
    slot = F.expr(f"rank - (shard * total + {num_shards - 1}) div {num_shards}")
    assignment = F.struct(F.col("shard").cast("int").alias("shard"), slot.alias("slot"))
    return (
        positions.join(
            checkpoint_and_cleanup(_bin_offsets(positions, "corpus_bin")), "corpus_bin"
        )
        .withColumn("rank", F.col("offset") + F.row_number().over(rank_window) - 1)
        .withColumn("shard", F.expr(f"rank * {num_shards} div total"))
        .select("stratum", "bin", "place", assignment.alias("seat"))
    )


def _bin_offsets(df: DataFrame, bin_column: str, *group_columns: str) -> DataFrame:
    """Return each bin's ``count``, ``offset`` (rows in earlier bins) and ``total``, per group."""
    group_window = Window.partitionBy(*group_columns)
    counts = df.groupBy(*group_columns, bin_column).count()
    offset = F.sum("count").over(group_window.orderBy(bin_column)) - F.col("count")
    return counts.withColumns(
        {"offset": offset, "total": F.sum("count").over(group_window)}
    )
