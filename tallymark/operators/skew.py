"""Joins that preserve parallelism when the join key is skewed."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil, isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymark import settings
from tallymark.sources.scratch import materialize

# Rows streamed through a task need far less memory than rows that it sorts or aggregates.
_STREAMED_ROWS_FACTOR = 8


def join_summary(
    df: DataFrame, summary: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate over the same key. Use this instead of an unordered window.

    Adaptive query execution (AQE) splits a hot key only if both join inputs come directly from a
    shuffle. An aggregate on the join key would reuse its partitioning, sending all rows of the
    hot key to one task. Repartitioning the summary by its key *as a struct* gives the join its
    own shuffles. Round-robin partitioning would too, but a summary recomputed after executor loss
    can differ in its low-order bits, which would assign its rows to different partitions.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return df.join(summary.repartition(F.struct(*join_keys)), join_keys, how)


def spread(df: DataFrame, row_count: int, *key: str) -> DataFrame:
    """Repartition up to ``row_count`` rows by ``key``, keeping the rows per task bounded.

    AQE sizes partitions by compressed bytes and never exceeds the session's shuffle partition
    count. Narrow rows need many times their compressed size when sorted or aggregated.
    """
    spark = df.sparkSession
    num_partitions = ceil(row_count / settings.task_rows(spark))
    if num_partitions <= 1:
        return df.repartition(*key)
    return df.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *key
    )


def join_parents(
    df: DataFrame, row_count: int, parents: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Join up to ``row_count`` rows to ``parents`` on the parent id ``key``, without sorting.

    A sort-merge join buffers a task's entire partition. Here rows are streamed against a hash
    table of the parents: a broadcast hash join if they fit, otherwise a shuffle hash join with
    bounded partitions. Skewed keys are salted with a hash of ``spread_by``.
    """
    spark = df.sparkSession
    rows_per_task = settings.task_rows(spark)
    if row_count <= rows_per_task:
        return df.join(parents, key)
    parent_count = parents.count()
    if parent_count <= settings.max_broadcast_keys(spark):
        return df.join(F.broadcast(parents), key)

    # Count rows per hash bucket, since per-key counts would bring back the memory pressure.
    bucket = F.pmod(
        F.xxhash64(F.col(key).cast("bigint")), F.lit(ceil(row_count / rows_per_task))
    )
    buckets = df.select(bucket.alias("_slot"))
    skewed_buckets = materialize(
        find_skewed_groups(buckets, ["_slot"], rows_per_task * _STREAMED_ROWS_FACTOR)
    )
    join_keys = [key]
    if not skewed_buckets.isEmpty():
        num_salts = F.coalesce(F.ceil(F.col("group_rows") / rows_per_task), F.lit(1))

        def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
            with_counts = side_df.join(
                F.broadcast(skewed_buckets), bucket == F.col("_slot"), "left"
            )
            return with_counts.select(*side_df.columns, salt.alias("_lane"))

        df = add_salt(df, F.pmod(F.xxhash64(spread_by), num_salts))
        parents = add_salt(parents, F.explode(F.sequence(F.lit(0), num_salts - 1)))
        join_keys.append("_lane")
    effective_rows = max(parent_count, row_count // _STREAMED_ROWS_FACTOR)
    build_side = spread(parents, effective_rows, *join_keys).hint("shuffle_hash")
    return (
        spread(df, effective_rows, *join_keys).join(build_side, join_keys).drop("_lane")
    )


def deduplicate_deliveries(joined: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate deliveries by ``id_column`` after a join on other columns.

    ``distinct()`` would reuse the join's partitioning, and AQE would leave the join's hot key
    unsplit to avoid an extra shuffle.
    """
    return joined.dropDuplicates([id_column])


def find_skewed_groups(
    df: DataFrame, group_keys: Sequence[str], max_rows: int
) -> DataFrame:
    """Return the groups with more than ``max_rows`` rows, with their counts in ``group_rows``."""
    group_counts = df.groupBy(*group_keys).agg(F.count("*").alias("group_rows"))
    return group_counts.filter(F.col("group_rows") > max_rows)


def salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], spread_by: str
) -> DataFrame:
    """Perform a many-to-many inner join, salting skewed keys.

    AQE detects skew from a join's input size, but here the skew is in the output. Left rows with
    a skewed key are salted with a hash of ``spread_by``, and only the right rows with that key
    are replicated for each salt value.
    """
    spark = left.sparkSession
    # Keeps each salt's output within the task limit if the right side has no more rows than the left.
    rows_per_salt = isqrt(settings.max_group_rows(spark))
    salts_per_skewed_key = F.least(
        F.ceil(F.col("group_rows") / rows_per_salt),
        F.lit(settings.shuffle_partitions(spark)),
    )
    skewed_keys = find_skewed_groups(left, on, rows_per_salt).select(
        *on, salts_per_skewed_key.alias("_lanes")
    )
    num_salts = F.coalesce("_lanes", F.lit(1))
    salted = join_summary(left, skewed_keys, on, "left").withColumn(
        "_lane", F.pmod(F.xxhash64(spread_by), num_salts)
    )
    replicated = join_summary(right, skewed_keys, on, "left").withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted.drop("_lanes")
        .join(replicated.drop("_lanes"), [*on, "_lane"])
        .drop("_lane")
    )


def salted_join_numbered(
    left: DataFrame, right: DataFrame, on: Sequence[str], row_number_column: str
) -> DataFrame:
    """Join like ``salted_join``, using existing 1-based row numbers per key to avoid a count."""
    rows_per_salt = isqrt(settings.max_group_rows(left.sparkSession))
    max_salts = settings.shuffle_partitions(left.sparkSession)
    row_index = F.col(row_number_column) - 1
    salted = left.withColumn("_lane", F.floor(row_index / rows_per_salt) % max_salts)
    first_per_salt = salted.filter(
        (row_index % rows_per_salt == 0) & (row_index < rows_per_salt * max_salts)
    )
    replicated = right.join(first_per_salt.select(*on, "_lane"), list(on))
    return salted.join(replicated, [*on, "_lane"]).drop("_lane")
