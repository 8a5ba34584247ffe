"""Exact top-k inner-product search over sharded ball trees.

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size, and each
task searches one shard for one block. Shards are searched in rounds of increasing size. After each
round the hits are merged, and each query's current k-th hit is passed to the next shards as a lower
bound for pruning branches. Nothing is broadcast.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymark.llm.ball_tree import (
    NO_ID,
    NO_SCORE,
    BallTree,
    build_tree,
    outranks,
    search_tree,
)
from tallymark.llm.frames import checkpoint_and_cleanup

HITS_SCHEMA = "query_id long, vec_id long, score long"
WAVE_GROWTH = 16


def quantize(vector: Column, scale: int = 1024) -> Column:
    """Return ``floor(scale * x)`` per component, clamped to the bigint range; null if not finite."""

    def quantize_component(component: Column) -> Column:
        return F.when(
            F.abs(component) < math.inf, F.floor(component.cast("double") * scale)
        )

    return F.transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    *,
    shard_values: int = 1 << 19,
    block_values: int = 1 << 18,
    leaf_rows: int = 32,
) -> DataFrame:
    """Return the top ``k`` hits per query: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an integer array ``vector``; other columns are ignored. A query
    never matches its own id, and gets all other candidates if there are fewer than ``k``. Ties go
    to the smaller id. Shorter vectors are zero-padded. Duplicate ids keep the maximum vector. Rows
    with a null id, vector or component are dropped. Scores are clamped to the bigint range. The
    result is empty if there are no queries or no candidates.

    A shard holds about ``shard_values`` components and a query block about ``block_values``. These
    and ``leaf_rows`` bound per-task memory and never affect the result.
    """
    spark = queries.sparkSession
    queries, num_blocks, query_dim = _hash_partition_vectors(
        queries, "block", block_values
    )
    candidates, num_shards, candidate_dim = _hash_partition_vectors(
        candidates, "shard", shard_values
    )
    dim = max(query_dim, candidate_dim)

    def build_shard_tree(shard: pa.Table) -> pa.Table:
        tree = build_tree(
            shard["vec_id"].to_numpy(), _to_matrix(shard["vector"], dim), leaf_rows
        )
        return pa.table({"shard": shard["shard"][:1], "tree": [tree.to_bytes()]})

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_block(block, shard, k, dim)

    trees = checkpoint_and_cleanup(
        candidates.groupBy("shard").applyInArrow(
            build_shard_tree, "shard long, tree binary"
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    top_k = spark.createDataFrame([], f"{HITS_SCHEMA}, rank int").limit(0)
    round_start = 0
    while round_start < num_shards:
        round_end = min(num_shards, max(1, round_start * WAVE_GROWTH))
        shard_offsets = F.sequence(F.lit(round_start), F.lit(round_end - 1))
        target_shard = F.explode(
            F.transform(
                shard_offsets, lambda offset: (F.col("block") + offset) % num_shards
            )
        )
        kth_hits = top_k.filter(F.col("rank") == k).select(
            F.col("query_id").alias("vec_id"),
            F.col("score").alias("last_score"),
            F.col("vec_id").alias("last_id"),
        )
        round_queries = queries.join(kth_hits, "vec_id", "left").withColumn(
            "shard", target_shard
        )
        round_trees = (
            spark.range(num_blocks)
            .toDF("block")
            .withColumn("shard", target_shard)
            .join(trees, "shard")
        )
        cogrouped = round_queries.groupBy("block", "shard").cogroup(
            round_trees.groupBy("block", "shard")
        )
        hits = cogrouped.applyInArrow(search, HITS_SCHEMA).unionByName(
            top_k.drop("rank")
        )
        top_k = checkpoint_and_cleanup(
            hits.withColumn("rank", F.row_number().over(rank_window)).filter(
                F.col("rank") <= k
            )
        )
        round_start = round_end
    return top_k.select("query_id", "rank", "vec_id", "score")


def _hash_partition_vectors(
    df: DataFrame, partition_column: str, values_per_partition: int
) -> tuple[DataFrame, int, int]:
    """Return the valid vectors with hash partition ids, the partition count and the max dimension."""
    valid_vectors = checkpoint_and_cleanup(
        df.filter(
            F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
        )
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max("vector").cast("array<long>").alias("vector"))
    )
    count, dim = valid_vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    dim = dim or 1
    num_partitions = max(1, math.ceil(count * dim / values_per_partition))
    return (
        valid_vectors.withColumn(
            partition_column, F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions))
        ),
        num_partitions,
        dim,
    )


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _search_block(block: pa.Table, shard: pa.Table, k: int, dim: int) -> pa.Table:
    """Return the shard's hits that outrank each query's current k-th hit."""
    query_ids = block["vec_id"].to_numpy()
    kth_scores = block["last_score"].fill_null(NO_SCORE).to_numpy()[:, None]
    kth_ids = block["last_id"].fill_null(NO_ID).to_numpy()[:, None]
    scores = np.repeat(kth_scores, k, axis=1)
    ids = np.repeat(kth_ids, k, axis=1)
    if len(block) and len(shard):
        tree = BallTree.from_bytes(shard["tree"][0].as_py())
        search_tree(tree, query_ids, _to_matrix(block["vector"], dim), scores, ids)
    is_new_hit = outranks(scores, ids, kth_scores, kth_ids)
    hit_query_ids = np.repeat(query_ids, is_new_hit.sum(axis=1))
    return pa.table(
        {
            "query_id": hit_query_ids,
            "vec_id": ids[is_new_hit],
            "score": scores[is_new_hit],
        }
    )
