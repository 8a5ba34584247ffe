"""Shared steps for exact Jaccard joins: deduplication, element ordering, prefix filtering and linking.

Elements are ordered by ascending frequency. An element's ``rest`` is the length of the set's suffix
starting at that element. The overlap of two sets is at most the smaller ``rest`` at their first
common element, so most pairs can be pruned using only a short prefix of each set (Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection", 2008).

A prefix has one row per element with ``bucket``, ``node``, ``size``, ``shared`` and ``rest``. Each
node is a distinct set, identified by its minimum document id. Thresholds are integer percentages,
so every comparison is exact.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymark.llm.frames import checkpoint_and_cleanup
from tallymark.operators.skew import salted_join, join_summary

PAIR_COLUMNS = ("a", "size_a", "b", "size_b")
# Adds the exact ``overlap`` to distinct pairs, which may be heavily skewed on ``a``.
OverlapsFn = Callable[[DataFrame], DataFrame]
# Maps edges (part, node, parent) to (node, component), like the functions in ``graphs``.
ComponentsFn = Callable[[DataFrame], DataFrame]


def check_percent(percent: int) -> None:
    if not 0 < percent <= 100:
        raise ValueError("The similarity must be a percentage above 0.")


def deduplicate_sets(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct sets and each document's ``node``, the minimum id with the same set.

    ``sets`` has ``doc_id``, ``size``, ``elements`` and their ``digest``. Empty sets are not treated
    as duplicates of each other.
    """
    distinct_sets = checkpoint_and_cleanup(
        sets.groupBy("digest", "size").agg(
            F.min("doc_id").alias("node"), F.any_value("elements").alias("elements")
        )
    )
    node = F.when(F.col("size") > 0, F.col("node")).otherwise(F.col("doc_id"))
    doc_nodes = sets.join(distinct_sets.select("digest", "node"), "digest")
    return distinct_sets, doc_nodes.select("doc_id", "size", node.alias("node"))


def find_shared_elements(distinct_sets: DataFrame) -> DataFrame:
    """Return one row per ``node`` and shared ``element``, with the element's frequency ``band``.

    The global order is by band (the logarithm of the number of nodes containing the element), then
    by element. Elements unique to one node would sort first, and are dropped as they cannot match.
    """
    elements = distinct_sets.select(
        "node", "size", F.explode("elements").alias("element")
    )
    shared_counts = elements.groupBy("element").count().filter("count > 1")
    bands = checkpoint_and_cleanup(
        shared_counts.select("element", F.log2("count").cast("int").alias("band"))
    )
    return elements.join(bands, "element")


def min_required_overlap(size: Column, percent: int) -> Column:
    """Return the minimum overlap a set of this size needs to meet the similarity threshold."""
    return F.floor((size * percent + 99) / 100).cast("int")


def find_linked_components(
    prefixes: DataFrame,
    overlaps_fn: OverlapsFn,
    components_fn: ComponentsFn,
    percent: int,
) -> DataFrame:
    """Map each linked ``node`` to its minimum reachable node as ``component``, omitting the roots.

    Connected components do not require every edge. Each node is first compared with only one hub
    per bucket, which connects a near-duplicate cluster of any size in linear time. All candidates
    still in different components are then compared, so no connection is missed.
    """

    def build_edges(pairs: DataFrame) -> DataFrame:
        verified = _verify_pairs(pairs, overlaps_fn, percent)
        return verified.select(
            F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")
        )

    def label_components(edges: DataFrame) -> DataFrame:
        return components_fn(
            checkpoint_and_cleanup(edges.withColumn("part", F.lit(0).cast("long")))
        )

    shared_ratio = F.col("shared") / F.col("size")
    hubs = prefixes.groupBy("bucket").agg(
        F.max(F.struct(shared_ratio, "node", "size", "rest")).alias("hub"),
        F.count("*").alias("nodes"),
    )
    with_hubs = checkpoint_and_cleanup(
        join_summary(prefixes, hubs.filter("nodes > 1").drop("nodes"), "bucket")
    )
    hub_pairs = with_hubs.select(
        *(F.col(f"hub.{name}").alias(f"{name}_a") for name in ("node", "size", "rest")),
        *(F.col(name).alias(f"{name}_b") for name in ("node", "size", "rest")),
    )
    labels = label_components(build_edges(_select_candidate_pairs(hub_pairs, percent)))

    labelled = with_hubs.drop("hub").join(labels, "node", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "node"))
    remaining = checkpoint_and_cleanup(
        _find_cross_component_pairs(checkpoint_and_cleanup(labelled), percent)
    )
    if remaining.isEmpty():
        return labels
    return label_components(
        build_edges(remaining).unionByName(
            labels.withColumnRenamed("component", "parent")
        )
    )


def find_all_links(
    prefixes: DataFrame, overlaps_fn: OverlapsFn, percent: int
) -> DataFrame:
    """Return every linked node pair (``left_id`` < ``right_id``) with its ``similarity``."""
    pairs = _find_cross_component_pairs(
        checkpoint_and_cleanup(prefixes.withColumn("component", F.col("node"))), percent
    )
    return _verify_pairs(pairs, overlaps_fn, percent).select(
        F.least("a", "b").alias("left_id"),
        F.greatest("a", "b").alias("right_id"),
        F.expr("overlap / (size_a + size_b - overlap)").alias("similarity"),
    )


def _meets_threshold(
    overlap: Column, size_a: Column, size_b: Column, percent: int
) -> Column:
    return (100 + percent) * overlap >= percent * (size_a + size_b)


def _passes_positional_filter(percent: int) -> Column:
    return _meets_threshold(
        F.least("rest_a", "rest_b"), F.col("size_a"), F.col("size_b"), percent
    )


def _select_candidate_pairs(bucket_pairs: DataFrame, percent: int) -> DataFrame:
    candidates = bucket_pairs.filter(
        _passes_positional_filter(percent) & (F.col("node_a") != F.col("node_b"))
    )
    return (
        candidates.withColumnsRenamed({"node_a": "a", "node_b": "b"})
        .select(*PAIR_COLUMNS)
        .distinct()
    )


def _verify_pairs(pairs: DataFrame, overlaps_fn: OverlapsFn, percent: int) -> DataFrame:
    is_match = _meets_threshold(
        F.col("overlap"), F.col("size_a"), F.col("size_b"), percent
    )
    return overlaps_fn(pairs).filter(is_match)


def _suffix_columns(df: DataFrame, suffix: str) -> DataFrame:
    columns = [
        name for name in ("component", "node", "size", "rest") if name in df.columns
    ]
    return df.select(
        "bucket", *(F.col(name).alias(f"{name}_{suffix}") for name in columns)
    )


def _find_cross_component_pairs(prefixes: DataFrame, percent: int) -> DataFrame:
    """Return all candidate pairs of nodes in different components, with the smaller set as ``a``.

    Within a bucket, component pairs are first pruned by their minimum ``size`` and maximum ``rest``.
    Only those that pass are expanded to node pairs, so no pair within a component is generated.
    """
    bounds = prefixes.groupBy("bucket", "component").agg(
        F.min("size").alias("size"), F.max("rest").alias("rest")
    )
    can_be_smaller = _meets_threshold(
        F.col("rest"), F.col("size"), F.col("size"), percent
    )
    smaller_bounds = _suffix_columns(bounds.filter(can_be_smaller), "a")
    component_pairs = checkpoint_and_cleanup(
        salted_join(
            _suffix_columns(bounds, "b"), smaller_bounds, ["bucket"], "component_b"
        )
        .filter(
            _passes_positional_filter(percent)
            & (F.col("component_a") != F.col("component_b"))
        )
        .drop("size_a", "rest_a")
    )
    pairs = (
        component_pairs.join(
            _suffix_columns(prefixes.filter(can_be_smaller), "a"),
            ["bucket", "component_a"],
        )
        .filter(_passes_positional_filter(percent))
        .drop("size_b", "rest_b")
        .join(_suffix_columns(prefixes, "b"), ["bucket", "component_b"])
        .filter("size_a < size_b OR (size_a = size_b AND node_a < node_b)")
    )
    return _select_candidate_pairs(pairs, percent)
