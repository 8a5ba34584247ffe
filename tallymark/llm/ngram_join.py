"""An exact Jaccard self-join on word n-grams, using vertical partitioning.

The global n-gram order is split into fragments, which splits every document's set into segments.
The overlap of two documents is counted in each fragment separately and summed per pair (Rong et
al., "Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics", 2017).

Three exact filters prune the candidate pairs. Documents with too many unique n-grams are skipped
(``shingles.find_isolated_documents``), identical sets are deduplicated, and prefix filtering
compares only sets whose rarest n-grams overlap (``set_linking``). As a result, boilerplate shared
by a third of the corpus generates no candidate pairs.

Words are split on ASCII whitespace, with A-Z lowercased. N-grams are compared by 64-bit hashes;
for two texts of a million words, the collision probability is below one in ten million.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymark.llm import set_linking
from tallymark.llm.frames import deduplicate_by_doc_id, checkpoint_and_cleanup
from tallymark.llm.shingles import find_isolated_documents, build_shingle_table
from tallymark.operators.graphs import connected_components


def jaccard_components(
    docs: DataFrame, *, width: int = 5, percent: int = 80, fragment_bits: int = 1
) -> DataFrame:
    """Cluster documents whose ``width``-word shingle sets are at least ``percent`` similar.

    Returns one row per ``doc_id`` with ``n_shingles``, ``component_id`` (the lowest id in its
    connected component) and ``original_id`` (the lowest id with an identical set). Each frequency
    band is split into ``2 ** fragment_bits`` fragments, which does not affect the result.

    A text with fewer than ``width`` words is one shingle. A text that is null or has no words
    matches nothing. Rows with a null id are dropped, and rows that share an id are deduplicated,
    keeping the greatest text. Empty input returns no rows, and other columns are ignored.
    """
    isolated_docs, doc_nodes, segments = _partition_documents(
        docs, width, percent, fragment_bits
    )
    labels = set_linking.find_linked_components(
        _build_prefix_index(segments, percent),
        partial(_overlaps, segments),
        connected_components,
        percent,
    )
    clustered_docs = doc_nodes.join(labels, "node", "left").unionByName(
        isolated_docs, allowMissingColumns=True
    )
    return clustered_docs.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "node", "doc_id").alias("component_id"),
        F.coalesce("node", "doc_id").alias("original_id"),
    )


def jaccard_links(
    docs: DataFrame, *, width: int = 5, percent: int = 80, fragment_bits: int = 1
) -> DataFrame:
    """Return all similar pairs of distinct sets as ``left_id``, ``right_id`` and ``similarity``.

    Sets are identified by ``original_id``; other semantics match ``jaccard_components``. Prefer
    that for deduplication, since the pair count is quadratic in a near-duplicate cluster's size.
    """
    _, _, segments = _partition_documents(docs, width, percent, fragment_bits)
    prefix_index = _build_prefix_index(segments, percent)
    return set_linking.find_all_links(
        prefix_index, partial(_overlaps, segments), percent
    )


def _partition_documents(
    docs: DataFrame, width: int, percent: int, fragment_bits: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return isolated documents, a node mapping for the rest, and segments by node and fragment."""
    set_linking.check_percent(percent)
    texts = deduplicate_by_doc_id(docs)
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    isolated_docs = find_isolated_documents(texts, width, percent, text_bytes)
    candidate_docs = build_shingle_table(
        texts.join(isolated_docs, "doc_id", "left_anti"), width
    )
    all_docs = checkpoint_and_cleanup(
        candidate_docs.unionByName(isolated_docs, allowMissingColumns=True)
    )
    distinct_sets, doc_nodes = set_linking.deduplicate_sets(
        all_docs.filter(F.col("digest").isNotNull())
    )

    leading_bits = F.shiftright(F.shiftright("element", 32) + 2**31, 32 - fragment_bits)
    fragment = F.shiftleft("band", fragment_bits) + leading_bits
    node_window = Window.partitionBy("node")
    segments = (
        set_linking.find_shared_elements(distinct_sets)
        .repartition("node")
        .groupBy("node", "size", fragment.alias("fragment"))
        .agg(F.sort_array(F.collect_list("element")).alias("elements"))
        .withColumn("shared", F.sum(F.size("elements")).over(node_window))
        .withColumn(
            "rest",
            F.sum(F.size("elements")).over(node_window.orderBy(F.desc("fragment"))),
        )
        .filter(
            F.col("shared") >= set_linking.min_required_overlap(F.col("size"), percent)
        )
    )
    isolated_docs = all_docs.filter(F.col("digest").isNull()).select("doc_id", "size")
    return isolated_docs, doc_nodes, checkpoint_and_cleanup(segments)


def _build_prefix_index(segments: DataFrame, percent: int) -> DataFrame:
    prefix_length = (
        F.col("rest") - set_linking.min_required_overlap(F.col("size"), percent) + 1
    ).cast("int")
    prefix = F.posexplode(F.slice("elements", 1, prefix_length)).alias(
        "position", "bucket"
    )
    entries = segments.filter(prefix_length > 0).select(
        "node", "size", "shared", "rest", prefix
    )
    return entries.withColumn("rest", F.col("rest") - F.col("position")).drop(
        "position"
    )


def _overlaps(segments: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count each pair's common shingles per fragment, then sum the counts.

    The potentially skewed side is joined last, when the rows already include their segments and
    adaptive query execution can see the size of a hot key.
    """

    def alias_segments(side: str) -> DataFrame:
        return segments.select(
            F.col("node").alias(side),
            "fragment",
            F.col("elements").alias(f"elements_{side}"),
        )

    partial_overlap = F.size(F.array_intersect("elements_a", "elements_b"))
    return (
        pairs.join(alias_segments("b"), "b")
        .join(alias_segments("a"), ["a", "fragment"])
        .groupBy(*set_linking.PAIR_COLUMNS)
        .agg(F.sum(partial_overlap).alias("overlap"))
    )
