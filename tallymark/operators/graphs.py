"""Connected components and greedy colouring of a graph partitioned by ``part``.

No edge crosses partitions. Each partition is split into blocks of bounded size that are processed
locally, with shuffles propagating results between blocks. Small partitions need a single pass.
"""

from __future__ import annotations

import itertools

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymark import settings
from tallymark.functions.amounts import int_div
from tallymark.operators.frames import union_all
from tallymark.operators.ordering import with_window_columns, running_total
from tallymark.operators.skew import join_summary
from tallymark.sources.scratch import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node with the minimum node id in its connected component.

    ``links`` has columns ``(part, node, parent)`` with ``parent < node``. The minimum node itself
    is omitted from the result. Alternating large-star and small-star steps (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014) converge in a number of passes
    logarithmic in the component size, even for a chain.
    """
    while True:
        links = materialize(_collapse_blocks(links))
        if _is_star_forest(links):
            return links.select("node", F.col("parent").alias("component"))
        links = materialize(_small_star(materialize(_large_star(links))))


def star_components(links: DataFrame) -> DataFrame:
    """Like ``connected_components``, but uses only built-in functions and a few more passes."""
    while not _is_star_forest(links):
        links = materialize(_small_star(materialize(_large_star(links))))
    return links.select("node", F.col("parent").alias("component"))


def _collapse_blocks(links: DataFrame) -> DataFrame:
    """Run union-find on each block, replacing its edges with stars that preserve connectivity."""

    def to_stars(block_pdf: pd.DataFrame) -> pd.DataFrame:
        parents: dict[int, int] = {}

        def find_root(node: int) -> int:
            while node in parents:
                parents[node] = parents.get(parents[node], parents[node])
                node = parents[node]
            return node

        for edge in zip(block_pdf["node"].tolist(), block_pdf["parent"].tolist()):
            low, high = sorted(map(find_root, edge))
            if low != high:
                parents[high] = low
        nodes = list(parents)
        roots = [find_root(node) for node in nodes]
        return pd.DataFrame(
            {"part": block_pdf["part"].iloc[0], "node": nodes, "parent": roots}
        )

    max_rows = settings.max_group_rows(links.sparkSession)
    block_counts = links.groupBy("part").agg(
        F.ceil(F.count("*") / max_rows).alias("blocks")
    )
    return (
        join_summary(links, block_counts, "part")
        .withColumn("block", F.pmod(F.xxhash64("node", "parent"), "blocks"))
        .repartition("part", "block")
        .groupBy("part", "block")
        .applyInPandas(to_stars, "part bigint, node bigint, parent bigint")
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every child node has exactly one edge."""
    return (
        links.select(F.posexplode(F.array("parent", "node")).alias("is_child", "end"))
        .groupBy("end")
        .agg(F.max("is_child").alias("is_child"), F.count("*").alias("links"))
        .where("is_child = 1 AND links > 1")
        .isEmpty()
    )


def _lowest_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's own minimum parent, if it has one."""
    grandparents = _lowest_parents(links).withColumnRenamed("node", "parent")
    joined = join_summary(links, grandparents, "parent", "left")
    return joined.select(
        "part", "node", F.coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's minimum parent."""
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = join_summary(links, _lowest_parents(links), "node")
    return joined.select(
        "part", child.alias("node"), F.col("lowest").alias("parent")
    ).distinct()


def greedy_colouring(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute ``degree`` and ``colour`` for nodes ``(part, node)`` and distinct edges ``(a, b)``.

    Nodes are processed by descending degree, and each gets the lowest colour not used by an
    earlier neighbour. A pass colours every node whose uncoloured earlier neighbours can be
    coloured in the same block, which includes all of each partition's first unfinished block.
    The block size affects only the number of passes, never the colours.
    """

    def colour_block(block_pdf: pd.DataFrame) -> pd.DataFrame:
        colours: dict[int, int] = {}
        for row in block_pdf.sort_values("turn").itertuples():
            if all(neighbour in colours for neighbour in row.waits_for):
                used = {
                    *row.taken,
                    *(colours[neighbour] for neighbour in row.waits_for),
                }
                colours[row.node] = next(
                    colour for colour in itertools.count(1) if colour not in used
                )
        return pd.DataFrame(colours.items(), columns=["node", "colour"], dtype="int64")

    pending = ordered_nodes = _order_by_degree(nodes, materialize(edges))
    pass_results = []
    while True:
        blocks = pending.repartition("part", "block").groupBy("part", "block")
        coloured = materialize(
            blocks.applyInPandas(colour_block, "node bigint, colour int")
        )
        pass_results.append(coloured)
        pending = pending.join(coloured, "node", "left_anti")
        if pending.isEmpty():
            return ordered_nodes.select("node", "degree").join(
                union_all(pass_results), "node"
            )
        pending = materialize(_propagate_colours(pending, coloured))


def _order_by_degree(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each node's processing order (``turn``), ``block`` and earlier neighbours.

    The earlier neighbours, listed in ``waits_for``, have at least the node's degree, so with m
    edges there are at most sqrt(2m) of them. High-degree nodes sort first and have few.
    """
    endpoints = edges.select(F.explode(F.array("a", "b")).alias("node"))
    degrees = endpoints.groupBy("node").agg(F.count("*").alias("degree"))
    # Break ties by hash so that a chain of equal-degree nodes is not coloured sequentially.
    priority = F.struct(
        (-F.col("degree")).alias("rank"),
        F.xxhash64("node").alias("lot"),
        F.col("node").alias("id"),
    )
    ranked = materialize(
        nodes.join(degrees, "node", "left")
        .fillna({"degree": 0})
        .withColumn("priority", priority)
    )

    for endpoint in ("a", "b"):
        priorities = ranked.select(
            F.col("node").alias(endpoint),
            F.col("priority").alias(f"priority_{endpoint}"),
        )
        edges = edges.join(priorities, endpoint)
    dependencies = edges.groupBy(
        F.greatest("priority_a", "priority_b")["id"].alias("node")
    ).agg(F.collect_list(F.least("priority_a", "priority_b")["id"]).alias("waits_for"))
    node_states = ranked.join(dependencies, "node", "left").withColumns(
        {
            "waits_for": F.coalesce("waits_for", F.array()),
            "taken": F.array().cast("array<int>"),
        }
    )
    cumulative_cost = running_total(F.size("waits_for") + 1)
    ordered_nodes = with_window_columns(
        materialize(node_states), ["part"], ["priority"], turn=cumulative_cost
    )
    block = int_div(F.col("turn"), settings.max_group_rows(nodes.sparkSession))
    return ordered_nodes.withColumn("block", block).drop("priority")


def _propagate_colours(pending: DataFrame, coloured: DataFrame) -> DataFrame:
    """Remove newly coloured neighbours from ``waits_for`` and add their colours to ``taken``."""
    neighbour_states = (
        pending.select("node", F.explode("waits_for").alias("other"))
        .join(coloured.withColumnRenamed("node", "other"), "other", "left")
        .groupBy("node")
        .agg(
            F.collect_list(F.when(F.isnull("colour"), F.col("other"))).alias(
                "still_open"
            ),
            F.collect_set("colour").alias("now_taken"),
        )
    )
    updates = {
        "waits_for": F.col("still_open"),
        "taken": F.array_union("taken", "now_taken"),
    }
    return (
        pending.join(neighbour_states, "node")
        .withColumns(updates)
        .select(*pending.columns)
    )
