"""A ball tree for maximum inner-product search over one shard of integer vectors.

Scores within a ball are bounded by ``query . centre + |query| * radius`` (Ram and Gray, "Maximum
Inner-Product Search Using Cone Trees", 2012). The tree is complete: node ``n`` has the children
``2n`` and ``2n + 1``, and the root is node 1.
"""

from __future__ import annotations

import heapq
import io
from typing import NamedTuple

import numpy as np

NO_SCORE = -np.iinfo(np.int64).max
NO_ID = np.iinfo(np.int64).max
# Bounds are doubles, so each radius is padded by this relative margin to cover rounding errors.
SAFETY_MARGIN = 1e-9


class BallTree(NamedTuple):
    ids: np.ndarray
    vectors: np.ndarray
    extents: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    lowest_ids: np.ndarray

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **self._asdict())
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> BallTree:
        return cls(**np.load(io.BytesIO(data)))


def build_tree(ids: np.ndarray, vectors: np.ndarray, leaf_rows: int) -> BallTree:
    """Build a tree by repeated median splits along the axis between two distant vectors."""
    num_leaves = 1 << max(0, (len(ids) // leaf_rows).bit_length() - 1)
    order = np.argsort(ids)
    extents = np.zeros((2 * num_leaves, 2), np.int64)
    centres = np.zeros((2 * num_leaves, vectors.shape[1]))
    radii = np.zeros(2 * num_leaves)
    lowest_ids = np.zeros(2 * num_leaves, np.int64)
    extents[1] = 0, len(ids)
    for node in range(1, 2 * num_leaves):
        start, stop = extents[node]
        members = order[start:stop]
        points = vectors[members].astype(np.float64)
        centres[node], lowest_ids[node] = points.mean(axis=0), ids[members].min()
        distances = np.linalg.norm(points - centres[node], axis=1)
        radius = distances.max()
        radii[node] = radius + SAFETY_MARGIN * (radius + np.linalg.norm(centres[node]))
        if node < num_leaves:
            offsets = points - points[distances.argmax()]
            axis = offsets[np.linalg.norm(offsets, axis=1).argmax()]
            order[start:stop] = members[np.argsort(offsets @ axis, kind="stable")]
            middle = (start + stop) // 2
            extents[2 * node], extents[2 * node + 1] = (start, middle), (middle, stop)
    return BallTree(ids[order], vectors[order], extents, centres, radii, lowest_ids)


def outranks(
    scores: np.ndarray, ids: np.ndarray, other_scores: np.ndarray, other_ids: np.ndarray
) -> np.ndarray:
    return (scores > other_scores) | ((scores == other_scores) & (ids < other_ids))


def inner_products(
    queries: np.ndarray, vectors: np.ndarray, max_magnitude: float
) -> np.ndarray:
    """Compute exact inner products bounded by ``max_magnitude``, clamping on int64 overflow."""
    if max_magnitude < 2.0**62:
        return queries @ vectors.T
    exact_products = queries.astype(object) @ vectors.astype(object).T
    return exact_products.clip(NO_SCORE, -NO_SCORE).astype(np.int64)


def search_tree(
    tree: BallTree,
    query_ids: np.ndarray,
    queries: np.ndarray,
    scores: np.ndarray,
    ids: np.ndarray,
) -> int:
    """Update each query's top-k ``scores`` and ``ids`` in place; return the inner-product count.

    Queries traverse the tree as a batch. Nodes are visited best-first by their highest upper bound,
    and a branch is pruned for a query as soon as the bound cannot outrank its current k-th result.
    """
    points = queries.astype(np.float64)
    norms = np.linalg.norm(points, axis=1)
    max_magnitude = norms.max() * (np.linalg.norm(tree.centres[1]) + tree.radii[1])
    heap: list[tuple[float, int, np.ndarray, np.ndarray]] = []
    num_products = 0

    def push_node(node: int, active: np.ndarray) -> None:
        bounds = np.floor(
            points[active] @ tree.centres[node] + norms[active] * tree.radii[node]
        )
        heapq.heappush(heap, (-bounds.max(), node, active, bounds.clip(NO_SCORE)))

    push_node(1, np.arange(len(queries)))
    while heap:
        _, node, active, bounds = heapq.heappop(heap)
        can_improve = outranks(
            bounds, tree.lowest_ids[node], scores[active, -1], ids[active, -1]
        )
        active = active[can_improve]
        if not len(active):
            continue
        if 2 * node < len(tree.radii):
            push_node(2 * node, active)
            push_node(2 * node + 1, active)
            continue
        leaf = slice(*tree.extents[node])
        leaf_ids = tree.ids[leaf]
        leaf_scores = inner_products(queries[active], tree.vectors[leaf], max_magnitude)
        num_products += leaf_scores.size
        is_better = outranks(
            leaf_scores, leaf_ids, scores[active, -1:], ids[active, -1:]
        )
        is_better &= leaf_ids != query_ids[active, None]
        improved = is_better.any(axis=1)
        active, is_better = active[improved], is_better[improved]
        all_scores = np.hstack(
            (scores[active], np.where(is_better, leaf_scores[improved], NO_SCORE))
        )
        all_ids = np.hstack((ids[active], np.where(is_better, leaf_ids, NO_ID)))
        top_k = np.lexsort((all_ids, -all_scores))[:, : scores.shape[1]]
        scores[active] = np.take_along_axis(all_scores, top_k, axis=1)
        ids[active] = np.take_along_axis(all_ids, top_k, axis=1)
    return num_products
