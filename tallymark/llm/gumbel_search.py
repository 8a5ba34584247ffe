"""Sampling distinct paths through a text's lattice by A* search on Gumbel-perturbed scores.

Adding independent Gumbel noise to the log-probability of every path and keeping the top k is
sampling without replacement (Kool et al., "Stochastic Beams and Where to Find Them", 2019). The
noise is generated top-down: the maximum perturbed score in a set of paths is itself a Gumbel
variable located at the set's log-probability, so it is an exact search heuristic (Maddison et
al., "A* Sampling", 2014). When a set is split, one subset, sampled by probability, inherits its
score, and the others get new scores from Gumbel distributions truncated at that score.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from itertools import count
from random import Random
from typing import NamedTuple

import numpy as np

from tallymark.llm.piece_lattice import Lattice


class Path(NamedTuple):
    """A path's edges and cumulative log-probabilities, starting with the empty prefix."""

    edges: np.ndarray
    log_probs: np.ndarray


class Prefix(NamedTuple):
    """All paths that follow ``path`` for ``steps`` edges and then take ``edge``."""

    path: Path
    steps: int
    edge: int


class DeviationRange(NamedTuple):
    """All paths that first deviate from ``path`` at a step in ``[first, stop)``."""

    path: Path
    first: int
    stop: int


class PathSearch:
    """A* search over the paths of a single text in a lattice."""

    def __init__(self, lattice: Lattice, text: int, seed: int):
        self._lattice = lattice
        self._start, self._stop = lattice.text_borders[text : text + 2]
        self._random = Random(seed)
        self._agenda: list[tuple[float, int, Prefix | DeviationRange]] = []
        self._arrivals = count()

    def best_paths(
        self, samples: Sequence[tuple[np.ndarray, np.ndarray]]
    ) -> tuple[list[Path], float]:
        """Return up to ``len(samples)`` distinct paths and the best remaining perturbed score.

        Within the top-scoring set, the path that inherits the score is an ordinary random path,
        so each descent takes its remaining chunks from one of the lattice's ``samples``.
        """
        score = self._gumbel(0.0)
        paths = [self._descend([], self._start, samples[0])]
        self._offer_departures(paths[0], 0, len(paths[0].edges), score)
        while self._agenda and len(paths) < len(samples):
            neg_score, _, best = heapq.heappop(self._agenda)
            score = -neg_score
            path, steps, edge = (
                self._split(best, score) if isinstance(best, DeviationRange) else best
            )
            head = [path.edges[:steps], self._finish_chunk(edge)]
            head_end = self._start + sum(
                self._lattice.length[part].sum() for part in head
            )
            paths.append(self._descend(head, head_end, samples[len(paths)]))
            self._offer_departures(paths[-1], steps + 1, len(paths[-1].edges), score)
        return paths, -self._agenda[0][0] if self._agenda else -math.inf

    def _descend(
        self, head: list, head_end: int, sample: tuple[np.ndarray, np.ndarray]
    ) -> Path:
        sampled_edges, starts = sample
        tail = sampled_edges[
            starts.searchsorted(head_end) : starts.searchsorted(self._stop)
        ]
        edges = np.concatenate((*head, tail), dtype=np.int64)
        log_probs = np.zeros(len(edges) + 1)
        self._lattice.log_chance.take(edges).cumsum(out=log_probs[1:])
        return Path(edges, log_probs)

    def _finish_chunk(self, edge: int) -> list[int]:
        edges = [edge]
        while node := self._lattice.target[edges[-1]]:
            edges.append(self._choose(self._lattice.edges_of(node)))
        return edges

    def _split(self, deviations: DeviationRange, score: float) -> Prefix:
        """Sample the deviation that inherits ``score``, and push the rest onto the heap."""
        path, first, stop = deviations
        cum_probs = -np.expm1(
            path.log_probs[first + 1 : stop + 1] - path.log_probs[first]
        )
        step = first + int(
            cum_probs.searchsorted((1 - self._random.random()) * cum_probs[-1])
        )
        self._offer_departures(path, first, step, score)
        self._offer_departures(path, step + 1, stop, score)

        path_edge = path.edges[step]
        node = self._lattice.source[path_edge]
        other_edges = [
            edge for edge in self._lattice.edges_of(node) if edge != path_edge
        ]
        sampled_edge = self._choose(other_edges)
        for edge in other_edges:
            if edge != sampled_edge:
                log_prob = path.log_probs[step] + self._lattice.log_chance[edge]
                self._offer(Prefix(path, step, edge), log_prob, score)
        return Prefix(path, step, sampled_edge)

    def _choose(self, edges: Sequence[int]) -> int:
        return max(edges, key=lambda edge: self._gumbel(self._lattice.log_chance[edge]))

    def _offer_departures(
        self, path: Path, first: int, stop: int, max_score: float
    ) -> None:
        on_path_log_prob = path.log_probs[stop] - path.log_probs[first]
        if on_path_log_prob < 0:
            log_prob = path.log_probs[first] + math.log(-math.expm1(on_path_log_prob))
            self._offer(DeviationRange(path, first, stop), log_prob, max_score)

    def _offer(
        self, paths: Prefix | DeviationRange, log_prob: float, max_score: float
    ) -> None:
        neg_score = np.logaddexp(-max_score, -self._gumbel(log_prob))
        heapq.heappush(self._agenda, (neg_score, next(self._arrivals), paths))

    def _gumbel(self, location: float) -> float:
        return location - math.log(self._random.expovariate(1.0) or math.ulp(0.0))


def log_inclusion(log_prob: float, threshold: float) -> float:
    """Return the log-probability that a path's perturbed score exceeds ``threshold``."""
    margin = log_prob - threshold
    return margin if margin < -30 else math.log(-math.expm1(-math.exp(min(margin, 30))))
