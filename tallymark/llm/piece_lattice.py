"""The lattice of all possible tokenizations of texts under a SentencePiece vocabulary.

Texts are split into chunks, roughly words, at every boundary that no piece can span. Chunks are
segmented independently of each other, so a block of texts needs the lattice of each distinct chunk
only once, and path sampling can be vectorized across chunks.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from tallymark.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    parent_indices,
    local_indices,
)
from tallymark.llm.batches import get_utf8_buffers

SPACE_MARK = "▁"
NORMALIZATION_PROBE = " ﬁ  A\n"


class Vocabulary(NamedTuple):
    """The bytes and log-probability of each piece id, and a byte trie of the pieces.

    Trie state 0 is the dead state and 1 is the root. ``children`` is the transition table, with a
    row for each state that has children; ``rows`` maps each state to its row.
    """

    spellings: pa.Array
    log_probs: np.ndarray
    byte_ids: np.ndarray
    rows: np.ndarray
    children: np.ndarray
    piece_at: np.ndarray
    can_span: np.ndarray


def load_vocabulary(model_path: str) -> Vocabulary:
    """Load a lossless model, which must preserve text, add a leading space and have byte fallback.

    A unigram model's scores are already log-probabilities. A BPE model's scores only rank its
    merges, so its piece probabilities are derived from the piece ids using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=str(model_path))
    ids = range(model.get_piece_size())
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    expected = f" {NORMALIZATION_PROBE}".replace(" ", SPACE_MARK)
    if (
        not all(map(model.is_byte, byte_ids))
        or model.normalize(NORMALIZATION_PROBE) != expected
    ):
        raise ValueError(
            f"{model_path} is not lossless: it changes texts or lacks byte pieces."
        )

    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    pieces = {
        piece_id: model.id_to_piece(piece_id).replace(SPACE_MARK, " ").encode()
        for piece_id in ids
        if not any(check(piece_id) for check in special_checks)
    }
    bytes_by_id = pieces | {
        piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)
    }
    log_probs = np.array([model.get_score(piece_id) for piece_id in ids])
    if np.all(log_probs == np.round(log_probs)):
        ranks = np.full(len(ids), len(ids))
        ranks[list(pieces)] = np.arange(1, len(pieces) + 1)
        log_probs = -np.log(ranks * np.sum(1 / ranks))
    piece_bytes = pa.array(
        [bytes_by_id.get(piece_id, b"") for piece_id in ids], pa.binary()
    )
    return Vocabulary(
        piece_bytes, log_probs, np.array(byte_ids, np.int32), *_index_pieces(pieces)
    )


def _index_pieces(pieces: dict[int, bytes]) -> tuple[np.ndarray, ...]:
    transitions: dict[tuple[int, int], int] = {}
    terminals = {}
    can_span = np.zeros((256, 256), bool)
    for piece_id, piece_bytes in pieces.items():
        state = 1
        for byte in piece_bytes:
            state = transitions.setdefault((state, byte), len(transitions) + 2)
        terminals[state] = piece_id
        for pair in zip(piece_bytes, piece_bytes[1:]):
            can_span[pair] = True
    parents, labels = np.array(list(transitions)).T
    internal_states = np.unique(parents)
    rows = np.zeros(len(transitions) + 2, np.int32)
    rows[internal_states] = np.arange(1, len(internal_states) + 1)
    children = np.zeros((len(internal_states) + 1, 256), np.min_scalar_type(len(rows)))
    children[rows[parents], labels] = list(transitions.values())
    piece_at = np.full(len(rows), -1, np.int32)
    piece_at[list(terminals)] = list(terminals.values())
    return rows, children, piece_at, can_span


def decode_to_bytes(vocabulary: Vocabulary, ids: pa.ListArray) -> pa.Array:
    """Decode each list of ids to bytes, dropping the leading space and any control pieces."""
    pieces = vocabulary.spellings.take(ids.values)
    decoded = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, pieces), b"")
    return pc.if_else(
        pc.starts_with(decoded, " "),
        pc.binary_replace_slice(decoded, 0, 1, b""),
        decoded,
    )


class Lattice:
    """The tokenization lattice for a block of texts, with a transition probability per edge.

    A node is a byte position in a distinct chunk. Node 0 is the end of every chunk, and the others
    are numbered by their distance from it. A node's edges are contiguous, longest piece first.
    Sampling successive edges by ``log_chance`` gives a path with a probability proportional to the
    product of its pieces' probabilities, each raised to ``alpha``.
    """

    def __init__(self, vocabulary: Vocabulary, texts: pa.Array, alpha: float):
        prefixed = pc.if_else(
            pc.equal(texts, ""), "", pc.binary_replace_slice(texts, 0, 0, " ")
        )
        data, self.text_borders = get_utf8_buffers(prefixed)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~vocabulary.can_span.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[self.text_borders] = True
        self.chunk_borders = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(self.chunk_borders), pa.py_buffer(data)]
        chunks = pa.Array.from_buffers(
            pa.large_binary(), len(self.chunk_borders) - 1, buffers
        )
        chunks = chunks.dictionary_encode()
        self.entries = self._build(vocabulary, chunks.dictionary, alpha)[
            chunks.indices.to_numpy()
        ]

    def _build(
        self, vocabulary: Vocabulary, chunks: pa.Array, alpha: float
    ) -> np.ndarray:
        """Build the nodes and edges, and return each chunk's start node."""
        data, offsets = get_utf8_buffers(chunks)
        sizes = np.diff(offsets)
        longest_first = np.argsort(-sizes)
        layer_sizes = np.cumsum(np.bincount(sizes)[:0:-1])[::-1]
        layer_offsets = 1 + lengths_to_offsets(layer_sizes)
        distance = 1 + parent_indices(layer_sizes)
        chunk_rank = local_indices(layer_sizes)
        positions = offsets[1:][longest_first][chunk_rank] - distance

        degrees, self.piece, self.length = _match_pieces(
            vocabulary, data, positions, distance
        )
        self.first_edge = lengths_to_offsets(np.append(0, degrees))
        source = parent_indices(degrees)
        remaining = distance[source] - self.length
        self.target = np.where(
            remaining > 0, layer_offsets[remaining - 1] + chunk_rank[source], 0
        ).astype(np.int32)
        self.source = (source + 1).astype(np.int32)

        # Backward pass: sum the weights of all paths from each node to the end, nearest first.
        self.log_chance = alpha * vocabulary.log_probs[self.piece]
        log_beta = np.zeros(layer_offsets[-1])
        for first, last in zip(layer_offsets[:-1].tolist(), layer_offsets[1:].tolist()):
            start = self.first_edge[first]
            stop = self.first_edge[last]
            edge_scores = self.log_chance[start:stop]
            edge_scores += log_beta[self.target[start:stop]]
            log_beta[first:last] = np.logaddexp.reduceat(
                edge_scores, self.first_edge[first:last] - start
            )
        self.log_chance -= log_beta[self.source]

        self.chance_so_far = np.exp(self.log_chance)
        edges = self.first_edge[1:-1]
        stops = self.first_edge[2:]
        while (has_next := edges + 1 < stops).any():
            edges = edges[has_next] + 1
            stops = stops[has_next]
            self.chance_so_far[edges] += self.chance_so_far[edges - 1]
        self.chance_so_far[self.first_edge[2:] - 1] = np.inf

        start_nodes = np.empty(len(sizes), np.int64)
        start_nodes[longest_first] = layer_offsets[
            sizes[longest_first] - 1
        ] + np.arange(len(sizes))
        return start_nodes

    def edges_of(self, node: int) -> range:
        return range(self.first_edge[node], self.first_edge[node + 1])

    def draw_paths(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sample one path per text, and return all edges in order with their start byte offsets.

        Each random draw depends only on the text's seed and the position within that text.
        """
        position = self.chunk_borders[:-1]
        node = self.entries
        chunk_counts = np.diff(np.searchsorted(position, self.text_borders))
        base_seeds = seeds - self.text_borders[:-1].astype(np.uint64) * GOLDEN_GAMMA
        chunk_seeds = np.repeat(base_seeds, chunk_counts)
        sampled_edges = np.full(self.text_borders[-1], -1, np.int32)
        while len(node):
            uniform = (
                mix64(chunk_seeds + position.view(np.uint64) * GOLDEN_GAMMA) >> 11
            ) * 2.0**-53
            edge = self.first_edge[node]
            pending = np.flatnonzero(uniform >= self.chance_so_far[edge])
            while len(pending):
                edge[pending] += 1
                pending = pending[uniform[pending] >= self.chance_so_far[edge[pending]]]
            sampled_edges[position] = edge
            node = self.target[edge]
            active = np.flatnonzero(node)
            position = (position + self.length[edge])[active]
            node = node[active]
            chunk_seeds = chunk_seeds[active]
        starts = np.flatnonzero(sampled_edges >= 0)
        return sampled_edges[starts], starts


def _match_pieces(
    vocabulary: Vocabulary,
    data: np.ndarray,
    positions: np.ndarray,
    max_lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Match all positions against the trie; return out-degrees and each edge's piece and length.

    A position with no matching piece gets its byte-fallback piece.
    """
    matches = []
    counts = np.zeros(len(positions), np.int64)
    active = np.arange(len(positions))
    state = np.ones(len(positions), np.int64)
    while len(active):
        length = len(matches) + 1
        byte = data[positions[active] + length - 1]
        state = vocabulary.children.take(vocabulary.rows[state] << 8 | byte)
        piece = vocabulary.piece_at[state]
        found = np.flatnonzero(piece >= 0)
        matches.append((active[found], piece[found]))
        counts[active[found]] += 1
        extendable = np.flatnonzero((state > 0) & (max_lengths[active] > length))
        active = active[extendable]
        state = state[extendable]

    degrees = np.maximum(counts, 1)
    pieces = np.repeat(vocabulary.byte_ids[data[positions]], degrees)
    lengths = np.ones(len(pieces), np.int16)
    write_offsets = lengths_to_offsets(degrees)[1:]
    for length, (matched, piece) in enumerate(matches, 1):
        write_offsets[matched] = slots = write_offsets[matched] - 1
        pieces[slots], lengths[slots] = piece, length
    return degrees, pieces, lengths
