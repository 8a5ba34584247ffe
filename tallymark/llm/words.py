"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymark.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, mix64, local_indices
from tallymark.llm.batches import get_utf8_buffers

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """All words in a batch, in order. Starts and lengths are in bytes; counts are per text."""

    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and compute a 64-bit hash per word, ignoring ASCII case."""
    data, text_offsets = get_utf8_buffers(pc.ascii_lower(texts))
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts
    counts = np.diff(np.searchsorted(starts, text_offsets))
    return Words(starts, lengths, hash_words(data, starts, lengths), counts)


def hash_words(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each word in 8-byte chunks, salting each chunk with its offset in the word."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    chunk_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    hashes = mix64(chunk_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long_word_idx = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, extra_chunk_counts)
    offsets = 8 * (local_indices(extra_chunk_counts) + 1)
    chunks = (
        chunk_view[starts[word_idx] + offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
    )
    chunk_hashes = mix64(chunks + offsets.astype(np.uint64) * GOLDEN_GAMMA)
    hashes[long_word_idx] += np.add.reduceat(
        chunk_hashes, lengths_to_offsets(extra_chunk_counts)[:-1]
    )
    return mix64(hashes + lengths.astype(np.uint64) * GOLDEN_GAMMA)
