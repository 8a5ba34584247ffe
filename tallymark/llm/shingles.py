"""Hashed word n-gram (shingle) sets, and a prefilter for documents with no near duplicate."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymark.llm.arrays import (
    lengths_to_offsets,
    mix64,
    parent_indices,
    run_start_mask,
)
from tallymark.llm.batches import blocks, sanitize_text
from tallymark.llm.words import split_words

MIN_FRAGMENTS = 64
TEXT_BYTES_PER_FRAGMENT = 24 << 20
# Extra fraction of the hash range to scan, on top of the fraction of n-grams allowed to differ.
PREFILTER_MARGIN = 0.12


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``width`` words as sorted 64-bit hashes.

    A shorter text yields one shingle, and a text without words yields none.
    """
    words = split_words(texts)
    padded = np.zeros(len(words.hashes) + width * (len(texts) + 1), np.uint64)
    padded[np.arange(len(words.hashes)) + width * parent_indices(words.counts)] = (
        words.hashes
    )
    factors = mix64(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    hashes = mix64(
        sum(padded[shift : shift - width] * factors[shift] for shift in range(width))
    )

    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    starts = lengths_to_offsets(words.counts + width)
    sorted_shingles = (
        np.sort(hashes[start : start + count]) for start, count in zip(starts, counts)
    )
    return [shingles[run_start_mask(shingles)] for shingles in sorted_shingles]


def build_shingle_table(texts: DataFrame, width: int) -> DataFrame:
    """Return shingles per ``doc_id`` as ``elements``, with ``size`` and a 128-bit ``digest``."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets, sizes in _iter_shingle_blocks(batches, width):
            offsets = lengths_to_offsets(sizes).astype(np.int32)
            elements = pa.ListArray.from_arrays(
                offsets, np.concatenate(sets).view(np.int64)
            )
            digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
            yield pa.record_batch(
                {"doc_id": ids, "size": sizes, "digest": digests, "elements": elements}
            )

    schema = "doc_id long, size long, digest binary, elements array<long>"
    return texts.select("doc_id", sanitize_text().alias("text")).mapInArrow(
        shingle_batches, schema
    )


def find_isolated_documents(
    texts: DataFrame, width: int, percent: int, text_bytes: int
) -> DataFrame:
    """Return the ``doc_id`` and ``size`` of documents with too many unshared shingles to be linked.

    Only the leading fragments of the hash range are shuffled. That is enough to prove most unique
    texts isolated; the others are not reported. A task emits a frequent shingle only once, so it
    cannot skew its fragment. ``text_bytes`` determines the number of fragments.
    """
    num_fragments = max(MIN_FRAGMENTS, text_bytes // TEXT_BYTES_PER_FRAGMENT)
    scan_fraction = min(1.0, 1 - percent / 100 + PREFILTER_MARGIN)
    fragment_width = np.uint64(int(2**63 * scan_fraction) // num_fragments * 2 - 1)

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequent = np.zeros(0, np.uint64)
        for ids, sets, sizes in _iter_shingle_blocks(batches, width):
            shingles = np.concatenate(sets)
            scanned_idx = np.flatnonzero(
                shingles < fragment_width * np.uint64(num_fragments)
            )
            shingles, first_idx, counts = np.unique(
                shingles[scanned_idx], True, return_counts=True
            )
            should_emit = ~np.isin(shingles, frequent, assume_unique=True)
            frequent = shingles[(counts > 1) | ~should_emit]
            shingles = shingles[should_emit]
            first_idx = first_idx[should_emit]
            counts = counts[should_emit]
            # Owner index len(sets) is a sentinel for "multiple documents", and has size 0.
            owner_idx = np.where(
                counts == 1, parent_indices(sizes)[scanned_idx[first_idx]], len(sets)
            )
            fragment_ids = (shingles // fragment_width).astype(np.int64)
            order = np.argsort(fragment_ids * (len(sets) + 1) + owner_idx)
            run_starts = np.flatnonzero(run_start_mask(fragment_ids))
            offsets = np.append(run_starts, len(fragment_ids)).astype(np.int32)
            columns = {
                "shingles": shingles[order].view(np.int64),
                "owners": np.append(ids, 0)[owner_idx[order]],
                "sizes": np.append(sizes, 0).astype(np.int32)[owner_idx[order]],
            }
            list_arrays = {
                name: pa.ListArray.from_arrays(offsets, columns[name])
                for name in columns
            }
            yield pa.record_batch({"fragment": fragment_ids[run_starts], **list_arrays})

    def count_unshared_shingles(fragment: pa.Table) -> pa.Table:
        shingles, owners, sizes = (
            pc.list_flatten(fragment[name]).to_numpy()
            for name in ("shingles", "owners", "sizes")
        )
        order = np.argsort(shingles)
        is_run_start = run_start_mask(shingles[order])
        singleton_idx = order[is_run_start & np.append(is_run_start[1:], True)]
        unshared = pa.table(
            {"doc_id": owners[singleton_idx], "size": sizes[singleton_idx]}
        )
        totals = unshared.group_by(["doc_id", "size"], use_threads=False).aggregate(
            [([], "count_all")]
        )
        return totals.rename_columns({"count_all": "own"})

    segments = texts.select("doc_id", sanitize_text().alias("text")).mapInArrow(
        partition_shingles,
        "fragment long, shingles array<long>, owners array<long>, sizes array<int>",
    )
    return (
        segments.groupBy("fragment")
        .applyInArrow(count_unshared_shingles, "doc_id long, size int, own long")
        .groupBy("doc_id", F.col("size").cast("long").alias("size"))
        .agg(F.sum("own").alias("own"))
        .filter(f"size > 0 AND 100 * (size - own) < {percent} * size")
        .drop("own")
    )


def _iter_shingle_blocks(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, list[np.ndarray], np.ndarray]]:
    for batch in batches:
        for block in blocks(batch["text"]):
            sets = compute_shingle_sets(batch["text"][block], width)
            yield batch["doc_id"][block].to_numpy(), sets, np.array(
                [len(shingles) for shingles in sets]
            )
