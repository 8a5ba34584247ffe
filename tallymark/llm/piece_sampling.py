"""Encode texts as multiple distinct sampled SentencePiece segmentations, and decode them.

Training on different segmentations of a text regularises a model (Kudo, "Subword Regularization",
2018). Each text is encoded within its partition, with noise seeded by its key, so reruns and task
retries produce the same ids regardless of partitioning.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymark.llm.arrays import lengths_to_offsets, mix64
from tallymark.llm.batches import blocks, sanitize_text
from tallymark.llm.gumbel_search import PathSearch, log_inclusion
from tallymark.llm.piece_lattice import (
    Lattice,
    Vocabulary,
    load_vocabulary,
    decode_to_bytes,
)

DEFAULT_MODEL = "piece_bpe_32k.model"
# A lattice uses about 80x the memory of its input texts, so keep the blocks small.
LATTICE_TEXT_BYTES = 512 << 10
ENCODINGS_SCHEMA = (
    "doc_id long, sample int, ids array<int>, n_tokens int, log_prob double, log_inclusion double,"
    " round_trip boolean"
)


def read_vocabulary(model_path: str | None = None) -> Vocabulary:
    """Load a SentencePiece vocabulary, defaulting to the model in ``$TOKENIZER_DIR``."""
    return load_vocabulary(
        model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def sample_encodings(
    docs: DataFrame,
    vocabulary: Vocabulary,
    samples: int = 2,
    *,
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Sample ``samples`` distinct segmentations of each full text, one row per segmentation.

    Each row has the ``doc_id``, the zero-based ``sample`` index, the piece ``ids`` and their count
    ``n_tokens``. ``log_prob`` is the segmentation's log-probability given the text; a smaller
    ``alpha`` makes the distribution more uniform. ``log_inclusion`` is its log inclusion
    probability, so the weights ``exp(log_prob - log_inclusion)`` give unbiased estimates.
    ``round_trip`` indicates whether the ids decode back to the text.

    If a text has fewer segmentations than requested, all are returned. A null or empty text has
    one segmentation with no ids. Rows with the same ``doc_id``, including null, share a seed, so
    duplicate rows are encoded identically. Empty input gives empty output, and other columns are
    ignored.
    """
    _check_samples(samples)
    encode_fn = partial(encode_block, samples=samples, alpha=alpha)
    return _encode_blocks(
        _select_seeded_texts(docs, seed), vocabulary, encode_fn, ENCODINGS_SCHEMA
    )


def encode_mixture(
    docs: DataFrame,
    vocabulary: Vocabulary,
    variants: int = 2,
    *,
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Encode a mixture, sampling distinct segmentations for repeated documents.

    Rows with the same ``doc_id`` and text are occurrences of one document. A document gets one
    distinct segmentation per occurrence, capped at ``variants`` and at the number available. The
    added ``uses`` column distributes the occurrences evenly across the segmentations, so it sums
    to the input row count. Otherwise this behaves like ``sample_encodings``.
    """
    _check_samples(variants)

    def encode_with_uses(block: pa.RecordBatch, vocab: Vocabulary) -> pa.RecordBatch:
        uses = block["count"].to_numpy()
        encoded = encode_block(block, vocab, np.minimum(uses, variants), alpha)
        sample_idx = encoded["sample"].to_numpy()
        text_idx = np.cumsum(sample_idx == 0) - 1
        base_uses, remainder = np.divmod(uses, np.bincount(text_idx))
        return encoded.append_column(
            "uses", pa.array(base_uses[text_idx] + (sample_idx < remainder[text_idx]))
        )

    counts_df = (
        _select_seeded_texts(docs, seed).groupBy("doc_id", "seed", "text").count()
    )
    return _encode_blocks(
        counts_df, vocabulary, encode_with_uses, f"{ENCODINGS_SCHEMA}, uses long"
    )


def decode_ids(encodings: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace the ``text`` column by decoding ``ids``.

    A null array decodes to null. Control pieces and null or unknown ids are skipped, and invalid
    UTF-8 bytes are replaced with U+FFFD.
    """
    broadcast_vocab = encodings.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def decode(ids: pa.Array) -> pa.Array:
        return pc.if_else(
            ids.is_valid(),
            decode_to_bytes(Vocabulary(*broadcast_vocab.value), ids),
            None,
        )

    valid_ids = F.filter(
        "ids", lambda piece_id: piece_id.between(0, len(vocabulary.spellings) - 1)
    )
    decoded_bytes = F.arrow_udf(decode, "binary")(valid_ids)
    return encodings.withColumn("text", F.make_valid_utf8(decoded_bytes.cast("string")))


def encode_block(
    block: pa.RecordBatch,
    vocabulary: Vocabulary,
    samples: int | np.ndarray,
    alpha: float,
) -> pa.RecordBatch:
    """Encode rows of ``doc_id``, ``seed`` and ``text``. ``samples`` may differ by row."""
    seeds = block["seed"].to_numpy().view(np.uint64)
    lattice = Lattice(vocabulary, block["text"], alpha)
    sample_counts = np.broadcast_to(samples, len(block))
    draws = [
        lattice.draw_paths(mix64(seeds + np.uint64(i)))
        for i in range(sample_counts.max())
    ]
    records = []
    for text_idx, seed in enumerate(seeds.tolist()):
        paths, threshold = PathSearch(lattice, text_idx, seed).best_paths(
            draws[: sample_counts[text_idx]]
        )
        for sample_idx, (edges, log_probs) in enumerate(paths):
            log_prob = float(log_probs[-1])
            piece_ids = lattice.piece.take(edges)
            records.append(
                (
                    text_idx,
                    sample_idx,
                    piece_ids,
                    log_prob,
                    log_inclusion(log_prob, threshold),
                )
            )

    text_indices, sample_indices, piece_ids, log_probs, log_inclusions = zip(*records)
    source_rows = block.take(pa.array(text_indices))
    token_counts = np.array([len(ids) for ids in piece_ids], np.int32)
    ids = pa.ListArray.from_arrays(
        lengths_to_offsets(token_counts).astype(np.int32), np.concatenate(piece_ids)
    )
    return pa.record_batch(
        {
            "doc_id": source_rows["doc_id"],
            "sample": pa.array(sample_indices, pa.int32()),
            "ids": ids,
            "n_tokens": token_counts,
            "log_prob": pa.array(log_probs),
            "log_inclusion": pa.array(log_inclusions),
            "round_trip": pc.equal(
                decode_to_bytes(vocabulary, ids), source_rows["text"].cast(pa.binary())
            ),
        }
    )


def _check_samples(samples: int) -> None:
    if samples < 1:
        raise ValueError("At least one segmentation must be drawn.")


def _select_seeded_texts(docs: DataFrame, seed: int) -> DataFrame:
    doc_id = F.col("doc_id").cast("long")
    return docs.select(
        doc_id.alias("doc_id"),
        F.xxhash64(F.lit(seed), doc_id).alias("seed"),
        sanitize_text().alias("text"),
    )


def _encode_blocks(
    df: DataFrame,
    vocabulary: Vocabulary,
    encode_fn: Callable[[pa.RecordBatch, Vocabulary], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"], LATTICE_TEXT_BYTES):
                yield encode_fn(batch[block], Vocabulary(*broadcast_vocab.value))

    return df.mapInArrow(encode_partition, schema)
