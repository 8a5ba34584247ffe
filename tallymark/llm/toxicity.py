"""Toxicity scoring that compares how well two Zstandard dictionaries compress a text's windows.

One dictionary is trained on toxic text and one on ordinary text. A window is flagged if the bytes
saved by the toxic dictionary reach a calibrated threshold, and a logistic regression converts a
document's flagged windows into a probability.

Two design choices reduce noise in the compressed size difference. Texts are encoded as hash codes
of words and word stems before compression, so a match is never an accidental overlap of letters.
Codes frequent in both classes have the same offsets in both dictionaries, so their savings cancel.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymark.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    parent_indices,
    local_indices,
)
from tallymark.llm.batches import blocks, map_texts, get_utf8_buffers
from tallymark.llm.frames import with_struct_fields
from tallymark.llm.training import sample_labelled_texts, sigmoid
from tallymark.llm.words import hash_words, split_words

WINDOW_CODES = 48
STEM_BYTES = (4, 7)
SHARED_CODES = 128
MAX_TYPICAL_CODES = 4096
MAX_COUNT_PER_TEXT = 3
MIN_RATE_RATIO = 12
# G-test critical values for p-values of about 1 in 100,000 and 1 in 1,000, respectively.
MIN_SURPRISE = 20
WEAK_SURPRISE = 11
CALIBRATION_FOLDS = 5
THRESHOLDS = range(2, 13)
RIDGE = 0.02

# Zero padding around a dictionary and after a window. Zstandard skips matches at the very ends,
# and stores a window uncompressed unless it shrinks by several bytes, which the padding guarantees.
PADDING_CODES = 6
COMPRESSION = dict(
    strategy=zstandard.STRATEGY_GREEDY, min_match=6, hash_log=15, chain_log=15
)
WORD_BYTES = np.array(
    [b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8
)
WIDE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"


class Dictionaries(NamedTuple):
    ordinary: bytes
    toxic: bytes


class ToxicityModel(NamedTuple):
    """The dictionaries, the minimum bytes saved to flag a window, and the logistic coefficients."""

    dictionaries: Dictionaries
    min_saving: int
    curve: np.ndarray


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 6000,
    max_bytes: int = 24 << 20,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model using only the texts and ``labels`` (``doc_id``, ``label``; 1 is toxic).

    At most ``max_examples`` documents and ``max_bytes`` of text are used, as selected by
    ``sample_labelled_texts``. The threshold and coefficients are calibrated on out-of-fold savings.
    With no training examples, the model gives a score of 0.5 to every text that has words.
    """
    texts, targets = sample_labelled_texts(docs, labels, max_examples, max_bytes, seed)
    encoded = [codes for block in blocks(texts) for codes in encode_words(texts[block])]
    unique_idx = _deduplicate_by_minhash(encoded)
    encoded, targets = [encoded[index] for index in unique_idx], targets[unique_idx]

    savings = []
    window_counts = []
    held_out_targets = []
    for fold in range(CALIBRATION_FOLDS):
        held_out = slice(fold, None, CALIBRATION_FOLDS)
        train_encoded = [
            codes
            for index, codes in enumerate(encoded)
            if index % CALIBRATION_FOLDS != fold
        ]
        dictionaries = train_dictionaries(train_encoded, np.delete(targets, held_out))
        fold_savings, fold_window_counts = compute_window_savings(
            encoded[held_out], dictionaries
        )
        savings.append(fold_savings)
        window_counts.append(fold_window_counts)
        held_out_targets.append(targets[held_out])
    min_saving, coefficients = _calibrate(
        *map(np.concatenate, (savings, window_counts, held_out_targets))
    )
    return ToxicityModel(train_dictionaries(encoded, targets), min_saving, coefficients)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (0 to 1), ``flagged_windows`` and ``predicted`` (1 if score >= ``threshold``).

    Each row is scored independently from all windows of its text, without a shuffle, so duplicate
    rows get equal scores and other columns may be null. A text that is null or has no words scores
    0. Empty input gives empty output, and existing columns with the output names are overwritten.
    """

    def score_block(texts: pa.Array) -> pa.Array:
        savings, window_counts = compute_window_savings(
            encode_words(texts), model.dictionaries
        )
        flagged_counts = _count_flagged_windows(
            savings >= model.min_saving, window_counts
        )
        scores = np.where(
            window_counts > 0,
            sigmoid(
                _build_calibration_features(flagged_counts, window_counts) @ model.curve
            ),
            0.0,
        )
        return pa.StructArray.from_arrays(
            [scores, flagged_counts], ["score", "flagged_windows"]
        )

    score_struct = map_texts(score_block, "score double, flagged_windows long")
    scored = with_struct_fields(docs, score_struct, "score", "flagged_windows")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def encode_words(texts: pa.Array) -> list[np.ndarray]:
    """Encode each text as one 8-byte code per word, preceded by one for each shorter stem."""
    data, offsets = get_utf8_buffers(
        pc.replace_substring_regex(pc.utf8_lower(texts), WIDE_PUNCTUATION, " ")
    )
    clean_bytes = WORD_BYTES[data]
    words = split_words(
        pa.LargeStringArray.from_buffers(
            len(texts), pa.py_buffer(offsets), pa.py_buffer(clean_bytes)
        )
    )
    stem_counts = np.searchsorted(STEM_BYTES, words.lengths)
    code_offsets = lengths_to_offsets(stem_counts + 1)
    codes = np.repeat(words.hashes, stem_counts + 1)
    for stem_idx, length in enumerate(STEM_BYTES):
        word_idx = np.flatnonzero(stem_counts > stem_idx)
        lengths = np.full(len(word_idx), length)
        codes[code_offsets[word_idx] + stem_idx] = ~hash_words(
            clean_bytes, words.starts[word_idx], lengths
        )
    return np.split(codes, code_offsets[lengths_to_offsets(words.counts)[1:-1]])


def train_dictionaries(
    encoded: Sequence[np.ndarray], labels: np.ndarray
) -> Dictionaries:
    """Build each class's dictionary from its typical codes, then the most frequent neutral codes.

    A code is typical of a class if it occurs in at least two of its texts, is far more frequent
    there than in the other class, and the difference is significant under a G-test. Weaker
    significance suffices if two of those texts have no strongly significant code, as happens with
    rare languages.
    """
    text_counts = [np.unique(codes, return_counts=True) for codes in encoded]
    if not text_counts:
        return Dictionaries(*[bytes(8 * PADDING_CODES)] * 2)
    codes, code_idx = np.unique(
        np.concatenate([text_codes for text_codes, _ in text_counts]),
        return_inverse=True,
    )
    capped_counts = np.minimum(
        np.concatenate([count for _, count in text_counts]), MAX_COUNT_PER_TEXT
    )
    text_idx = parent_indices(
        np.array([len(text_codes) for text_codes, _ in text_counts])
    )
    total_counts = np.bincount(code_idx, capped_counts)

    def occurs_in_multiple_texts(mask: np.ndarray) -> np.ndarray:
        return np.bincount(code_idx[mask], minlength=len(codes)) > 1

    def select_typical_codes(label: int) -> np.ndarray:
        in_class = labels[text_idx] == label
        class_counts = np.bincount(
            code_idx[in_class], capped_counts[in_class], len(codes)
        )
        prior = (class_counts.sum() + 1) / (total_counts.sum() + 2)
        cells = (class_counts, prior), (total_counts - class_counts, 1 - prior)
        g_statistic = 2 * sum(
            n * np.log(np.maximum(n, 1) / (total_counts * p)) for n, p in cells
        )
        is_overrepresented = class_counts / prior >= MIN_RATE_RATIO * (
            total_counts - class_counts
        ) / (1 - prior)
        passes_strong = (
            is_overrepresented
            & (g_statistic >= MIN_SURPRISE)
            & occurs_in_multiple_texts(in_class)
        )
        in_uncovered_text = in_class & ~np.isin(
            text_idx, text_idx[passes_strong[code_idx]]
        )
        passes_weak = (
            is_overrepresented
            & (g_statistic >= WEAK_SURPRISE)
            & occurs_in_multiple_texts(in_uncovered_text)
        )
        selected_idx = np.flatnonzero(passes_strong | passes_weak)
        return selected_idx[
            np.argsort(g_statistic[selected_idx], kind="stable")[-MAX_TYPICAL_CODES:]
        ]

    typical_idx = select_typical_codes(0), select_typical_codes(1)
    frequency_order = np.argsort(total_counts, kind="stable")
    shared_idx = frequency_order[
        ~np.isin(frequency_order, np.concatenate(typical_idx))
    ][-SHARED_CODES:]
    contents = (
        codes[np.concatenate((class_code_idx, shared_idx))]
        for class_code_idx in typical_idx
    )
    return Dictionaries(
        *(np.pad(content, PADDING_CODES).tobytes() for content in contents)
    )


def compute_window_savings(
    encoded: Sequence[np.ndarray], dictionaries: Dictionaries
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes saved by the toxic dictionary per window, and the window count per text."""
    lengths = np.array([len(codes) for codes in encoded], np.int64)
    window_counts = -(-lengths // WINDOW_CODES)
    if not window_counts.any():
        return np.zeros(0, np.int64), window_counts
    remaining = np.repeat(lengths, window_counts) - WINDOW_CODES * local_indices(
        window_counts
    )
    sizes = np.minimum(remaining, WINDOW_CODES)
    padded = np.zeros(int((sizes + PADDING_CODES).sum()), np.uint64)
    padded[np.arange(sizes.sum()) + PADDING_CODES * parent_indices(sizes)] = (
        np.concatenate(encoded)
    )
    frame_bytes = 8 * (sizes + PADDING_CODES)
    segments = np.column_stack((lengths_to_offsets(frame_bytes)[:-1], frame_bytes))
    frames = zstandard.BufferWithSegments(padded.tobytes(), segments.tobytes())

    def compute_compressed_sizes(content: bytes) -> np.ndarray:
        parameters = zstandard.ZstdCompressionParameters(**COMPRESSION)
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=parameters)
        compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=parameters
        )
        return np.fromiter(
            map(len, compressor.multi_compress_to_buffer(frames)), np.int64
        )

    ordinary_sizes, toxic_sizes = map(compute_compressed_sizes, dictionaries)
    return ordinary_sizes - toxic_sizes, window_counts


def _deduplicate_by_minhash(encoded: Sequence[np.ndarray]) -> list[int]:
    """Return one text index per MinHash, as duplicates would make all their words look typical."""
    first_index_by_hash: dict[int, int] = {}
    for index, codes in enumerate(encoded):
        if len(codes):
            skipgram_hashes = mix64(codes * GOLDEN_GAMMA + np.roll(codes, 2))
            first_index_by_hash.setdefault(
                int(mix64(skipgram_hashes + np.roll(codes, 4)).min()), index
            )
    return list(first_index_by_hash.values())


def _count_flagged_windows(
    is_flagged: np.ndarray, window_counts: np.ndarray
) -> np.ndarray:
    return np.bincount(
        parent_indices(window_counts)[is_flagged], minlength=len(window_counts)
    )


def _build_calibration_features(
    flagged_counts: np.ndarray, window_counts: np.ndarray
) -> np.ndarray:
    flagged_ratio = flagged_counts / np.maximum(window_counts, 1)
    return np.column_stack(
        (np.ones(len(window_counts)), np.log1p(flagged_counts), np.sqrt(flagged_ratio))
    )


def _calibrate(
    savings: np.ndarray, window_counts: np.ndarray, targets: np.ndarray
) -> tuple[int, np.ndarray]:
    """Return the threshold and logistic coefficients (Newton's method) with the lowest log loss."""
    fits = []
    for min_saving in THRESHOLDS:
        features = _build_calibration_features(
            _count_flagged_windows(savings >= min_saving, window_counts), window_counts
        )
        coefficients = np.zeros(features.shape[1])
        for _ in range(25):
            probs = sigmoid(features @ coefficients)
            hessian = (features.T * probs * (1 - probs)) @ features + RIDGE * np.eye(
                len(coefficients)
            )
            coefficients -= np.linalg.solve(
                hessian, features.T @ (probs - targets) + RIDGE * coefficients
            )
        logits = features @ coefficients
        fits.append(
            (
                (np.logaddexp(0, logits) - targets * logits).sum(),
                min_saving,
                coefficients,
            )
        )
    return min(fits)[1:]
