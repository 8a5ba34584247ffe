"""Score document quality with attention-based multiple-instance learning.

A document is a bag of passages, and only the bag has a label. Each passage is encoded, a gated
attention layer weights the passages, and a logistic unit scores their weighted mean (Ilse et al.,
"Attention-based Deep Multiple Instance Learning", 2018). The model therefore learns which passages
determine the label, such as a single spam section in a long page.

The encoder takes style features, such as character class and word repetition ratios, and a lexical
feature based on per-word weights trained jointly with the network. Those weights are regularised
more strongly than the others, so they matter mainly where style cannot explain the labels.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymark.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    gather_indices,
    mix64,
    parent_indices,
    local_indices,
    run_start_mask,
)
from tallymark.llm.batches import blocks, map_texts, get_utf8_buffers
from tallymark.llm.training import Weights, sample_labelled_texts, minimise, sigmoid
from tallymark.llm.words import split_words

PASSAGE_WORDS = 64
HIDDEN_UNITS = 16
ATTENTION_UNITS = 8
TRAINING_STEPS = 600
BAGS_PER_STEP = 128
WEIGHT_DECAY = 1e-4
LEXICON_BUCKETS = 1 << 16
LEXICON_DECAY = 1e-3

# Character classes whose ratios are used as passage features. Lowercase and accented letters are
# left out so that the features capture writing style rather than language.
CHARACTER_KINDS = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r",
    ".",
    ",;:",
    "!?",
    "\"'()-",
    "#$%&*+=@^_`~",
    "/<>[\\]{|}",
)
NUM_FEATURES = len(CHARACTER_KINDS) + 7


class Bags(NamedTuple):
    """A batch of documents, where ``sizes`` holds the passage count of each document.

    Each passage has a row of style ``features`` and a word count in ``lengths``. ``slots`` holds
    the lexicon hash bucket of each word.
    """

    sizes: np.ndarray
    features: np.ndarray
    lengths: np.ndarray
    slots: np.ndarray

    def take(self, doc_idx: np.ndarray) -> Bags:
        passage_idx = gather_indices(self.sizes, doc_idx)
        buckets = self.slots[gather_indices(self.lengths, passage_idx)]
        return Bags(
            self.sizes[doc_idx],
            self.features[passage_idx],
            self.lengths[passage_idx],
            buckets,
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 4000,
    max_bytes: int = 32 << 20,
    seed: int = 0,
) -> Weights:
    """Train the model using only the texts and ``labels`` (``doc_id``, ``label``; 1 is good).

    Training uses at most ``max_examples`` documents and ``max_bytes`` of text, sampled by
    ``sample_labelled_texts``. With no examples, the model scores 0.5 for any text that has words.
    """
    texts, targets = sample_labelled_texts(docs, labels, max_examples, max_bytes, seed)
    rng = np.random.default_rng(seed)
    initial_weights = init_weights(rng)
    chunks = [extract_passage_features(texts[block]) for block in blocks(texts)]
    if not any(chunk.sizes.any() for chunk in chunks):
        return initial_weights
    bags = Bags(*map(np.concatenate, zip(*chunks)))
    non_empty_idx = np.flatnonzero(bags.sizes)
    decay = dict.fromkeys(initial_weights, WEIGHT_DECAY) | {"lexicon": LEXICON_DECAY}

    def compute_batch_gradient(weights: Weights) -> Weights:
        batch_idx = rng.choice(non_empty_idx, BAGS_PER_STEP)
        grads = log_loss_gradient(weights, bags.take(batch_idx), targets[batch_idx])
        return {
            name: grad + decay[name] * weights[name] for name, grad in grads.items()
        }

    return minimise(compute_batch_gradient, initial_weights, TRAINING_STEPS, rate=0.03)


def score_quality(docs: DataFrame, model: Weights, threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 if ``score >= threshold``).

    Each row is scored independently from all its passages, without a shuffle, so duplicate rows
    get identical scores and other columns may be null. A text that is null or has no words scores
    0. Empty input gives empty output, and existing columns with the output names are overwritten.
    """

    def score_texts(texts: pa.Array) -> pa.Array:
        bags = extract_passage_features(texts)
        scores = np.zeros(len(texts))
        has_words = bags.sizes > 0
        scores[has_words] = forward(
            model, bags._replace(sizes=bags.sizes[has_words])
        ).scores
        return pa.array(scores)

    scored_df = docs.withColumn("score", map_texts(score_texts, "double"))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def extract_passage_features(texts: pa.Array) -> Bags:
    """Split each text evenly into passages of at most ``PASSAGE_WORDS`` and compute features."""
    words = split_words(texts)
    sizes = -(-words.counts // PASSAGE_WORDS)
    buckets = (words.hashes % LEXICON_BUCKETS).astype(np.int32)
    if not sizes.any():
        return Bags(sizes, np.zeros((0, NUM_FEATURES)), np.zeros(0, np.int64), buckets)
    text_idx = parent_indices(words.counts)
    local_passage_idx = (
        local_indices(words.counts) * sizes[text_idx] // words.counts[text_idx]
    )
    passage_idx = lengths_to_offsets(sizes)[text_idx] + local_passage_idx
    is_passage_start = run_start_mask(passage_idx)
    word_counts = np.bincount(passage_idx)

    def average_by_passage(values: np.ndarray) -> np.ndarray:
        return np.bincount(passage_idx, values) / word_counts

    def compute_duplicate_ratio(hashes: np.ndarray) -> np.ndarray:
        return average_by_passage(
            ~run_start_mask(np.sort(passage_idx.astype(np.uint64) << 32 | hashes >> 32))
        )

    prev_hashes = np.where(is_passage_start, 0, np.roll(words.hashes, 1))
    ratios = np.column_stack(
        (
            _character_shares(
                texts, words.starts[is_passage_start], text_idx[is_passage_start]
            ),
            word_counts / PASSAGE_WORDS,
            average_by_passage(np.minimum(words.lengths, 24)) / 24,
            average_by_passage(words.lengths <= 3),
            average_by_passage(words.lengths >= 20),
            average_by_passage(words.hashes == prev_hashes),
            compute_duplicate_ratio(words.hashes),
            compute_duplicate_ratio(mix64(prev_hashes * GOLDEN_GAMMA + words.hashes)),
        )
    )
    # The square root spreads out small ratios, where most of the variation is.
    return Bags(sizes, 3 * np.sqrt(ratios) - 1, word_counts, buckets)


def _character_shares(
    texts: pa.Array, starts: np.ndarray, text_idx: np.ndarray
) -> np.ndarray:
    """Compute character class ratios from each passage's start to the next passage or text end."""
    data, offsets = get_utf8_buffers(texts)
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(CHARACTER_KINDS, 1):
        byte_to_class[list(characters.encode())] = class_id
    class_ids = np.append(byte_to_class[data], np.uint8(0))
    ends = np.minimum(np.append(starts[1:], len(data)), offsets[text_idx + 1])
    boundaries = np.column_stack((starts, ends)).ravel()
    counts = [
        np.add.reduceat(class_ids == class_id, boundaries, dtype=np.int32)[::2]
        for class_id in range(1, len(CHARACTER_KINDS) + 1)
    ]
    return np.column_stack(counts) / (ends - starts)[:, None]


def init_weights(rng: np.random.Generator) -> Weights:
    def init_layer(input_dim: int, *output_dims: int) -> np.ndarray:
        return rng.normal(0, input_dim**-0.5, (input_dim, *output_dims))

    return {
        "lexicon": np.zeros(LEXICON_BUCKETS),
        "encoder": init_layer(NUM_FEATURES + 1, HIDDEN_UNITS),
        "encoder_bias": np.zeros(HIDDEN_UNITS),
        "signal": init_layer(HIDDEN_UNITS, ATTENTION_UNITS),
        "gate": init_layer(HIDDEN_UNITS, ATTENTION_UNITS),
        "attention": init_layer(ATTENTION_UNITS),
        "output": np.zeros(HIDDEN_UNITS),
        "output_bias": np.zeros(1),
    }


class Activations(NamedTuple):
    inputs: np.ndarray
    encoded: np.ndarray
    signal: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def forward(weights: Weights, bags: Bags) -> Activations:
    """Run the forward pass. Every bag must contain at least one passage."""
    bag_starts = lengths_to_offsets(bags.sizes)[:-1]
    bag_idx = parent_indices(bags.sizes)
    lexical_scores = np.add.reduceat(
        weights["lexicon"][bags.slots], lengths_to_offsets(bags.lengths)[:-1]
    )
    inputs = np.column_stack((bags.features, lexical_scores / np.sqrt(bags.lengths)))
    encoded = np.tanh(inputs @ weights["encoder"] + weights["encoder_bias"])
    signal = np.tanh(encoded @ weights["signal"])
    gate = sigmoid(encoded @ weights["gate"])
    logits = (signal * gate) @ weights["attention"]
    attention = np.exp(logits - np.maximum.reduceat(logits, bag_starts)[bag_idx])
    attention /= np.add.reduceat(attention, bag_starts)[bag_idx]
    pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
    scores = sigmoid(pooled @ weights["output"] + weights["output_bias"])
    return Activations(inputs, encoded, signal, gate, attention, pooled, scores)


def log_loss_gradient(weights: Weights, bags: Bags, targets: np.ndarray) -> Weights:
    """Compute the gradient of the mean cross-entropy loss over the bags by backpropagation."""
    inputs, encoded, signal, gate, attention, pooled, scores = forward(weights, bags)
    bag_idx = parent_indices(bags.sizes)
    error = (scores - targets) / len(targets)
    passage_error = attention * error[bag_idx]
    grad_logits = passage_error * ((encoded - pooled[bag_idx]) @ weights["output"])
    grad_gated = np.outer(grad_logits, weights["attention"])
    grad_signal = grad_gated * gate * (1 - signal**2)
    grad_gate = grad_gated * signal * gate * (1 - gate)
    grad_encoded = (
        np.outer(passage_error, weights["output"])
        + grad_signal @ weights["signal"].T
        + grad_gate @ weights["gate"].T
    ) * (1 - encoded**2)
    grad_lexical = grad_encoded @ weights["encoder"][-1] / np.sqrt(bags.lengths)
    return {
        "lexicon": np.bincount(
            bags.slots, np.repeat(grad_lexical, bags.lengths), LEXICON_BUCKETS
        ),
        "encoder": inputs.T @ grad_encoded,
        "encoder_bias": grad_encoded.sum(axis=0),
        "signal": encoded.T @ grad_signal,
        "gate": encoded.T @ grad_gate,
        "attention": (signal * gate).T @ grad_logits,
        "output": pooled.T @ error,
        "output_bias": error.sum(keepdims=True),
    }
