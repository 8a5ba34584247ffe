"""Helpers for sampling a bounded training set and fitting small models to it."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymark.llm.batches import sanitize_text
from tallymark.llm.frames import checkpoint_and_cleanup

Weights = dict[str, np.ndarray]


class Sample(NamedTuple):
    texts: pa.Array
    labels: np.ndarray


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int, seed: int
) -> Sample:
    """Sample up to ``max_examples`` untruncated texts with their labels, in seeded random order.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored, and duplicate
    ids keep the maximum label and text. If the sampled texts exceed ``max_bytes`` in total, the
    longest are dropped.
    """
    sort_key = F.xxhash64(F.lit(seed), "doc_id")
    sampled_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(sort_key, "doc_id")
        .limit(max_examples)
    )
    examples = checkpoint_and_cleanup(
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max(sanitize_text()).alias("text"))
        .withColumn("bytes", F.octet_length("text"))
    )
    cumulative_bytes = F.sum("bytes").over(Window.orderBy("bytes", "doc_id"))
    ids_within_budget = examples.select(
        "doc_id", (cumulative_bytes <= max_bytes).alias("fits")
    ).filter("fits")
    selected = examples.join(F.broadcast(ids_within_budget), "doc_id").withColumn(
        "ticket", sort_key
    )
    table = selected.toArrow().sort_by("ticket")
    return Sample(
        table["text"].combine_chunks(), table["label"].to_numpy().astype(np.float64)
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def minimise(
    gradient_fn: Callable[[Weights], Weights],
    initial_weights: Weights,
    num_steps: int,
    rate: float,
) -> Weights:
    """Minimise a loss using Adam (Kingma and Ba, 2015) with linear learning rate decay to zero."""
    weights = dict(initial_weights)
    first_moment = dict.fromkeys(initial_weights, 0.0)
    second_moment = dict.fromkeys(initial_weights, 0.0)
    for step in range(1, num_steps + 1):
        step_size = (
            rate
            * (1 - (step - 1) / num_steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for name, gradient in gradient_fn(weights).items():
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * gradient
            second_moment[name] = 0.99 * second_moment[name] + 0.01 * gradient**2
            weights[name] = weights[name] - step_size * first_moment[name] / (
                np.sqrt(second_moment[name]) + 1e-8
            )
    return weights
