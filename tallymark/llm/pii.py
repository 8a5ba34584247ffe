"""Finding personal data by weak supervision, without any labelled span.

Pattern, gazetteer and context labelers vote on every candidate span of the corpus. Spark counts
each combination of votes, and expectation-maximisation infers from their agreements how reliable
each labeler is (Ratner et al., "Data Programming", 2016). The weighted votes are then soft labels
for a logistic classifier, which also sees a span's words, shape and neighbours, and so can judge
spans on which the labelers are silent or divided.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain, compress, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymark.llm.arrays import parent_indices
from tallymark.llm.batches import blocks, sanitize_text
from tallymark.llm.pii_labelers import (
    PREFILTER_PATTERN,
    KINDS,
    LABELERS,
    RULE_KINDS,
    Candidate,
    candidates,
)
from tallymark.llm.spans import Span, prefilter_texts, with_spans
from tallymark.llm.training import Weights, minimise, sigmoid

NUM_HASH_FEATURES = 1 << 16
PRIOR_RELIABILITY = 0.8
PRIOR_VOTES = 20
# The weight of an example without votes. Most are harmless, but some are what the labelers miss.
WEAK_WEIGHT = 0.1
BASE_LOG_ODDS = -1.0
RIDGE = 0.1
FEATURES_TYPE = pa.list_(pa.int32())
CANDIDATE_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "votes": pa.binary(),
        "form": FEATURES_TYPE,
        "words": FEATURES_TYPE,
    }
)


class PiiModel(NamedTuple):
    """Each labeler's estimated share of right votes, and the classifier's hashed weights."""

    reliabilities: dict[str, float]
    weights: np.ndarray


def fit_pii_model(docs: DataFrame, examples_per_pattern: int = 32) -> PiiModel:
    """Estimate the reliabilities from all candidates of all texts, and train the classifier.

    The classifier learns from at most ``examples_per_pattern`` candidates per kind and combination
    of votes. There are at most 3,840 such combinations, whatever the size of the corpus. Without
    candidates, the model adds nothing to the rules.
    """

    def poll(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                texts = filter(
                    None, prefilter_texts(batch["text"][block], PREFILTER_PATTERN)
                )
                ballots = [
                    _featurize_candidate(found)
                    for text in texts
                    for found in candidates(text)
                ]
                yield pa.RecordBatch.from_pylist(ballots, CANDIDATE_SCHEMA)

    ticket = F.xxhash64("form", "words")
    tally = (
        docs.select(sanitize_text().alias("text"))
        .mapInArrow(
            poll, "kind string, votes binary, form array<int>, words array<int>"
        )
        .groupBy(
            "kind", "votes", F.pmod(ticket, F.lit(examples_per_pattern)).alias("slot")
        )
        .agg(
            F.count("*").alias("count"),
            F.min_by(F.struct("form", "words"), ticket).alias("one"),
        )
        .toArrow()
        .sort_by([(name, "ascending") for name in ("kind", "votes", "slot")])
    )
    votes = np.frombuffer(b"".join(tally["votes"].to_pylist()), np.int8).reshape(
        -1, len(LABELERS)
    )
    counts = tally["count"].to_numpy()
    reliabilities = estimate_reliabilities(votes, counts)

    voted = votes.any(axis=1)
    belief = _compute_posterior(votes, reliabilities)
    weight = 1 + np.log(counts)
    examples = tally["one"].to_pylist()
    weak = WEAK_WEIGHT * weight
    # Each voted example is shown a second time by its words alone, which must then explain it.
    weights = _fit_classifier(
        [one["form"] + one["words"] for one in examples]
        + [one["words"] for one in compress(examples, voted)],
        soft_labels=np.append(np.where(voted, belief, 0.0), belief[voted]),
        importance=np.append(np.where(voted, weight, weak), weak[voted]),
    )
    names = [labeler.__name__ for labeler in LABELERS]
    return PiiModel(dict(zip(names, reliabilities.tolist())), weights)


def find_pii(docs: DataFrame, model: PiiModel, threshold: float = 0.6) -> DataFrame:
    """Add the ``spans`` of personal data in each whole text, and the text with them ``redacted``.

    Every ``email``, ``ip``, ``card`` and ``phone`` that passes its rule is reported. Names,
    addresses and the other kinds are added where the classifier's probability, which is each
    span's ``score``, reaches ``threshold``.

    Rows are scanned one by one, so repeated rows get equal results and other columns may be null.
    A null or empty text has no spans and stays as it is. An empty table stays empty, and columns
    with the new names are replaced.
    """

    def find(text: str) -> Iterator[Span]:
        for candidate in candidates(text):
            ballot = _featurize_candidate(candidate)
            score = sigmoid(
                BASE_LOG_ODDS + model.weights[ballot["form"] + ballot["words"]].sum()
            )
            if candidate.span.kind in RULE_KINDS or score >= threshold:
                yield candidate.span._replace(score=float(score))

    return with_spans(docs, find, KINDS, PREFILTER_PATTERN)


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Each labeler's chance of being right when it votes, from rows of votes and their counts.

    Expectation weighs the votes into a belief about each row. Maximisation sets a reliability to
    the labeler's expected agreement with those beliefs. A lone vote agrees with nothing and is
    left out; a labeler that never meets another keeps the prior.
    """
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    cast = counts @ (votes != 0) + PRIOR_VOTES
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(500):
        belief = _compute_posterior(votes, reliabilities)[:, None]
        right = counts @ ((votes > 0) * belief + (votes < 0) * (1 - belief))
        reliabilities = np.clip(
            (right + PRIOR_VOTES * PRIOR_RELIABILITY) / cast, 0.5, 0.995
        )
    return reliabilities


def _compute_posterior(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    return sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))


def _featurize_candidate(candidate: Candidate) -> dict:
    """The votes as signed bytes, and hashed features of the candidate's form and of its words."""
    kind = candidate.span.kind
    votes = [labeler(candidate) for labeler in LABELERS]
    shape = "".join(key for key, _ in groupby(map(_character_class, candidate.value)))
    cast = [f"vote {index} {vote}" for index, vote in enumerate(votes) if vote]
    words = [
        *(f"{kind} word {word}" for word in candidate.words[:1] + candidate.words[-1:]),
        *(f"{kind} before {word}" for word in dict.fromkeys(candidate.before)),
        *(f"{kind} after {word}" for word in dict.fromkeys(candidate.after)),
    ]
    return {
        "kind": kind,
        "votes": bytes(vote % 256 for vote in votes),
        "form": _hash_features([kind, f"{kind} shape {shape}", *cast]),
        "words": _hash_features(words),
    }


def _hash_features(features: list[str]) -> list[int]:
    return [zlib.crc32(feature.encode()) % NUM_HASH_FEATURES for feature in features]


def _character_class(character: str) -> str:
    if character.isalpha():
        return "A" if character.isupper() else "a"
    return "0" if character.isdigit() else character


def _fit_classifier(
    features: list[list[int]], soft_labels: np.ndarray, importance: np.ndarray
) -> np.ndarray:
    """Ridge-penalised logistic regression on sparse features."""
    example = parent_indices(np.fromiter(map(len, features), np.int64))
    slots, column = np.unique(
        np.fromiter(chain(*features), np.int64), return_inverse=True
    )

    def gradient(current: Weights) -> Weights:
        sums = np.bincount(example, current["used"][column], len(soft_labels))
        error = importance * (sigmoid(BASE_LOG_ODDS + sums) - soft_labels)
        return {
            "used": np.bincount(column, error[example], len(slots))
            + RIDGE * current["used"]
        }

    weights = np.zeros(NUM_HASH_FEATURES)
    weights[slots] = minimise(gradient, {"used": np.zeros(len(slots))}, 400, rate=0.1)[
        "used"
    ]
    return weights
