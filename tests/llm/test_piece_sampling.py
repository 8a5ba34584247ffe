"""Test segmentation sampling against exhaustive enumeration and the SentencePiece decoder."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece

from tallymark.llm import piece_sampling
from tallymark.llm.piece_sampling import (
    decode_ids,
    encode_block,
    encode_mixture,
    sample_encodings,
)
from tests.llm.corpus import with_conflicting_columns, documents, generate_prose
from tests.support import assert_same_rows, values

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer"
)

EDGE_CASE_TEXTS = ["a", " ", "  two   spaces ", "tab\tline\n\r\0"]
EDGE_CASE_TEXTS += ["▁ <s> <0x41>", "ﬁ é 😀 𐍈 漢字", "=" * 99]
ALPHA = 0.2


@pytest.fixture(scope="module")
def vocabulary():
    return piece_sampling.read_vocabulary()


def _all_segmentations(vocabulary, text: str) -> dict[tuple, float]:
    """Map every segmentation of an ASCII text to its probability."""
    ids = {
        piece: piece_id
        for piece_id, piece in enumerate(vocabulary.spellings.to_pylist())
    }

    def segment(rest: bytes) -> list[tuple]:
        ends = [end for end in range(1, len(rest) + 1) if rest[:end] in ids]
        return [
            (ids[rest[:end]], *tail) for end in ends for tail in segment(rest[end:])
        ] or [()]

    paths = segment(f" {text}".encode())
    weights = {
        path: math.exp(ALPHA * vocabulary.log_probs[list(path)].sum()) for path in paths
    }
    return {path: weight / sum(weights.values()) for path, weight in weights.items()}


def _sample_segmentations(
    vocabulary, text: str, num_rows: int, samples: int
) -> list[dict]:
    rng = random.Random(1)
    seeds = [rng.getrandbits(63) for _ in range(num_rows)]
    batch = pa.record_batch(
        {"doc_id": range(num_rows), "seed": seeds, "text": [text] * num_rows}
    )
    return encode_block(batch, vocabulary, samples, ALPHA).to_pylist()


def test_oversampling_returns_every_segmentation_once(vocabulary):
    exact = _all_segmentations(vocabulary, "the cat")
    sampled = _sample_segmentations(vocabulary, "the cat", 1, len(exact) + 5)
    assert len(sampled) == len(exact) > 20
    assert {
        tuple(row["ids"]): math.exp(row["log_prob"]) for row in sampled
    } == pytest.approx(exact)
    assert {row["log_inclusion"] for row in sampled} == {0}


def test_samples_without_replacement_with_unbiased_weights(vocabulary):
    exact = _all_segmentations(vocabulary, "to be")
    num_rows = 12_000
    sampled = _sample_segmentations(vocabulary, "to be", num_rows, 3)
    counts = Counter((row["sample"], tuple(row["ids"])) for row in sampled)
    weighted = Counter()
    for row in sampled:
        weighted[tuple(row["ids"])] += (
            math.exp(row["log_prob"] - row["log_inclusion"]) / num_rows
        )
    for path, prob in exact.items():
        second_draw_prob = sum(
            p * prob / (1 - p) for first, p in exact.items() if first != path
        )
        assert counts[0, path] / num_rows == pytest.approx(prob, abs=0.012)
        assert counts[1, path] / num_rows == pytest.approx(second_draw_prob, abs=0.012)
        assert weighted[path] == pytest.approx(prob, abs=0.012)


def test_every_sample_decodes_to_its_text(spark, vocabulary):
    texts = [*EDGE_CASE_TEXTS, generate_prose(random.Random(2), 300), "ab" * 5000]
    encoded = sample_encodings(documents(spark, enumerate(texts)), vocabulary, 3)
    path = os.path.join(os.environ["TOKENIZER_DIR"], piece_sampling.DEFAULT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = decode_ids(encoded, vocabulary).collect()
    assert all(row.text == model.decode(row.ids) == texts[row.doc_id] for row in rows)
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in rows)
    assert (
        len({(row.doc_id, tuple(row.ids)) for row in rows})
        == len(rows)
        > 2 * len(texts)
    )


def test_samples_depend_on_key_and_seed_but_not_partitioning(spark, vocabulary):
    docs = documents(
        spark, [(n, generate_prose(random.Random(n // 2), 60)) for n in range(30)]
    )

    def collect_encodings(df, seed: int = 0) -> list:
        encoded = sample_encodings(df, vocabulary, seed=seed)
        return sorted(values(encoded, "doc_id", "sample", "ids"))

    baseline = collect_encodings(docs.coalesce(1))
    assert (
        baseline
        == collect_encodings(docs.repartition(7))
        != collect_encodings(docs, seed=1)
    )
    assert baseline[0][2] != baseline[2][2]


def test_handles_edge_case_rows(spark, vocabulary):
    long_text = generate_prose(random.Random(3), 400_000)
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twins"),
        (3, "twins"),
        (4, long_text),
    ]
    encoded = (
        sample_encodings(with_conflicting_columns(documents(spark, rows)), vocabulary)
        .toArrow()
        .to_pylist()
    )
    assert [row["doc_id"] for row in encoded] == [1, 2, None, None, 3, 3, 3, 3, 4, 4]
    assert [(row["ids"], row["log_prob"]) for row in encoded[:2]] == [([], 0), ([], 0)]
    assert encoded[4:6] == encoded[6:8] and all(row["round_trip"] for row in encoded)
    assert all(math.isfinite(row["log_inclusion"]) for row in encoded)
    assert sample_encodings(documents(spark, []), vocabulary).isEmpty()


def test_document_uses_are_distributed_across_segmentations(spark, vocabulary):
    text = generate_prose(random.Random(4), 40)
    rows = [
        (1, text),
        *[(2, text)] * 2,
        *[(None, text)] * 1001,
        (4, None),
        (4, ""),
        (4, ""),
    ]
    encoded = encode_mixture(
        with_conflicting_columns(documents(spark, rows)).repartition(5), vocabulary, 3
    )
    assert Counter(values(encoded, "doc_id", "sample", "uses")) == Counter(
        [
            (1, 0, 1),
            (2, 0, 1),
            (2, 1, 1),
            (None, 0, 334),
            (None, 1, 334),
            (None, 2, 333),
            (4, 0, 3),
        ]
    )
    for count in (1, 2):
        expected = sample_encodings(
            documents(spark, [(count, text)]), vocabulary, count
        )
        actual = encoded.filter(f"doc_id = {count}").drop("uses")
        assert values(actual, "ids") == values(expected, "ids")
        assert_same_rows(actual.drop("ids"), expected.drop("ids"))
    assert encode_mixture(documents(spark, []), vocabulary).isEmpty()


def test_decoding_handles_edge_case_ids(spark, vocabulary):
    letter_id, invalid_byte_id = (
        int(vocabulary.byte_ids[byte]) for byte in (0x41, 0xFF)
    )
    rows = [(None,), ([],), ([1, letter_id, None, -5, 10**6, 2],), ([invalid_byte_id],)]
    decoded = decode_ids(
        spark.createDataFrame(rows, "ids array<int>").coalesce(1), vocabulary
    )
    assert values(decoded, "text") == [None, "", "A", "�"]
