"""Test spot signatures against a pure Python extractor and brute-force all-pairs matching."""

from __future__ import annotations

import random
import re

import pytest

from tallymark.llm.spot_signatures import (
    ANCHORS,
    CHAIN_LENGTH,
    FUNCTION_WORDS,
    compare_texts,
    fingerprint_classes,
)
from tests.llm.corpus import (
    with_conflicting_columns,
    reference_components,
    documents,
    generate_near_duplicates,
    generate_prose,
    similar_pairs,
)
from tests.support import collect_by_key, values


def _signatures(text: str) -> set[tuple]:
    tokens = re.findall(r"[^\W_]+", text.lower())
    stopwords = {*ANCHORS, *FUNCTION_WORDS}

    def build_chain(anchor: str, start: int) -> tuple:
        return (
            anchor,
            *[word for word in tokens[start:] if word not in stopwords][:CHAIN_LENGTH],
        )

    if anchored := {
        build_chain(word, i) for i, word in enumerate(tokens) if word in ANCHORS
    }:
        return anchored | {build_chain("", 0)}
    return {
        build_chain("", i) for i, word in enumerate(tokens) if word not in stopwords
    } or {(text,)}


def test_similarity_is_jaccard_index_of_signatures(spark):
    texts = [text for _, text in generate_near_duplicates(1)] + [
        "Home | News | Shop",
        "home news",
        "?!",
        "of",
    ]
    pairs = list(zip(range(len(texts)), texts, texts[1:]))
    pairs_df = spark.createDataFrame(pairs, "doc_id long, text string, next string")
    actual = collect_by_key(
        compare_texts(pairs_df, ["next"]), "doc_id", "fingerprint", "near_next"
    )
    for doc_id, text, next_text in pairs:
        left = _signatures(text)
        right = _signatures(next_text)
        assert len(actual[doc_id][0].split()) == len(left)
        assert actual[doc_id][1] == len(left & right) / len(left | right)


def test_trailing_navigation_menu_does_not_change_fingerprint(spark):
    story = "The river rose over a stone bridge near town yesterday."
    rows = [
        (1, story),
        (2, f"{story.upper()}\nHome | Sport | Weather"),
        (3, "The river fell."),
    ]
    fingerprints = collect_by_key(
        compare_texts(documents(spark, rows)), "doc_id", "fingerprint"
    )
    assert fingerprints[1] == fingerprints[2] != fingerprints[3]


@pytest.mark.parametrize(("seed", "percent"), [(2, 80), (3, 50)])
def test_classes_match_all_pairs_reference(spark, seed, percent):
    rows = generate_near_duplicates(seed)
    signatures = {doc_id: _signatures(text) for doc_id, text in rows}
    actual = collect_by_key(
        fingerprint_classes(documents(spark, rows), percent), "doc_id", "class_id"
    )
    assert actual == reference_components(
        signatures, similar_pairs(signatures, percent)
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_prose(random.Random(4), 200_000)
    rows = [(1, None), (2, ""), (3, "?"), (3, "?"), (None, "x"), (4, "the " * 100_000)]
    docs = with_conflicting_columns(
        documents(
            spark, [*rows, (5, long_text), (6, long_text + " The very last words.")]
        )
    )
    assert collect_by_key(fingerprint_classes(docs), "doc_id", "class_id") == {
        **{1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 5}
    }
    result = compare_texts(docs)
    fingerprints = values(result, "fingerprint")
    assert result.columns == docs.columns
    assert (
        fingerprints[0] == fingerprints[1]
        and fingerprints[2] == fingerprints[3]
        and len(set(fingerprints)) == 6
    )


def test_empty_table_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert compare_texts(empty_df).isEmpty() and fingerprint_classes(empty_df).isEmpty()
