"""Tests for the n-gram similarity join against a brute-force, all-pairs reference."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from tallymark.llm import ngram_join
from tallymark.llm.ngram_join import jaccard_components, jaccard_links
from tallymark.llm.shingles import find_isolated_documents, compute_shingle_sets
from tests.llm.corpus import (
    with_conflicting_columns,
    reference_components,
    documents,
    generate_near_duplicates,
    similar_pairs,
    words,
)
from tests.support import collect_by_key, values


def _shingles(text: str | None, width: int = 5) -> set[tuple]:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(tokens) - width + 1, bool(tokens)))
    return {tuple(tokens[start : start + width]) for start in starts}


@pytest.mark.parametrize(
    ("seed", "width", "percent", "bits"), [(1, 5, 80, 1), (2, 3, 55, 3)]
)
def test_components_match_brute_force(spark, seed, width, percent, bits):
    rows = generate_near_duplicates(seed)
    sets = {doc_id: _shingles(text, width) for doc_id, text in rows}
    expected_components = reference_components(sets, similar_pairs(sets, percent))
    docs = documents(spark, rows)
    components = jaccard_components(
        docs, width=width, percent=percent, fragment_bits=bits
    )
    assert collect_by_key(components, "doc_id", "n_shingles", "component_id") == {
        doc_id: (len(sets[doc_id]), expected_components[doc_id]) for doc_id in sets
    }


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = generate_near_duplicates(3)
    canonical_ids = {
        frozenset(_shingles(text)): doc_id
        for doc_id, text in sorted(rows, reverse=True)
    }
    sets = {doc_id: shingles for shingles, doc_id in canonical_ids.items()}
    expected = [
        (left, right, len(sets[left] & sets[right]) / len(sets[left] | sets[right]))
        for left, right in similar_pairs(sets, 80)
    ]
    assert (
        sorted(values(jaccard_links(documents(spark, rows)))) == sorted(expected) != []
    )


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    tokens = words(random.Random(4), 400_000)
    rows = [
        *[(1, None), (2, ""), (3, " \t\n"), (4, ""), (None, "no id")],
        *[(5, "One two"), (6, "one\x0bTWO"), (6, "one\x0bTWO"), (7, "É x"), (8, "é x")],
        *[(10, "a b c d e f g h"), (11, "a b c d e f g h i"), (12, "a b c d e f g")],
        *[
            (20, " ".join(tokens)),
            (21, " ".join(tokens[9000:])),
            (22, " ".join(tokens[:300_000])),
        ],
        *[(30, "One two"), (30, "zzz")],
    ]
    components = jaccard_components(with_conflicting_columns(documents(spark, rows)))
    assert collect_by_key(components, "doc_id", "component_id") == {
        **{1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 5, 7: 7, 8: 8},
        **{10: 10, 11: 10, 12: 12, 20: 20, 21: 20, 22: 22, 30: 30},
    }
    rows_by_id = collect_by_key(components, "doc_id", "n_shingles", "original_id")
    assert [rows_by_id[doc_id] for doc_id in (1, 3, 6, 11)] == [
        (0, 1),
        (0, 3),
        (1, 5),
        (5, 11),
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(documents(spark, [])).isEmpty()


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(5)
    tokens, rows = words(rng, 200), []
    for doc_id in range(1500):
        index = rng.randrange(len(tokens))
        rows.append(
            (doc_id, " ".join([*tokens[:index], f"w{doc_id}", *tokens[index + 1 :]]))
        )
    pair_counts = []
    original_overlaps = ngram_join._overlaps

    def overlaps_spy(segments, pairs):
        pair_counts.append(pairs.count())
        return original_overlaps(segments, pairs)

    monkeypatch.setattr(ngram_join, "_overlaps", overlaps_spy)
    assert set(values(jaccard_components(documents(spark, rows)), "component_id")) == {
        0
    }
    assert sum(pair_counts) < 5 * len(rows)


def test_unique_texts_are_pruned_early(spark):
    rng = random.Random(6)
    rows = [(doc_id, " ".join(words(rng, 400))) for doc_id in range(20)]
    docs = documents(spark, [*rows, (20, rows[0][1] + " more")]).repartition(3)
    assert sorted(values(find_isolated_documents(docs, 5, 80, 0), "doc_id")) == list(
        range(1, 20)
    )


def test_text_duplicated_across_blocks_of_one_task_is_not_isolated(spark):
    rng = random.Random(7)
    duplicate, *unique = (" ".join(words(rng, 100_000)) for _ in range(3))
    docs = documents(
        spark, enumerate([duplicate] * 5 + [unique[0], duplicate, unique[1], duplicate])
    )
    assert sorted(
        values(find_isolated_documents(docs.coalesce(1), 5, 80, 0), "doc_id")
    ) == [5, 7]


def test_hash_depends_on_full_word_content_and_order():
    texts = ["x" * 1000 + "a", "x" * 1000 + "b", "12345678abcdefgh", "abcdefgh12345678"]
    texts += ["a", "a\0", "a b", "b a"]
    assert len(
        {int(hashes[0]) for hashes in compute_shingle_sets(pa.array(texts), 5)}
    ) == len(texts)
