"""Test each corpus pipeline stage, and compare queries with their SQL equivalents."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from tallymark.jobs import load_sql
from tallymark.llm import queries
from tallymark.llm.frames import read_corpus_table, checkpoint_and_cleanup
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    with_conflicting_columns,
    documents,
    generate_prose,
    words,
    write_corpus,
)
from tests.support import assert_same_rows, collect_by_key, sample_dir, values

needs_tokenizer = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer"
)


@needs_tokenizer
def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    clean = [
        (n, generate_prose(rng, 120), "en", "src4" if n < 3 else "src0")
        for n in range(60)
    ]
    # The low-quality documents and the credential are synthetic test data.
    low_quality = [
        (n, " ### ".join(words(rng, 80)), "en", "src0") for n in range(100, 120)
    ]
    duplicates = [
        (200, clean[5][1], "en", "src0"),
        (201, clean[6][1] + " Fin.", "de", None),
        clean[7],
    ]
    secret_row = (
        300,
        f"{generate_prose(rng, 100)} password=Xk29vLq7w {generate_prose(rng, 100)}",
        None,
        None,
    )
    edge_cases = [
        (400, None),
        (401, ""),
        (None, generate_prose(rng, 90)),
        (402, generate_prose(rng, 3000), "fr", "src0"),
    ]
    labels = [(row[0], int(row in clean), 0) for row in clean[10:] + low_quality[5:]]
    data_dir = write_corpus(
        tmp_path, [*clean, *low_quality, *duplicates, secret_row, *edge_cases], labels
    )

    docs = read_corpus_table(spark, data_dir, "documents")
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs = checkpoint_and_cleanup(
            stage(spark, with_conflicting_columns(docs), data_dir)
        )
        outputs.append(docs)
    filtered, deduplicated, redacted, mixed, encoded = outputs
    assert all(df.toArrow().schema == DOCUMENT_SCHEMA for df in outputs[:-1])

    assert Counter(values(filtered, "doc_id")) == Counter(
        [*range(60), 200, 201, 7, 300, None, 402]
    )
    texts = collect_by_key(deduplicated, "doc_id", "text", "n_chars")
    assert texts.keys() == {*range(60), 300, 402}
    masked = secret_row[1].replace("password=Xk29vLq7w", "[ASSIGN]")
    assert collect_by_key(redacted, "doc_id", "text", "n_chars") == texts | {
        300: (masked, len(masked))
    }
    use_counts = Counter(values(mixed, "doc_id"))
    assert [use_counts[n] for n in range(3)] == [
        2,
        2,
        2,
    ] and use_counts.keys() < texts.keys()
    assert (
        Counter(values(encoded.filter("round_trip AND uses = 1"), "doc_id"))
        == use_counts
    )
    assert (
        encoded.count()
        == encoded.select("ids").distinct().count()
        == use_counts.total()
    )


@needs_tokenizer
@pytest.mark.parametrize(
    ("stage", "expected"),
    [
        (corpus_pipeline.drop_near_duplicates, {1: 1, 2: 1, 3: 1}),
        (corpus_pipeline.redact_secrets, {1: 1, 2: 1, 3: 2, None: 1}),
        (corpus_pipeline.mix_to_target_weights, {3: 2, None: 2}),
        (corpus_pipeline.encode_pieces, {1: 1, 2: 1, 3: 2, None: 1}),
    ],
)
def test_downstream_stage_handles_edge_case_rows_in_isolation(spark, stage, expected):
    long_doc = (3, generate_prose(random.Random(2), 60_000), "en", "src0")
    docs = with_conflicting_columns(
        documents(spark, [(1, None), (2, ""), long_doc, long_doc, (None, "no id")])
    )
    assert Counter(values(stage(spark, docs, "unused"), "doc_id")) == expected


@needs_tokenizer
def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).isEmpty()


def test_shard_manifest_reports_size_in_bytes(spark, tmp_path):
    manifest = queries.stratified_shards(
        spark, write_corpus(tmp_path, [(1, "é😀"), (2, None)])
    )
    assert collect_by_key(
        manifest, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == {
        1: (7, zlib.crc32("é😀".encode()), "rows", None),
        2: (1, 0, "rows", None),
    }


@pytest.mark.parametrize("query", [queries.ngram_jaccard_join, queries.nearest_vectors])
def test_query_matches_its_sql(spark, query):
    data_dir = sample_dir("sf0.01")
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(load_sql(query.__name__)).to_arrow_table()
    assert_same_rows(query(spark, data_dir), expected)
