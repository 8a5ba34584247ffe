"""Tests for source mixing and sharding.

Mixtures are checked against hand-calculated budgets and a simple prefix selection. Shards are
checked against a global sort.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallymark.llm.frames import hash_to_unit_interval
from tallymark.llm.mixing import (
    MixtureLevel,
    MixtureConfig,
    compute_leaf_budgets,
    mix_sources,
)
from tallymark.llm.sharding import interleave_shards, write_shards
from tests.llm.corpus import with_conflicting_columns, documents
from tests.support import assert_same_rows, collect_by_key, configured, values

MIXTURE_LEVELS = (
    MixtureLevel("domain", {"web": 1, "books": 1}),
    MixtureLevel("lang", {"en": 3}),
    MixtureLevel("source"),
)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    sources = ["hot"] * 6 + ["a", "b", "c", None]
    rows = [
        (
            n,
            "w " * rng.randint(1, 30),
            rng.choice(["en", "de", None]),
            rng.choice(sources),
        )
        for n in range(2003)
    ]
    return documents(spark, rows)


def _budgets(spark, available: dict[str, int], **options) -> list[int]:
    rows = [
        (n, "", *path.split(), tokens)
        for n, (path, tokens) in enumerate(available.items())
    ]
    leaves = spark.createDataFrame(
        rows, ["doc_id", "text", "domain", "lang", "source", "tokens"]
    )
    budgets_df = compute_leaf_budgets(
        leaves, MixtureConfig(MIXTURE_LEVELS, **options), F.col("tokens")
    )
    budgets = {
        " ".join(path): budget for path, budget in values(budgets_df, "path", "budget")
    }
    return [budgets[path] for path in available]


@pytest.mark.parametrize(
    ("available", "expected"),
    [
        ((900, 900, 900, 900), [150, 150, 100, 400]),
        ((10, 900, 900, 900), [20, 280, 100, 400]),
        ((10, 40, 900, 900), [20, 80, 300, 400]),
        ((10, 40, 25, 900), [20, 80, 50, 650]),
        ((10, 40, 25, 100), [20, 80, 50, 200]),
    ],
)
def test_shortfall_is_reallocated_to_nearest_leaves_with_capacity(
    spark, available, expected
):
    paths = ["web en a", "web en b", "web de a", "books en c"]
    assert (
        _budgets(spark, dict(zip(paths, available)), tokens=800, max_epochs=2)
        == expected
    )


def test_large_budgets_are_split_without_precision_loss(spark):
    budgets = _budgets(
        spark, {f"web en {name}": 10**15 for name in "abc"}, tokens=10**15
    )
    assert sum(budgets) == 10**15 and max(budgets) - min(budgets) == 1


def test_each_leaf_fills_budget_with_shortest_prefix_of_seeded_epochs(docs):
    levels = MixtureLevel("lang", {"en": 2}), MixtureLevel("source", {"c": 0, "b": 0.3})
    config = MixtureConfig(levels, share=0.9, max_epochs=3, seed=7)
    budgets = {
        tuple(path): n
        for path, n in values(compute_leaf_budgets(docs, config), "path", "budget")
    }
    epoch_docs = docs.withColumn("epoch", F.expr("explode(sequence(0L, 2L))"))
    sort_key = F.xxhash64(F.lit(7), "epoch", F.xxhash64("doc_id", "text"))
    expected = []
    for row in epoch_docs.orderBy("epoch", sort_key).collect():
        if budgets.get((row.lang, row.source), 0) > 0:
            budgets[row.lang, row.source] -= len(row.text.split())
            expected.append((row.doc_id, row.epoch, len(row.text.split())))

    mixed = values(
        mix_sources(docs.repartition(5), config), "doc_id", "epoch", "n_tokens"
    )
    assert sorted(mixed) == sorted(expected)
    assert {epoch for _, epoch, _ in mixed} == {0, 1, 2}


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_mixing_handles_edge_case_rows(spark, broadcast_keys):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twin"),
        (3, "twin"),
        (4, "w " * 500_000),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    config = MixtureConfig([MixtureLevel("source")], share=2)
    with configured(spark, {"spark.tallymark.maxBroadcastKeys": broadcast_keys}):
        mixed = mix_sources(docs, config)
        assert Counter(values(mixed, "doc_id")) == {None: 2, 3: 4, 4: 2}
    assert sorted(mixed.columns) == sorted(docs.columns) and set(
        values(mixed, "leaf")
    ) == {"mine"}


def test_shards_match_global_sort_by_fractional_rank(docs):
    source_window = Window.partitionBy("source")
    rank = (
        F.row_number().over(
            source_window.orderBy(F.xxhash64(F.lit(3), "doc_id", "text"))
        )
        - 1
    )
    offset = hash_to_unit_interval(F.xxhash64(F.lit(3), "source"))
    ranked = docs.withColumn(
        "fraction", (rank + offset) / F.count("*").over(source_window)
    )
    sharded = (
        interleave_shards(docs.repartition(5), 8, seed=3)
        .orderBy("shard", "slot")
        .collect()
    )
    assert [row.doc_id for row in sharded] == values(
        ranked.orderBy("fraction"), "doc_id"
    )

    totals = Counter(row.source for row in sharded)
    for shard in range(8):
        shard_rows = [row for row in sharded if row.shard == shard]
        assert [row.slot for row in shard_rows] in (list(range(250)), list(range(251)))
        shard_counts = Counter(row.source for row in shard_rows)
        assert all(
            abs(shard_counts[source] - count / 8) <= 2
            for source, count in totals.items()
        )


def test_sharding_uses_no_python_udfs_and_is_independent_of_partition_count(
    spark, docs, capsys
):
    sharded = interleave_shards(docs, 8)
    sharded.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
    with configured(spark, {"spark.sql.shuffle.partitions": 3}):
        assert_same_rows(interleave_shards(docs, 8), sharded)


def test_sharding_shuffles_the_texts_once(docs, capsys):
    interleave_shards(docs, 8).explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert (
        sum("row#" in columns or "text#" in columns for columns in exchange_inputs) == 1
    )


def test_written_shards_preserve_slot_order(docs, tmp_path):
    sharded = interleave_shards(docs, 3)
    write_shards(sharded, str(tmp_path / "out"))
    files = sorted((tmp_path / "out" / "shard=1").glob("*.parquet"))
    written = [
        text for path in files for text in pq.read_table(path)["text"].to_pylist()
    ]
    assert written == values(sharded.where("shard = 1").orderBy("slot"), "text")


def test_sharding_handles_edge_case_rows(spark):
    rows = [
        (None, None),
        (1, ""),
        (2, "twin"),
        (2, "twin"),
        (3, "w" * 3_000_000, "en", "a"),
    ]
    sharded = interleave_shards(with_conflicting_columns(documents(spark, rows)), 8)
    assert set(collect_by_key(sharded, "shard", "slot", "rank").values()) == {
        (0, "mine")
    }
    assert Counter(values(sharded, "doc_id")) == {None: 1, 1: 1, 2: 2, 3: 1}


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert interleave_shards(empty_df, 8).isEmpty()
    assert mix_sources(
        empty_df, MixtureConfig([MixtureLevel("source")], tokens=100)
    ).isEmpty()
