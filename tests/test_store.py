"""Tests that commits are atomic, merges accumulate, and input files are never modified."""

from __future__ import annotations

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallymark import Store, read_book, settings
from tallymark.sources.scratch import materialize, short_lived_results
from tests.examples import partially_graded_course
from tests.support import collect_by_key, configured, values, write_tables


def _create_key_value_df(spark, *rows):
    return spark.createDataFrame(rows, "key int, value string").coalesce(1)


def test_failed_write_rolls_back_all_tables(spark, store_dir):
    store = Store(spark, store_dir)
    with store.transaction("first") as tx:
        tx.replace("good", _create_key_value_df(spark, (1, "old")))

    failing_df = spark.range(1).filter(F.raise_error(F.lit("lost")).isNull())
    with pytest.raises(PySparkException), store.transaction("second") as tx:
        tx.replace("good", _create_key_value_df(spark, (1, "new"))).result()
        tx.replace("bad", failing_df)

    for reader in (store, Store(spark, store_dir)):
        assert values(reader.read("good")) == [(1, "old")]
        assert reader.applied("first")
        assert not reader.applied("second") and not reader.has("bad")


def test_rejects_commit_from_stale_writer(spark, store_dir):
    first_writer = Store(spark, store_dir)
    stale_writer = Store(spark, store_dir)
    with first_writer.transaction("early") as tx:
        tx.replace("pairs", _create_key_value_df(spark, (1, "early")))
    with pytest.raises(FileExistsError), stale_writer.transaction("late") as tx:
        tx.replace("pairs", _create_key_value_df(spark, (1, "late")))
    assert values(Store(spark, store_dir).read("pairs")) == [(1, "early")]


def test_merges_and_appends_accumulate_across_commits(spark, store_dir):
    store = Store(spark, store_dir)
    batches = [
        [(1, "a"), (1, "b"), (2, "a"), (3, "a")],
        [(1, "c"), (4, "c")],
        [(2, "d"), (2, "e"), (4, "d")],
        [(5, "f")],
        [(1, "x")],
        [(1, "g")],
    ]
    for batch_id, rows in enumerate(batches):
        with store.transaction("merge", batch_id) as tx:
            tx.merge("pairs", _create_key_value_df(spark, *rows), ["key"])
            tx.append("log", _create_key_value_df(spark, *rows))

    assert sorted(values(store.read("log"))) == sorted(
        row for rows in batches for row in rows
    )
    merged = sorted(values(Store(spark, store_dir).read("pairs")))
    assert merged == [(1, "g"), (2, "d"), (2, "e"), (3, "a"), (4, "d"), (5, "f")]
    assert store.applied("merge", len(batches) - 1) and not store.applied(
        "merge", len(batches)
    )
    with store.transaction("other key") as tx:
        tx.merge("pairs", _create_key_value_df(spark, (9, "d")), ["value"])
    with store.transaction("append to buckets") as tx:
        tx.append("pairs", _create_key_value_df(spark, (7, "z")))
    assert sorted(values(store.read("pairs"), "key")) == [1, 2, 3, 5, 7, 9]


def test_repeated_merges_preserve_lineage_and_single_scan_reads(
    spark, tmp_path, capsys
):
    data_dir = write_tables(tmp_path / "input", **partially_graded_course())
    store = Store(spark, str(tmp_path / "store"), source=data_dir)
    for batch_id in range(20):
        previous_dirs = set(store.folders("scores"))
        batch_df = spark.range(100 + batch_id, 101 + batch_id).selectExpr(
            "id score_id", "1 assignment_id", "id student_id", "7 score", "id entry_id"
        )
        with store.transaction("merge", batch_id) as tx:
            tx.merge("scores", batch_df, ["student_id", "assignment_id"])
    assert len(set(store.folders("scores")) - previous_dirs) == 1

    lineage_df = store.read("scores", traced=True)
    entry_ids = collect_by_key(
        lineage_df.filter("entry_id IS NOT NULL"), "score_id", "entry_id"
    )
    assert entry_ids == {n: n for n in range(100, 120)} and lineage_df.count() == 31
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        store.book().scores.explain()
    plan_text = capsys.readouterr().out
    assert plan_text.count("FileScan") == 1 and not re.search(
        "Join|Exchange|Window", plan_text
    )


def test_store_copy_is_isolated_from_source(spark, tmp_path):
    data_dir = write_tables(tmp_path / "input", **partially_graded_course())
    original_files = {path: path.read_bytes() for path in Path(data_dir).iterdir()}
    source = Store(spark, str(tmp_path / "first"), source=data_dir)
    with source.transaction("thin out") as tx:
        tx.replace("students", source.book().students.filter("student_id < 3"))
    clone = Store(spark, str(tmp_path / "second"), source=source.root)
    snapshot = source.book()
    with source.transaction("empty") as tx:
        tx.replace("students", source.book().students.limit(0))

    assert source.book().students.count() == 0
    assert clone.book().students.count() == snapshot.students.count() == 2
    assert read_book(spark, data_dir).students.count() == 5
    assert {
        path: path.read_bytes() for path in Path(data_dir).iterdir()
    } == original_files


def test_materialize_writes_to_checkpoint_dir(spark):
    written_files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = settings.checkpoint_dir(spark).removeprefix("file:")
    assert written_files and all(checkpoint_dir in path for path in written_files)


def test_only_short_lived_results_are_deleted_on_context_exit(spark):
    retained_df = materialize(spark.range(3))
    with short_lived_results(spark):
        (temp_file,) = materialize(retained_df.coalesce(1)).inputFiles()
    assert not Path(urlparse(temp_file).path).exists()
    assert retained_df.count() == materialize(retained_df).count() == 3


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        settings.checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
