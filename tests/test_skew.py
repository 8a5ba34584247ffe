"""Tests that skewed keys are distributed across partitions without changing results."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymark import settings
from tallymark.jobs import discover_jobs
from tallymark.operators import edit_replay, ordering
from tallymark.operators.skew import salted_join, join_parents, join_summary
from tests.support import assert_same_rows, configured, values

ROW_COUNT = 30_000
LARGE_SCALE_SETTINGS = {
    settings.MAX_GROUP_ROWS: 500,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
}


@pytest.fixture
def rows(spark):
    """Yield skewed rows: a third with key 0, a third with a null key, the rest in small groups."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 997 END AS key"
    sparse_expr = "CASE WHEN id % 7001 < 3 THEN id END AS sparse"
    with configured(spark, LARGE_SCALE_SETTINGS):
        yield spark.range(0, ROW_COUNT, 1, 16).selectExpr(
            "id", key_expr, sparse_expr, "xxhash64(id) AS turn"
        )


def _get_max_partition_share(df: DataFrame) -> float:
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pandas()
    )
    return partition_ids.value_counts(normalize=True).max()


def test_sliced_windows_match_native_windows(rows):
    sliced_df = ordering.with_window_columns(
        rows,
        ["key"],
        ["turn"],
        place=ordering.position(),
        total=ordering.running_total(F.col("id")),
        size=ordering.group_size(),
        before=ordering.previous_value(F.col("sparse")),
        after=ordering.next_value(F.col("id")),
    )
    window = Window.partitionBy("key").orderBy("turn")
    native_columns = {
        "place": F.row_number().over(window).cast("bigint"),
        "total": F.sum("id").over(window),
        "size": F.count("*").over(Window.partitionBy("key")),
        "before": F.expr(
            "lag(sparse) IGNORE NULLS OVER (PARTITION BY key ORDER BY turn)"
        ),
        "after": F.lead("id").over(window),
    }
    assert_same_rows(sliced_df, rows.withColumns(native_columns))
    assert _get_max_partition_share(sliced_df) < 0.15


@pytest.mark.parametrize(
    "name",
    [
        "ranked_scores",
        "curve_impact",
        "assignment_discrimination",
        "predict_missing_scores",
        "score_sheet",
        "assign_missing_ids",
    ],
)
def test_splitting_small_groups_preserves_results(spark, school_dir, name):
    job = discover_jobs()[name]
    expected = job(spark, school_dir).toArrow()
    with configured(spark, {settings.MAX_GROUP_ROWS: 3}):
        assert_same_rows(job(spark, school_dir), expected)


def test_join_summary_distributes_skewed_key(rows):
    summary_df = rows.groupBy("key").agg(F.min("id").alias("first"))
    assert _get_max_partition_share(rows.join(summary_df, "key", "left")) > 0.33
    assert _get_max_partition_share(join_summary(rows, summary_df, "key", "left")) < 0.1


def test_salted_join_distributes_skewed_key(spark, rows):
    right_df = spark.range(3000).selectExpr("id % 1000 AS key", "id AS partner")
    with configured(spark, {"spark.sql.adaptive.skewJoin.enabled": False}):
        salted_df = salted_join(rows, right_df, ["key"], spread_by="id")
        assert_same_rows(salted_df, rows.join(right_df, "key"))
        assert _get_max_partition_share(salted_df) < 0.1


@pytest.mark.parametrize("broadcast_keys", [0, 1000])
def test_join_parents_distributes_skewed_key(spark, rows, broadcast_keys):
    parents_df = spark.range(900).selectExpr("cast(id AS int) AS key", "-id AS label")
    with configured(
        spark, {settings.TASK_ROWS: 200, settings.MAX_BROADCAST_KEYS: broadcast_keys}
    ):
        joined_df = join_parents(rows, ROW_COUNT, parents_df, "key", spread_by="id")
    assert_same_rows(joined_df, rows.join(parents_df, "key"))
    assert _get_max_partition_share(joined_df) < 0.15


def test_new_ids_are_consecutive_across_files(spark, rows):
    existing_df = spark.createDataFrame([(41,), (7,)], "new_id bigint")
    numbered_df = ordering.assign_ids(rows, "turn", existing_df, "new_id")
    assert values(numbered_df.orderBy("turn"), "new_id") == list(
        range(42, 42 + ROW_COUNT)
    )


def test_edit_replay_does_not_rescan_converged_chunks(spark, monkeypatch):
    """Edits to 50 categories keep the total weight near 100, so speculative passes mispredict."""
    rng = random.Random(1)
    rows = [
        (1, n, "update", rng.randrange(50), rng.randrange(900), True)
        for n in range(480)
    ]
    columns = ["course_id", "edit_id", "kind", "target", "weight", "eligible"]
    initial_state_exprs = ["10000L AS total", "50L AS size", "200L AS held"]
    edits_df = spark.createDataFrame(rows, columns).selectExpr(
        "*", *initial_state_exprs
    )
    single_pass_result = edit_replay.replay_edits(edits_df).toArrow()
    passes, scan_chunks = [], edit_replay._scan_chunks

    def spy_scan_chunks(chunks_df, ceiling):
        if chunk_ids := set(values(chunks_df, "chunk")):
            passes.append(chunk_ids)
        return scan_chunks(chunks_df, ceiling)

    monkeypatch.setattr(edit_replay, "_scan_chunks", spy_scan_chunks)
    with configured(spark, {settings.MAX_REPLAY_EDITS: 80}):
        assert_same_rows(edit_replay.replay_edits(edits_df), single_pass_result)
    assert len(passes) > edit_replay.SPECULATIVE_PASSES
    assert all(
        min(chunk_ids) >= pass_index for pass_index, chunk_ids in enumerate(passes)
    )
    assert all(
        len(chunk_ids) == 1 for chunk_ids in passes[edit_replay.SPECULATIVE_PASSES :]
    )
