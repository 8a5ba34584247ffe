"""Spark session settings that the library reads and recommends."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

MAX_GROUP_ROWS = "spark.tallymark.maxGroupRows"
MAX_REPLAY_EDITS = "spark.tallymark.maxReplayEdits"
MAX_BROADCAST_KEYS = "spark.tallymark.maxBroadcastKeys"
STORE_BUCKETS = "spark.tallymark.storeBuckets"
TASK_ROWS = "spark.tallymark.taskRows"

# These affect performance only. They let AQE split a skewed join key even if that adds a shuffle,
# and use a shuffled hash join to avoid sorting scores when the other side's partitions are small.
RECOMMENDED_CONFIG = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def start_session(app_name: str) -> SparkSession:
    """Get or create a session, applying each recommended setting that is not already configured."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    for key, value in RECOMMENDED_CONFIG.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows of one group that a task processes before the group is split."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "50000"))


def max_replay_edits(spark: SparkSession) -> int:
    """Return the maximum edits per course that a task replays. Splitting costs several passes."""
    return int(spark.conf.get(MAX_REPLAY_EDITS, "500000"))


def max_broadcast_keys(spark: SparkSession) -> int:
    """Return the maximum number of incoming keys to broadcast when filtering the stored tables."""
    return int(spark.conf.get(MAX_BROADCAST_KEYS, "2000000"))


def task_rows(spark: SparkSession) -> int:
    """Return the target number of rows per task or output file for a large table."""
    return int(spark.conf.get(TASK_ROWS, "250000"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, which also bounds the useful splits of a group."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def store_buckets(spark: SparkSession) -> int:
    """Return the number of buckets per clustered table. A merge rewrites whole buckets."""
    return int(
        spark.conf.get(STORE_BUCKETS, None) or spark.sparkContext.defaultParallelism
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallymark-"))
    return sc.getCheckpointDir()
