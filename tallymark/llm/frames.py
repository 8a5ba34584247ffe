"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymark.sources.scratch import materialize

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table_name}.parquet")


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint directory and delete its upstream shuffle files.

    Those files are not needed after the checkpoint, so a job's disk usage is that of its largest
    step rather than the sum of all steps.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df)
    finally:
        conf.set(SHUFFLE_CLEANUP, previous_value)


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``, with its lexicographically greatest ``text``."""
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    return valid_docs.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max("text").alias("text")
    )


def with_struct_fields(
    df: DataFrame, struct_col: Column, *field_names: str
) -> DataFrame:
    """Evaluate ``struct_col`` once, and add or replace a column for each named field."""
    temp_name = f"record_{uuid.uuid4().hex}"
    fields = {name: F.col(temp_name)[name] for name in field_names}
    return df.withColumn(temp_name, struct_col).withColumns(fields).drop(temp_name)


def hash_to_unit_interval(hash_col: Column) -> Column:
    """Map a 64-bit hash to [0, 1), preserving sort order."""
    return F.shiftright(hash_col, 11) / float(1 << 53) + 0.5
