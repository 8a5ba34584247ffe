"""Scratch storage for intermediate results that survives executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from tallymark import settings
from tallymark.sources import files
from tallymark.sources.writing import write_partitioned

_scoped_temp_folder: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)


@lru_cache(maxsize=8)
def _scratch_root(spark: SparkSession) -> str:
    return files.make_session_folder(
        spark, settings.checkpoint_dir(spark), "tallymark-scratch"
    )


@contextmanager
def short_lived_results(spark: SparkSession) -> Iterator[None]:
    """Delete results materialized in this context when it exits, instead of at application exit."""
    with files.temporary_folder(spark, _scratch_root(spark), "block") as folder:
        token = _scoped_temp_folder.set(folder)
        try:
            yield
        finally:
            _scoped_temp_folder.reset(token)


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, split_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to the shared checkpoint directory and read them back.

    This truncates the lineage like ``checkpoint()``. Using Parquet also enables column pruning and
    gives the planner accurate size statistics. ``split_by`` partitions the output by that column,
    so filters on it benefit from partition pruning.
    """
    spark = spark or rows.sparkSession
    folder = files.unique_folder_path(
        _scoped_temp_folder.get() or _scratch_root(spark), "rows"
    )
    if split_by is None:
        rows.write.parquet(folder)
    else:
        write_partitioned(rows, folder, split_by)
    return spark.read.schema(rows.schema).parquet(folder)
