"""Write DataFrames partitioned by a column."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"
_WRITERS_PER_TASK = 16

_lock = Lock()
_active_writes: Counter[SparkSession] = Counter()


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Set ``MAX_CONCURRENT_WRITERS`` until the session's last such context exits.

    A value set by the user is left unchanged.
    """
    with _lock:
        is_managed = (
            spark in _active_writes
            or spark.conf.get(MAX_CONCURRENT_WRITERS, None) is None
        )
        if is_managed:
            spark.conf.set(MAX_CONCURRENT_WRITERS, _WRITERS_PER_TASK)
            _active_writes[spark] += 1
    try:
        yield
    finally:
        if is_managed:
            with _lock:
                _active_writes[spark] -= 1
                if not _active_writes[spark]:
                    del _active_writes[spark]
                    spark.conf.unset(MAX_CONCURRENT_WRITERS)


def write_partitioned(
    df: DataFrame,
    folder: str,
    partition_col: str,
    file_format: str = "parquet",
    **options: str,
) -> None:
    """Write ``df`` to ``folder``, partitioned by ``partition_col``.

    Each task keeps a limited number of file writers open, one per partition value. Spark would
    otherwise sort all the task's rows first, with memory use and spill proportional to their size.
    """
    with _enable_concurrent_writers(df.sparkSession):
        df.write.partitionBy(partition_col).save(folder, file_format, **options)
