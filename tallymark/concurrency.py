"""Run independent Spark jobs concurrently so that small jobs do not underutilize the cluster."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


class JobPool(ThreadPoolExecutor):
    """Thread pool propagating the caller's job group, tags, scheduler pool and scratch dir."""

    def __init__(self, spark: SparkSession):
        super().__init__(CONCURRENT_JOBS)
        self._spark = spark

    def submit(self, func: Callable[..., Result], /, *args, **kwargs) -> Future[Result]:
        thread_target = inheritable_thread_target(self._spark)(func)
        return super().submit(copy_context().run, thread_target, *args, **kwargs)


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item concurrently and return the results in input order."""
    with JobPool(spark) as pool:
        return list(pool.map(func, items))
