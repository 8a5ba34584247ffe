"""Small helpers for combining DataFrames and conditions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymark.sources.key_filter import split_anti_join


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def flag_matches(df: DataFrame, keys: DataFrame, flag_column: str) -> DataFrame:
    """Add a boolean ``flag_column`` marking rows with a match in ``keys``, which must be distinct."""
    joined = df.join(keys.withColumn(flag_column, F.lit(True)), keys.columns, "left")
    return joined.withColumn(flag_column, F.col(flag_column).isNotNull())


def upsert_rows(target: DataFrame, updates: DataFrame, key: list[str]) -> DataFrame:
    """Upsert ``updates`` into ``target`` by ``key``. Columns missing from either side are null."""
    unmatched = target.join(updates, key, "left_anti")
    return unmatched.unionByName(updates, allowMissingColumns=True)


def upsert_materialized_rows(
    target: DataFrame, updates: DataFrame, key: list[str]
) -> DataFrame:
    """Like ``upsert_rows``, but shuffles few ``target`` rows. Both inputs must be cheap to rescan."""
    unmatched = union_all(split_anti_join(target, updates.select(*key)))
    return unmatched.unionByName(updates, allowMissingColumns=True)


def explode_rules(
    df: DataFrame, rules: Mapping[str, Column], label_column: str = "rule"
) -> DataFrame:
    """Return one row per input row and matching rule, with the rule's label in ``label_column``."""
    labels = F.array(*[F.when(condition, label) for label, condition in rules.items()])
    violations = df.filter(any_of(rules.values()))
    return violations.withColumn(label_column, F.explode(labels)).filter(
        F.col(label_column).isNotNull()
    )
