"""Duplicate key detection that avoids shuffling all of a key's rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymark.functions.text import with_collation
from tallymark.model import TEXT, Table
from tallymark.operators.skew import join_summary


def natural_key(table: Table) -> list[Column]:
    """Return the table's unique key columns, with text collated and aliases to avoid collisions."""
    return [
        (with_collation(name) if table.field(name).type == TEXT else F.col(name)).alias(
            f"_{name}"
        )
        for name in table.unique_key
    ]


def with_first_occurrence(
    df: DataFrame,
    key: Sequence[str],
    order_by: str,
    holders: DataFrame | None = None,
    name: str = "first_holder",
) -> DataFrame:
    """Add the key's minimum ``order_by`` value, or null unless it has several distinct values.

    Text keys are compared ignoring case and accents, and keys containing a null never match.
    Only rows in ``holders`` (by default, all of ``df``) count as occurrences. Only the duplicate
    keys are joined back, and there are usually few.
    """
    key_columns = {
        f"_{column}": (
            with_collation(column)
            if df.schema[column].dataType == TEXT
            else F.col(column)
        )
        for column in key
    }
    holders = df if holders is None else holders
    duplicate_keys = (
        holders.withColumns(key_columns)
        .groupBy(*key_columns)
        .agg(F.min(order_by).alias(name), F.max(order_by).alias("_last"))
        .filter(F.col(name) < F.col("_last"))
    )
    joined = join_summary(
        df.withColumns(key_columns), duplicate_keys, list(key_columns), "left"
    )
    return joined.select(*df.columns, name)
