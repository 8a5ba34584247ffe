"""Resolve table paths. In a plain input folder, a table is a ``<name>.parquet`` file or folder."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from tallymark.model import Table
from tallymark.sources import files


def table_path(data_dir: str, table: Table) -> str:
    return f"{str(data_dir).rstrip('/')}/{table.name}.parquet"


def commit_path(root: str, version: int) -> str:
    return f"{root}/_commits/{version:012d}.json"


def latest_commit(spark: SparkSession, root: str) -> dict | None:
    """Return the latest commit manifest under ``root``, or ``None`` if it is a plain folder."""
    latest_path = files.last_glob_match(spark, f"{root}/_commits/*.json")
    return json.loads(files.read_text(spark, latest_path)) if latest_path else None


def incoming_path(spark: SparkSession, data_dir: str, table: Table) -> str:
    """Return an incoming table's path. For a store, this is in its original input folder."""
    commit = latest_commit(spark, data_dir)
    return table_path(commit["origin"] if commit else data_dir, table)


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read an incoming table with its declared schema, without schema inference."""
    return spark.read.schema(table.schema).parquet(
        incoming_path(spark, data_dir, table)
    )
