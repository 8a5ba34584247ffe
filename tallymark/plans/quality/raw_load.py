"""Pre-load checks on ``import_rows``. Each returns an empty DataFrame if the input is valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymark.model import IMPORT_ROWS
from tallymark.operators import raw_checks
from tallymark.sources.tables import read_table


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null required columns of each line. Empty strings do not count as null."""
    return raw_checks.find_null_violations(read_table(spark, data_dir, IMPORT_ROWS))


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return type violations: overlong strings, non-numeric values, overflows and invalid dates."""
    return raw_checks.find_type_violations(read_table(spark, data_dir, IMPORT_ROWS))


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weights outside 0..100, non-positive max points and negative scores, after rounding."""
    return raw_checks.find_range_violations(read_table(spark, data_dir, IMPORT_ROWS))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all lines whose primary key is missing or duplicated within their table."""
    return raw_checks.find_id_violations(read_table(spark, data_dir, IMPORT_ROWS))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines that duplicate an earlier line's natural key, ignoring case and accents."""
    return raw_checks.find_duplicate_keys(read_table(spark, data_dir, IMPORT_ROWS))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines that reference a student or course missing from the import."""
    return raw_checks.find_missing_parents(read_table(spark, data_dir, IMPORT_ROWS))


def check_composite_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-course category or assignment references, and scores without an enrollment."""
    return raw_checks.find_cross_course_references(
        read_table(spark, data_dir, IMPORT_ROWS)
    )
