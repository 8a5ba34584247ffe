"""Jobs that identify assignments and scores for marking review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymark.learning import slips
from tallymark.model import SCORE_ENTRIES
from tallymark.operators import assessment
from tallymark.sources.store import read_book
from tallymark.sources.tables import read_table


def assignment_discrimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each assignment with its students' other results; low values warrant review."""
    return assessment.assignment_discrimination(read_book(spark, data_dir))


def score_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scores more than 1.5 interquartile ranges outside their assignment's quartiles."""
    return assessment.score_outliers(read_book(spark, data_dir).scores)


def moderation_sample(
    spark: SparkSession, data_dir: str, one_in: int = 20, seed: int = 0
) -> DataFrame:
    """Randomly sample each assignment's scores for second marking; deterministic per ``seed``."""
    return assessment.sample_for_moderation(
        read_book(spark, data_dir).scores, one_in, seed
    )


def suspicious_score_entries(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    threshold: float = 4.0,
) -> DataFrame:
    """Return valid entries that are anomalous given the class's and the student's usual scores.

    ``deviation`` is measured in the student's standard deviations. If a missing, extra or
    transposed digit would explain the entry, ``likely_slip`` names the typo and ``suggested_score``
    corrects it. Zeros are treated like any other score unless common for the student or the class.
    """
    entries = read_table(spark, data_dir, SCORE_ENTRIES)
    return slips.find_suspicious_entries(
        entries, read_book(spark, data_dir, store_dir), threshold
    )
