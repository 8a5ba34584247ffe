"""Models that help advisers compare students and intervene early."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymark.learning import forecast, imputation, leniency, segments
from tallymark.operators.grading import course_grades
from tallymark.sources.store import read_book


def adjusted_grades(
    spark: SparkSession, data_dir: str, penalty: float = 2.0, tolerance: float = 1e-6
) -> DataFrame:
    """Return student mean grades adjusted for course leniency, and course means for student mix.

    ``penalty`` shrinks estimates based on few grades towards the overall mean.
    """
    return leniency.compute_adjusted_means(
        course_grades(read_book(spark, data_dir)), penalty, tolerance
    )


def predict_final_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mid-term predictions of the latest year's final grades, with the actual grades."""
    return forecast.predict_final_grades(read_book(spark, data_dir))


def flag_at_risk_students(
    spark: SparkSession, data_dir: str, pass_mark: int = 60
) -> DataFrame:
    """Return the mid-term probability of finishing below ``pass_mark``, with the actual outcome."""
    risks = forecast.predict_failure_risks(read_book(spark, data_dir), pass_mark)
    return risks.withColumnRenamed("failed", f"below_{pass_mark}")


def predict_missing_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each missing score in the score sheet.

    Students' latest scores are also predicted as a holdout set, so rows with an ``actual_score``
    can be used to evaluate accuracy.
    """
    return imputation.predict_missing_scores(read_book(spark, data_dir))


def student_segments(spark: SparkSession, data_dir: str, count: int = 4) -> DataFrame:
    """Cluster students by performance, consistency and missing work; segment 0 performs best."""
    return segments.segment(
        segments.build_student_profiles(read_book(spark, data_dir)), count
    )
