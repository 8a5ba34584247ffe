"""Baseline model that predicts a score as the assignment mean plus a student effect.

Each mean is shrunk towards its parent mean, more strongly for smaller samples: an assignment
towards its course, a course towards the global mean, and a student's per-course effect towards
their effect across all courses. Fitting takes two aggregations of the scores.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymark.functions.ratios import score_ratio
from tallymark.operators.grading import GRADE_KEY
from tallymark.operators.skew import join_summary, spread
from tallymark.sources.scratch import materialize

# Weight of the prior mean at each level, as a pseudo-count of scores.
COURSE_PRIOR = 60
ASSIGNMENT_PRIOR = 8
STUDENT_PRIOR = 6
ENROLLMENT_PRIOR = 10
SPREAD_PRIOR = 30

# Fallbacks used only when there are no training scores.
DEFAULT_RATIO = 0.75
DEFAULT_VARIANCE = 0.15**2


def capped_ratio() -> Column:
    """Return ``score / max_points``, capped at 1 to limit the influence of outliers on a mean."""
    return F.least(score_ratio(), F.lit(1.0))


def _shrunk_mean(
    total: str, count: str, prior: Column | float, weight: float
) -> Column:
    return (F.zeroifnull(total) + F.lit(prior) * weight) / (
        F.zeroifnull(count) + weight
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _global_mean(df: DataFrame, total: str, count: str, default: float) -> Column:
    mean = F.try_divide(F.sum(total), F.sum(count))
    return df.select(F.coalesce(mean, F.lit(default))).scalar()


@dataclass(frozen=True)
class Baseline:
    """A fitted baseline model.

    ``levels`` has one row per assignment, ``residuals`` one per student and course with scores.
    """

    levels: DataFrame
    residuals: DataFrame

    @classmethod
    def fit(cls, scores: DataFrame, assignments: DataFrame) -> Baseline:
        """Fit the model. ``scores`` must have ``student_id``, ``assignment_id`` and ``score``."""
        scores = scores.select("student_id", "assignment_id", "score")
        assignment_df = assignments.select("assignment_id", "course_id", "max_points")
        grouped = scores.join(assignment_df, "assignment_id").groupBy("assignment_id")
        totals = grouped.agg(
            F.sum(capped_ratio()).alias("total"), F.count("*").alias("count")
        )
        assignment_df = materialize(assignment_df.join(totals, "assignment_id", "left"))

        global_mean = _global_mean(assignment_df, "total", "count", DEFAULT_RATIO)
        course_means = (
            assignment_df.groupBy("course_id")
            .agg(*_sum_columns("total", "count"))
            .select(
                "course_id",
                _shrunk_mean("total", "count", global_mean, COURSE_PRIOR).alias(
                    "usual"
                ),
            )
        )
        level = _shrunk_mean("total", "count", F.col("usual"), ASSIGNMENT_PRIOR).alias(
            "level"
        )
        levels = materialize(
            join_summary(assignment_df, course_means, "course_id").select(
                "assignment_id", "course_id", "max_points", level
            )
        )

        # The join distributes a student's scores across partitions, so partial aggregation before
        # the shuffle would only widen the rows.
        residual = F.col("residual")
        score_residuals = scores.join(levels, "assignment_id").select(
            *GRADE_KEY, (capped_ratio() - F.col("level")).alias("residual")
        )
        residuals = (
            spread(score_residuals, scores.count(), *GRADE_KEY)
            .groupBy(*GRADE_KEY)
            .agg(
                F.sum(residual).alias("total"),
                F.count("*").alias("count"),
                (F.var_pop(residual) * F.count("*")).alias("scatter"),
            )
        )
        return cls(levels, materialize(residuals))

    def expect(self, df: DataFrame) -> DataFrame:
        """Add ``max_points`` and the ``expected`` ratio for each student and assignment.

        Also adds ``spread``, the standard deviation of the student's residuals.
        """
        residuals = self.residuals.withColumn("freedom", F.col("count") - 1)
        variance = _global_mean(residuals, "scatter", "freedom", DEFAULT_VARIANCE)
        student_stats = (
            residuals.groupBy("student_id")
            .agg(*_sum_columns("total", "count", "scatter", "freedom"))
            .withColumn("general", _shrunk_mean("total", "count", 0.0, STUDENT_PRIOR))
            .drop("total", "count")
        )
        joined_df = df.join(self.levels, "assignment_id").join(
            residuals.select(*GRADE_KEY, "total", "count"), GRADE_KEY, "left"
        )
        effect = _shrunk_mean(
            "total", "count", F.zeroifnull("general"), ENROLLMENT_PRIOR
        )
        return join_summary(joined_df, student_stats, "student_id", "left").select(
            *df.columns,
            "max_points",
            F.greatest(F.least(F.col("level") + effect, F.lit(1.0)), F.lit(0.0)).alias(
                "expected"
            ),
            F.sqrt(_shrunk_mean("scatter", "freedom", variance, SPREAD_PRIOR)).alias(
                "spread"
            ),
        )
