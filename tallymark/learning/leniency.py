"""Separate student ability from course leniency using ridge regression with two-way effects.

Given the course effects, each student's effect has a closed form. Substituting it leaves one
sparse, positive definite system in the course effects, which preconditioned conjugate gradients
solve in about a dozen passes over the grades. Every vector is a DataFrame with a row per course.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallymark.operators.frames import union_all
from tallymark.operators.ordering import (
    GroupSkew,
    group_size,
    group_total,
    with_window_columns,
)
from tallymark.sources.scratch import materialize

MAX_ITERATIONS = 1000

_STATE_COLUMNS = [
    "grade_count",
    "row_sum",
    "effect",
    "residual",
    "direction",
    "direction_image",
]


def compute_adjusted_means(
    grades: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    """Return global mean plus effect per student and course, accurate to within ``tolerance``."""
    grades = materialize(
        grades.select(
            "course_id",
            "student_id",
            F.col("final_grade").cast("double").alias("grade"),
        )
    )
    global_mean = grades.agg(F.avg("grade")).first()[0] or 0.0
    centered_df = grades.withColumn("grade", F.col("grade") - global_mean)
    course_effects = _solve_course_effects(centered_df, penalty, tolerance)
    student_effect = F.sum(F.col("grade") - F.col("effect")) / (F.count("*") + penalty)
    student_effects = (
        centered_df.join(course_effects, "course_id")
        .groupBy("student_id")
        .agg(F.count("*").alias("grade_count"), student_effect.alias("effect"))
    )
    return union_all(
        effects.select(
            F.lit(entity).alias("entity"),
            F.col(f"{entity}_id").alias("entity_id"),
            "grade_count",
            (F.col("effect") + global_mean).alias("adjusted_mean"),
        )
        for entity, effects in {
            "student": student_effects,
            "course": course_effects,
        }.items()
    )


def _with_student_effects(
    grades: DataFrame, skew: GroupSkew, penalty: float, **values: Column
) -> DataFrame:
    """Add each value's ridge-penalized per-student mean: the student effect fitted to it alone."""
    totals = {name: group_total(value) for name, value in values.items()}
    sums = with_window_columns(
        grades, ["student_id"], ["course_id"], skew, n=group_size(), **totals
    )
    return sums.withColumns(
        {name: F.col(name) / (F.col("n") + penalty) for name in values}
    )


def _init_solver_state(
    centered_df: DataFrame, skew: GroupSkew, penalty: float
) -> DataFrame:
    effects = _with_student_effects(
        centered_df, skew, penalty, of_grade=F.col("grade"), of_one=F.lit(1)
    )
    return effects.groupBy("course_id").agg(
        F.count("*").alias("grade_count"),
        (F.sum(1 - F.col("of_one")) + penalty).alias("row_sum"),
        F.sum(F.col("grade") - F.col("of_grade")).alias("residual"),
        *[
            F.lit(0.0).alias(name)
            for name in ("effect", "direction", "direction_image")
        ],
    )


def _with_matvec_product(
    state: DataFrame, centered_df: DataFrame, skew: GroupSkew, penalty: float
) -> DataFrame:
    """Add the preconditioned residual as ``probe``, and its matrix-vector product as ``image``."""
    precond_residual = F.col("residual") / (F.col("grade_count") + penalty)
    df = centered_df.join(
        state.select("course_id", precond_residual.alias("probe")), "course_id"
    )
    effects = _with_student_effects(df, skew, penalty, absorbed=F.col("probe"))
    student_terms = effects.select("course_id", "absorbed")
    return (
        student_terms.unionByName(state, allowMissingColumns=True)
        .groupBy("course_id")
        .agg(
            F.sum("absorbed").alias("absorbed"),
            *[F.max(name).alias(name) for name in _STATE_COLUMNS],
        )
        .withColumns(
            {"probe": precond_residual, "image": F.col("residual") - F.col("absorbed")}
        )
    )


def _solve_course_effects(
    centered_df: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    """Solve for course effects with single-reduction CG (Chronopoulos and Gear, 1989).

    The inverse of the system matrix is non-negative, so each effect's error is bounded by the
    largest ratio of absolute residual to row sum. This bound is the convergence criterion.
    """
    skew = GroupSkew.count(centered_df, "student_id")
    state = materialize(_init_solver_state(centered_df, skew, penalty))
    prev_rho = prev_alpha = None
    for _ in range(MAX_ITERATIONS):
        metrics = Observation()
        state = materialize(
            _with_matvec_product(state, centered_df, skew, penalty).observe(
                metrics,
                F.sum(F.col("residual") * F.col("probe")).alias("fit"),
                F.sum(F.col("image") * F.col("probe")).alias("curvature"),
                F.max(F.abs("residual") / F.col("row_sum")).alias("error"),
            )
        )
        rho, curvature, error = (
            metrics.get.get(name) for name in ("fit", "curvature", "error")
        )
        if error is None or error <= tolerance:
            return state.select("course_id", "grade_count", "effect")

        beta = rho / prev_rho if prev_rho else 0.0
        alpha = rho / (curvature - (beta * rho / prev_alpha if prev_alpha else 0.0))
        direction = F.col("probe") + F.col("direction") * beta
        direction_matvec = F.col("image") + F.col("direction_image") * beta
        state = state.withColumns(
            {
                "direction": direction,
                "direction_image": direction_matvec,
                "effect": F.col("effect") + direction * alpha,
                "residual": F.col("residual") - direction_matvec * alpha,
            }
        ).select("course_id", *_STATE_COLUMNS)
        prev_rho, prev_alpha = rho, alpha
    raise ArithmeticError(
        f"The effects did not settle within {MAX_ITERATIONS} iterations."
    )
