"""What-if analysis of grades under new weights, a curve or the drop policy. Nothing is stored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymark.book import Book
from tallymark.functions.amounts import Amount, to_cents, from_cents, rounded_quotient
from tallymark.functions.ratios import score_ratio
from tallymark.model import TOTAL
from tallymark.operators import grading, weights
from tallymark.operators.curves import curve_score
from tallymark.operators.grading import GRADE_KEY
from tallymark.operators.ordering import group_total, cumulative_frame
from tallymark.sources.scratch import materialize


def reweight_impact(book: Book, changes: DataFrame) -> DataFrame:
    """Compute grades under both the stored and proposed weights in one pass over the scores."""
    staging = materialize(weights.stage(changes))
    decisions = weights.validate_proposals(staging, book.categories)
    old_and_new_weights = (
        weights.replace_weightings(book.categories, staging, decisions)
        .filter(F.col("outcome") == "applied")
        .select("category_id", to_cents("weight_percentage").alias("new_weight_cents"))
        .join(grading.category_weights(book), "category_id", "left")
    )
    weighted_scores = grading.get_weighted_scores(book, old_and_new_weights)
    return (
        grading.category_totals(weighted_scores, "weight_cents", "new_weight_cents")
        .groupBy(*GRADE_KEY)
        .agg(
            grading.grade("weight_cents").alias("old_grade"),
            grading.grade("new_weight_cents").alias("new_grade"),
        )
        .withColumn(
            "grade_change", (F.col("new_grade") - F.col("old_grade")).cast(TOTAL)
        )
    )


def curve_impact(book: Book, points: Amount) -> DataFrame:
    """Per assignment, compute its students' mean grade before and after curving it alone.

    A grade is linear in each score, so one pass covers the scenarios for all assignments.
    """
    contributions = grading.compute_score_contributions(book)
    new_score = curve_score(F.col("score"), points)
    gain = F.col("effective_weight") * (score_ratio(new_score) - score_ratio())
    return (
        grading.with_student_window_columns(
            contributions, book, grade=group_total(F.col("grade_points"))
        )
        .groupBy("assignment_id", "course_id")
        .agg(
            F.count("*").alias("students_scored"),
            F.count_if(new_score != F.col("score")).alias("scores_changed"),
            F.avg("grade").alias("mean_grade_before"),
            (F.avg("grade") + F.avg(gain)).alias("mean_grade_after"),
        )
    )


def _count_students_above(grade_counts: DataFrame, grade_column: str) -> DataFrame:
    """Count the students with a strictly higher grade, per course and ``grade_column`` value."""
    histogram = grade_counts.groupBy("course_id", grade_column).agg(
        F.sum("students").alias("tied")
    )
    descending_window = cumulative_frame(
        Window.partitionBy("course_id").orderBy(F.desc(grade_column))
    )
    students_above = F.sum("tied").over(descending_window) - F.col("tied")
    return histogram.select(
        "course_id", grade_column, students_above.alias(f"above_{grade_column}")
    )


def drop_policy_impact(book: Book) -> DataFrame:
    """Summarize per course how dropping each category's lowest score changes grades and ranks."""
    grade_counts = materialize(
        grading.compute_grades(grading.get_weighted_scores(book))
        .groupBy(
            "course_id",
            to_cents("final_grade").alias("plain"),
            to_cents("final_grade_with_drop").alias("dropped"),
        )
        .agg(F.count("*").alias("students"))
    )
    ranked = grade_counts
    for policy in ("plain", "dropped"):
        ranked = ranked.join(
            _count_students_above(grade_counts, policy), ["course_id", policy]
        )
    student_count = F.col("students")
    gain = F.col("dropped") - F.col("plain")

    def count_students_where(condition: Column) -> Column:
        return F.sum(F.when(condition, student_count).otherwise(0))

    return ranked.groupBy("course_id").agg(
        F.sum(student_count).alias("graded"),
        count_students_where(gain > 0).alias("raised"),
        rounded_quotient(F.sum(gain * student_count), F.sum(student_count)).alias(
            "mean_gain"
        ),
        from_cents(F.max(gain)).alias("max_gain"),
        count_students_where(F.col("above_plain") != F.col("above_dropped")).alias(
            "rank_changes"
        ),
    )
