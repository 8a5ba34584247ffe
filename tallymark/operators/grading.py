"""Weighted grades.

A grade is the sum over categories of the category weight times the student's mean
``score / max_points`` in that category. Unscored assignments are ignored, an unscored category
contributes zero, and the result is rounded once. A score belongs to its assignment's course,
regardless of its own ``course_id``.

Everything here is keyed by course *and* student, so a large course never forms one skewed group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymark.book import Book
from tallymark.functions.amounts import to_cents
from tallymark.functions.ratios import SplitNumber, score_ratio
from tallymark.operators.gate import filter_to_passing_courses
from tallymark.operators.ordering import (
    GroupSkew,
    WindowColumn,
    group_size,
    with_window_columns,
    position,
)
from tallymark.operators.skew import join_parents, join_summary, spread
from tallymark.sources.key_filter import KeyBloomFilter
from tallymark.sources.scratch import materialize

GRADE_INPUTS = ["categories", "assignments", "scores"]
GRADE_KEY = ["course_id", "student_id"]
CATEGORY_KEY = [*GRADE_KEY, "category_id"]


def join_scores_to_assignments(book: Book) -> DataFrame:
    """Join each score to its assignment."""
    return book.scores.drop("course_id").join(book.assignments, "assignment_id")


def category_weights(book: Book, gated: bool = True) -> DataFrame:
    """Return ``category_id`` and ``weight_cents``; if ``gated``, only for courses passing the gate.

    The weight gate is skipped for a book that is known to be flat.
    """
    gated = gated and book.profile.cross_row_rules
    categories = (
        filter_to_passing_courses(book.categories, book.categories)
        if gated
        else book.categories
    )
    return categories.select(
        "category_id", to_cents("weight_percentage").alias("weight_cents")
    )


def weighted_assignments(assignments: DataFrame, weights: DataFrame) -> DataFrame:
    """Inner-join assignments to ``weights`` on category.

    The result is materialized so the planner knows its size. Otherwise it estimates the join as
    the product of its inputs and prefers to broadcast the scores.
    """
    return materialize(
        join_summary(assignments.drop("assignment_name"), weights, "category_id")
    )


def partition_scores_by_student(book: Book, assignments: DataFrame) -> DataFrame:
    """Join scores to ``assignments`` and repartition by course and student.

    The join scatters a student's scores across partitions, making partial aggregation ineffective.
    This single shuffle is reused by all later steps, both per category and per grade.
    """
    scores = book.scores.drop("course_id")
    score_count = book.scores.count()
    joined_scores = join_parents(
        scores, score_count, assignments, "assignment_id", spread_by="student_id"
    )
    return spread(joined_scores, score_count, *GRADE_KEY)


def get_weighted_scores(book: Book, weights: DataFrame | None = None) -> DataFrame:
    """Return the scores for the categories in ``weights``, by default those passing the gate."""
    weights = category_weights(book) if weights is None else weights
    return partition_scores_by_student(
        book, weighted_assignments(book.assignments, weights)
    )


def category_totals(
    joined_scores: DataFrame, *extra_keys: str, **extra_aggs: Column
) -> DataFrame:
    """Aggregate the ``scored`` count and the ``total`` and ``lowest`` ratio per student and category.

    ``extra_keys`` adds grouping columns, and ``extra_aggs`` are computed in the same pass.
    """
    ratio = SplitNumber.ratio(to_cents("score"), to_cents("max_points"))
    lowest = SplitNumber(F.min(ratio.units), F.min_by(ratio.leftover, score_ratio()))
    return joined_scores.groupBy(*CATEGORY_KEY, *extra_keys).agg(
        F.count("*").alias("scored"),
        *ratio.map(F.sum).alias("total"),
        *lowest.alias("lowest"),
        *[aggregate.alias(name) for name, aggregate in extra_aggs.items()],
    )


def grade(weight_column: str = "weight_cents", drop_lowest: bool = False) -> Column:
    """Return an expression that aggregates a student's category totals into the rounded grade.

    Tied scores have the same ratio, so dropping the lowest is a subtraction and needs no ranking.
    """
    total = SplitNumber.named("total")
    count = F.col("scored")
    if drop_lowest:
        drop_count = (count > 1).cast("int")
        total -= SplitNumber.named("lowest").map(lambda part: part * drop_count)
        count -= drop_count
    return total.weighted_mean(count, F.col(weight_column)).map(F.sum).rounded_grade()


def compute_grades(weighted_scores: DataFrame) -> DataFrame:
    """Compute grades per course and student, with and without each category's lowest score.

    Spark prunes the computation of a grade column that is not selected.
    """
    totals = category_totals(weighted_scores, "weight_cents")
    return totals.groupBy(*GRADE_KEY).agg(
        F.sum("scored").alias("score_count"),
        grade().alias("final_grade"),
        grade(drop_lowest=True).alias("final_grade_with_drop"),
    )


def course_grades(book: Book, only: DataFrame | None = None) -> DataFrame:
    """Return ``score_count`` and ``final_grade`` for all (course, student) keys, or those in ``only``."""
    if only is None:
        grades = compute_grades(get_weighted_scores(book))
    else:
        keys = materialize(only.select(*GRADE_KEY).distinct())
        grades = compute_grades(_prefilter_weighted_scores(book, keys)).join(
            keys, GRADE_KEY, "left_semi"
        )
    return grades.drop("final_grade_with_drop")


def _prefilter_weighted_scores(book: Book, keys: DataFrame) -> DataFrame:
    """Return all weighted scores for the (course, student) ``keys``, plus a few false positives.

    Bloom filters drop the scores of other courses and students before the first shuffle.
    """
    course_ids = keys.select("course_id").distinct()
    course_assignments = join_summary(
        book.assignments, course_ids, "course_id", "left_semi"
    )
    assignments = weighted_assignments(course_assignments, category_weights(book))
    key_count = keys.count()
    scores = KeyBloomFilter(assignments.select("assignment_id")).candidates(book.scores)
    scores = KeyBloomFilter(keys.select("student_id"), key_count).candidates(scores)
    joined_scores = join_scores_to_assignments(
        book.replace(scores=scores, assignments=assignments)
    )
    return spread(
        KeyBloomFilter(keys, key_count).candidates(joined_scores),
        book.scores.count(),
        *GRADE_KEY,
    )


def compute_grades_with_names(book: Book, gated: bool = True) -> DataFrame:
    """Return both grade columns with student names, which are joined after aggregation."""
    grades = compute_grades(get_weighted_scores(book, category_weights(book, gated)))
    return grades.join(book.students, "student_id").select(
        *GRADE_KEY, "first_name", "last_name", "final_grade", "final_grade_with_drop"
    )


def category_averages(book: Book) -> DataFrame:
    """Return each student's mean percentage per category, with and without the lowest score."""
    percent = score_ratio() * 100
    count, mean = F.count("*"), F.avg(percent)
    mean_without_lowest = F.when(
        count > 1, (F.sum(percent) - F.min(percent)) / (count - 1)
    )
    return (
        partition_scores_by_student(book, book.assignments)
        .groupBy(*CATEGORY_KEY)
        .agg(
            mean.alias("category_average"),
            # Fall back to the mean for a single score, or if rounding error lowers it for equal scores.
            F.greatest(mean_without_lowest, mean).alias("category_average_after_drop"),
        )
    )


def with_student_window_columns(
    joined_scores: DataFrame,
    book: Book,
    order_by: Sequence[Column | str] = (),
    **columns: WindowColumn,
) -> DataFrame:
    """Add window ``columns`` per course and student, ordered by ``order_by``, then ``assignment_id``."""
    skew = GroupSkew.count(book.assignments, "course_id")
    return with_window_columns(
        joined_scores, GRADE_KEY, [*order_by, "assignment_id"], skew, **columns
    )


def ranked_scores(book: Book) -> DataFrame:
    """Rank each student's scores within a category; rank 1 is the lowest, the one to be dropped."""
    return with_window_columns(
        join_scores_to_assignments(book).select(
            *CATEGORY_KEY, "assignment_id", "score", "max_points"
        ),
        CATEGORY_KEY,
        [score_ratio(), "assignment_id"],
        GroupSkew.count(book.assignments, "category_id"),
        score_rank=position(),
        assignment_count=group_size(),
    )


def compute_score_contributions(book: Book) -> DataFrame:
    """Return each graded score with its ``effective_weight`` and ``grade_points`` contribution."""
    skew = GroupSkew.count(book.assignments, "category_id")
    weighted_scores = get_weighted_scores(book)
    with_counts = with_window_columns(
        weighted_scores, CATEGORY_KEY, ["assignment_id"], skew, scored=group_size()
    )
    weight = F.col("weight_cents") / (F.col("scored") * 100)
    return with_counts.withColumns(
        {"effective_weight": weight, "grade_points": weight * score_ratio()}
    )
