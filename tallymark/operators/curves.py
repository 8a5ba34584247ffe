"""Score curving: add points to scores, up to a cap."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymark.book import Book
from tallymark.functions.amounts import Amount, amount_literal
from tallymark.functions.text import contains_text
from tallymark.model import FLAT_CAP, POINTS
from tallymark.operators.frames import flag_matches
from tallymark.operators.grading import join_scores_to_assignments
from tallymark.sources.key_filter import KeyBloomFilter

DEFAULT_POINTS = 2
DEFAULT_NAME_FILTER = "Q"


@dataclass(frozen=True)
class Curve:
    """Points to add for all students, or for those whose last name contains ``name_contains``.

    Scores are capped at ``cap``, which defaults to the assignment's ``max_points``.
    """

    points: Amount = DEFAULT_POINTS
    name_contains: str | None = None
    cap: Amount | None = None

    def __str__(self) -> str:
        students = (
            "all"
            if self.name_contains is None
            else f"names with {self.name_contains!r}"
        )
        cap = "max_points" if self.cap is None else f"{float(self.cap):.2f}"
        return f"{float(self.points):+.2f} for {students} up to {cap}"


def curve_score(
    score: Column, points: Amount, cap: Column | str = "max_points"
) -> Column:
    """Add ``points`` to a score and clamp to 0..cap. A score above the cap is lowered to it."""
    capped = F.least(score + amount_literal(points, POINTS), cap)
    return F.greatest(capped, F.lit(0).cast(POINTS)).cast(POINTS)


def _filter_students_by_name(students: DataFrame, name_contains: str) -> DataFrame:
    return students.filter(contains_text("last_name", name_contains)).select(
        "student_id"
    )


def _flag_name_matches(
    scores: DataFrame, students: DataFrame, name_contains: str
) -> DataFrame:
    """Add ``is_named``. The name filter is evaluated once per student, not once per score."""
    return flag_matches(
        scores, _filter_students_by_name(students, name_contains), "is_named"
    )


def _with_new_score(scores: DataFrame, book: Book, curve: Curve) -> DataFrame:
    """Add ``new_score``. Requires a ``max_points`` column unless the curve has a fixed cap."""
    cap = "max_points" if curve.cap is None else amount_literal(curve.cap, POINTS)
    new_score = curve_score(F.col("score"), curve.points, cap)
    if curve.name_contains is not None:
        scores = _flag_name_matches(scores, book.students, curve.name_contains)
        new_score = F.when(F.col("is_named"), new_score).otherwise(F.col("score"))
    return scores.withColumn("new_score", new_score)


def find_rejected_assignments(book: Book, curve: Curve) -> DataFrame:
    """Return assignments where the curve would violate the book's profile, with the ``rule``."""
    strict = book.profile.cross_row_rules
    limit, rule = (
        (F.col("max_points"), "score_over_max")
        if strict
        else (FLAT_CAP, "out_of_range")
    )
    changes = _with_new_score(join_scores_to_assignments(book), book, curve).filter(
        "new_score <> score"
    )
    violations = changes.filter(F.col("new_score") > limit)
    return violations.select("assignment_id", F.lit(rule).alias("rule")).distinct()


def apply_curve(
    book: Book, curve: Curve, rejected: DataFrame | None = None
) -> DataFrame:
    """Return all scores after the curve, with ``changed`` true where the value differs.

    Scores for the assignments in ``rejected`` are left unchanged. With a name filter, a Bloom
    filter lets the other students' scores bypass the joins.
    """
    if curve.name_contains is None:
        return _compute_curved_scores(book, curve, rejected)
    bloom = KeyBloomFilter(
        _filter_students_by_name(book.students, curve.name_contains),
        book.students.count(),
    )
    curved = _compute_curved_scores(
        book.replace(scores=bloom.candidates(book.scores)), curve, rejected
    )
    return (
        bloom.others(book.scores)
        .withColumn("changed", F.lit(False))
        .unionByName(curved)
    )


def _compute_curved_scores(
    book: Book, curve: Curve, rejected: DataFrame | None
) -> DataFrame:
    scores = book.scores
    old_score = F.col("score")
    new_score = F.col("new_score")
    if curve.cap is None:
        scores = scores.join(book.assignments.drop("course_id"), "assignment_id")
    if rejected is not None:
        scores = flag_matches(scores, rejected.select("assignment_id"), "is_refused")
        new_score = F.when(F.col("is_refused"), old_score).otherwise(new_score)
    stored_type = book.scores.schema["score"].dataType
    updates = {"score": new_score.cast(stored_type), "changed": new_score != old_score}
    curved_scores = _with_new_score(scores, book, curve).withColumns(updates)
    return curved_scores.select(*book.scores.columns, "changed")


def rows_affected(book: Book, points: Amount, name_contains: str) -> DataFrame:
    """Count matched and changed rows per assignment for a global curve followed by one by name."""
    stored_score = F.col("score")
    is_name_match = F.col("is_named")
    curved_once = curve_score(stored_score, points)
    curved_twice = curve_score(curved_once, points)
    counts = (
        _flag_name_matches(
            join_scores_to_assignments(book), book.students, name_contains
        )
        .groupBy("assignment_id")
        .agg(
            F.count("*").alias("matched_all"),
            F.count_if(curved_once != stored_score).alias("changed_all"),
            F.count_if(is_name_match).alias("matched_by_name"),
            F.count_if(is_name_match & (curved_twice != curved_once)).alias(
                "changed_by_name"
            ),
        )
    )
    return (
        book.assignments.select("assignment_id")
        .join(counts, "assignment_id", "left")
        .fillna(0)
    )
