"""Impute missing scores, with a holdout set for evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymark.book import Book
from tallymark.learning.baseline import Baseline
from tallymark.operators.entries import SCORE_KEY
from tallymark.operators.grading import (
    join_scores_to_assignments,
    with_student_window_columns,
)
from tallymark.operators.ordering import group_size, position
from tallymark.operators.skew import salted_join
from tallymark.sources.scratch import materialize

MIN_SCORES_TO_HOLD_OUT = 5


def _with_holdout_flag(book: Book) -> DataFrame:
    """Flag each student's last score in a course as ``held_out`` if they have enough scores."""
    ranked_df = with_student_window_columns(
        join_scores_to_assignments(book),
        book,
        ["due_date"],
        nth=position(),
        scored=group_size(),
    )
    is_held_out = (F.col("nth") == F.col("scored")) & (
        F.col("scored") >= MIN_SCORES_TO_HOLD_OUT
    )
    return ranked_df.select(*SCORE_KEY, "score", is_held_out.alias("held_out"))


def _find_missing_scores(book: Book) -> DataFrame:
    """Return the student-assignment pairs for which an enrolled student has no score."""
    assignments = book.assignments.select("course_id", "assignment_id")
    all_pairs = salted_join(
        book.enrollments, assignments, ["course_id"], spread_by="student_id"
    )
    return all_pairs.select(*SCORE_KEY).join(book.scores, SCORE_KEY, "left_anti")


def predict_missing_scores(book: Book) -> DataFrame:
    """Return a ``predicted_score`` for every missing score and every held-out ``actual_score``."""
    scores = materialize(_with_holdout_flag(book))
    model = Baseline.fit(scores.filter("NOT held_out"), book.assignments)
    holdout_df = scores.filter("held_out").select(
        *SCORE_KEY, F.col("score").alias("actual_score")
    )
    target_df = holdout_df.unionByName(
        _find_missing_scores(book), allowMissingColumns=True
    )
    predicted = F.col("expected") * F.col("max_points").cast("double")
    return model.expect(target_df).select(
        *target_df.columns, predicted.alias("predicted_score")
    )
