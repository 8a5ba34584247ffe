"""Term progress reports: missing work, marking completion and running grades."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymark.book import Book
from tallymark.functions.amounts import from_cents
from tallymark.functions.ratios import SplitNumber
from tallymark.model import TOTAL
from tallymark.operators import grading
from tallymark.operators.frames import flag_matches
from tallymark.operators.gate import passing_courses
from tallymark.operators.grading import CATEGORY_KEY, GRADE_KEY
from tallymark.operators.ordering import cumulative_frame
from tallymark.operators.skew import join_summary


def missing_work(book: Book) -> DataFrame:
    """Count each enrollment's unscored work and compute the grade if it earns zero or full marks.

    Missing work is derived from counts, which avoids joining every student to every assignment.
    """
    category_workload = (
        book.assignments.groupBy("course_id", "category_id")
        .agg(F.count("*").alias("assigned"))
        .join(grading.category_weights(book), "category_id")
    )
    course_workload = category_workload.groupBy("course_id").agg(
        F.sum("assigned").alias("assigned"),
        F.sum("weight_cents").alias("assigned_weight"),
    )

    assigned = F.col("assigned")
    weight = F.col("weight_cents")
    min_total = SplitNumber.named("total")
    max_total = min_total.plus_whole(assigned - F.col("scored"))
    weighted_scores = grading.get_weighted_scores(
        book, category_workload.drop("course_id")
    )
    grade_bounds = (
        grading.category_totals(weighted_scores, "assigned", "weight_cents")
        .groupBy(*GRADE_KEY)
        .agg(
            F.sum("scored").alias("scored"),
            F.sum(weight).alias("started_weight"),
            min_total.weighted_mean(assigned, weight)
            .map(F.sum)
            .rounded_grade()
            .alias("worst"),
            max_total.weighted_mean(assigned, weight)
            .map(F.sum)
            .rounded_grade()
            .alias("best"),
        )
    )

    valid_courses = passing_courses(book.categories).join(
        course_workload, "course_id", "left"
    )
    students = join_summary(book.enrollments, valid_courses, "course_id").join(
        grade_bounds, GRADE_KEY, "left"
    )
    # A category with no scores can still contribute its full weight.
    unscored_weight = from_cents(F.col("assigned_weight") - F.col("started_weight"))
    return students.fillna(0).select(
        *GRADE_KEY,
        "assigned",
        (assigned - F.col("scored")).alias("missing"),
        F.col("worst").alias("grade_floor"),
        (F.col("best") + unscored_weight).cast(TOTAL).alias("grade_ceiling"),
    )


def marking_progress(book: Book) -> DataFrame:
    """Per assignment, count enrolled students, those scored, and scores with no enrollment."""
    flagged_scores = flag_matches(
        grading.join_scores_to_assignments(book),
        book.enrollments.select(*GRADE_KEY),
        "is_enrolled",
    )
    score_counts = flagged_scores.groupBy("assignment_id").agg(
        F.count_if("is_enrolled").alias("scored"),
        F.count_if(~F.col("is_enrolled")).alias("unenrolled_scores"),
    )
    enrollment_counts = book.enrollments.groupBy("course_id").agg(
        F.count("*").alias("enrolled")
    )
    return (
        join_summary(book.assignments, enrollment_counts, "course_id", "left")
        .join(score_counts, "assignment_id", "left")
        .select("assignment_id", "course_id", "enrolled", "scored", "unenrolled_scores")
        .fillna(0)
        .withColumn("share_scored", F.try_divide("scored", "enrolled"))
    )


def grade_progress(book: Book) -> DataFrame:
    """Compute each student's running grade as of each of their due dates.

    Only categories with scores due on a date change on that date, so the grade is the running sum
    of per-category deltas. Undated work sorts first and counts from the start.
    """
    daily_totals = grading.category_totals(
        grading.get_weighted_scores(book), "weight_cents", "due_date"
    )

    category_window = Window.partitionBy(*CATEGORY_KEY).orderBy("due_date")
    total = SplitNumber.named("total").map(
        lambda part: F.sum(part).over(cumulative_frame(category_window))
    )
    points = total.weighted_mean(
        F.sum("scored").over(cumulative_frame(category_window)), F.col("weight_cents")
    )
    delta = SplitNumber.named("points").map(
        lambda part: part - F.lag(part, default=0).over(category_window)
    )
    daily_deltas = (
        daily_totals.select("*", *points.alias("points"))
        .select("*", *delta.alias("change"))
        .groupBy(*GRADE_KEY, "due_date")
        .agg(
            F.sum("scored").alias("scored"),
            *SplitNumber.named("change").map(F.sum).alias("change"),
        )
    )

    student_window = cumulative_frame(
        Window.partitionBy(*GRADE_KEY).orderBy("due_date")
    )
    grade = (
        SplitNumber.named("change")
        .map(lambda part: F.sum(part).over(student_window))
        .rounded_grade()
    )
    return daily_deltas.select(
        *GRADE_KEY,
        "due_date",
        F.sum("scored").over(student_window).alias("scores_so_far"),
        grade.alias("grade_so_far"),
    ).filter(F.isnotnull("due_date"))
