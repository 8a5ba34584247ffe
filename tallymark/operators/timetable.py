"""Detect course conflicts (shared students within a term) and schedule exams to avoid them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymark.book import Book
from tallymark.operators.graphs import connected_components, greedy_colouring
from tallymark.operators.skew import salted_join, join_summary
from tallymark.sources.scratch import materialize

_TIMETABLE_KEY = ["student_id", "term"]


def _course_terms(courses: DataFrame) -> DataFrame:
    """Map each course to its ``term``, identified by the lowest course id in that term."""
    term_keys = ["course_year", "semester"]
    offerings = courses.withColumn("semester", F.lower("semester"))
    terms = offerings.groupBy(*term_keys).agg(F.min("course_id").alias("term"))
    return materialize(
        join_summary(offerings, terms, term_keys).select("course_id", "term")
    )


def _timetables(book: Book, terms: DataFrame) -> DataFrame:
    return book.enrollments.join(terms, "course_id").select(
        *_TIMETABLE_KEY, "course_id"
    )


def _conflicts(timetables: DataFrame) -> DataFrame:
    """Return conflicting course pairs with their ``shared_students`` count.

    The self-join is keyed by student and term, so every pair of different courses it produces is
    a real conflict, and the cost per student is independent of class size.
    """
    left = timetables.withColumnRenamed("course_id", "course_a")
    right = timetables.withColumnRenamed("course_id", "course_b")
    return (
        salted_join(left, right, _TIMETABLE_KEY, spread_by="course_a")
        .filter("course_a < course_b")
        .groupBy("course_a", "course_b")
        .agg(F.count("*").alias("shared_students"))
    )


def course_overlap(book: Book) -> DataFrame:
    """Return each conflicting pair's student overlap (Jaccard index) and shared due date count."""
    class_sizes = book.enrollments.groupBy("course_id").agg(F.count("*").alias("size"))
    # The collected set is bounded by the number of calendar days, regardless of assignment count.
    due_dates = book.assignments.groupBy("course_id").agg(
        F.collect_set("due_date").alias("dates")
    )
    course_stats = class_sizes.join(due_dates, "course_id", "left")

    pairs = _conflicts(_timetables(book, _course_terms(book.courses)))
    for side in ("a", "b"):
        side_stats = course_stats.toDF(
            f"course_{side}", f"size_{side}", f"dates_{side}"
        )
        pairs = join_summary(pairs, side_stats, f"course_{side}")
    shared_students = F.col("shared_students")
    shared_date_count = F.coalesce(
        F.array_size(F.array_intersect("dates_a", "dates_b")), F.lit(0)
    )
    return pairs.select(
        "course_a",
        "course_b",
        "shared_students",
        (shared_students / (F.col("size_a") + F.col("size_b") - shared_students)).alias(
            "overlap_share"
        ),
        shared_date_count.cast("bigint").alias("clashing_dates"),
    )


def exam_groups(book: Book) -> DataFrame:
    """Group courses by connected component of the conflict graph.

    Linking each course in a timetable to its lowest course id gives the same components as
    linking every pair.
    """
    timetables = _timetables(book, _course_terms(book.courses))
    min_course_ids = timetables.groupBy(*_TIMETABLE_KEY).agg(
        F.min("course_id").alias("parent")
    )
    edges = (
        join_summary(timetables, min_course_ids, _TIMETABLE_KEY)
        .filter("course_id > parent")
        .select(F.col("term").alias("part"), F.col("course_id").alias("node"), "parent")
        .distinct()
    )
    components = connected_components(edges).withColumnRenamed("node", "course_id")
    course_groups = book.courses.join(components, "course_id", "left").select(
        "course_id", F.coalesce("component", "course_id").alias("group_id")
    )
    group_sizes = course_groups.groupBy("group_id").agg(
        F.count("*").alias("group_size")
    )
    return join_summary(course_groups, group_sizes, "group_id").select(
        "course_id", "group_id", "group_size"
    )


def exam_slots(book: Book) -> DataFrame:
    """Assign each course its earliest conflict-free slot by greedy colouring, highest degree first."""
    terms = _course_terms(book.courses)
    nodes = terms.select(F.col("term").alias("part"), F.col("course_id").alias("node"))
    edges = _conflicts(_timetables(book, terms)).select(
        F.col("course_a").alias("a"), F.col("course_b").alias("b")
    )
    return greedy_colouring(nodes, edges).select(
        F.col("node").alias("course_id"),
        F.col("degree").alias("conflicts"),
        F.col("colour").alias("slot"),
    )
