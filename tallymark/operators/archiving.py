"""Split a database into self-contained partitions by year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymark.book import Book
from tallymark.sources.scratch import materialize

LIVE = "live"


def with_archive_partition(book: Book) -> Book:
    """Add partition column ``place`` to all six tables: ``live`` for the latest year, else the year.

    Rows inherit their course's partition, and scores inherit their assignment's. Every student is
    in ``live`` and is also copied to each archived year in which they have an enrollment or score.
    Each table is written once, partitioned by ``place``, so reads benefit from partition pruning.
    """

    def inherit_partition(
        df: DataFrame, parent_df: DataFrame, join_key: str
    ) -> DataFrame:
        joined = df.join(parent_df.select(join_key, "place"), join_key).select(
            *df.columns, "place"
        )
        return materialize(joined, split_by="place")

    year = F.col("course_year")
    latest_year = book.courses.agg(F.max(year)).scalar()
    partition = F.when(year == latest_year, LIVE).otherwise(year.cast("string"))
    courses = materialize(book.courses.withColumn("place", partition), split_by="place")
    enrollments = inherit_partition(book.enrollments, courses, "course_id")
    assignments = inherit_partition(book.assignments, courses, "course_id")
    scores = inherit_partition(book.scores, assignments, "assignment_id")
    student_partitions = (
        book.students.select("student_id", F.lit(LIVE).alias("place"))
        .union(enrollments.select("student_id", "place"))
        .union(scores.select("student_id", "place"))
    )
    return Book.of(
        students=inherit_partition(
            book.students, student_partitions.distinct(), "student_id"
        ),
        courses=courses,
        enrollments=enrollments,
        categories=inherit_partition(book.categories, courses, "course_id"),
        assignments=assignments,
        scores=scores,
    )
