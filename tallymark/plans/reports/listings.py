"""Listings of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymark.model import STRICT
from tallymark.operators import listings
from tallymark.sources.scratch import materialize
from tallymark.sources.store import Store, read_book


def table_contents(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Return the rows of one stored table, or all six, as pipe-delimited text ordered by id."""
    tables = [STRICT.table(table)] if table else STRICT.tables
    return listings.table_contents(read_book(spark, data_dir), tables)


def assignment_stats(
    spark: SparkSession, data_dir: str, assignment_id: int | None = None
) -> DataFrame:
    """Return the mean, maximum and minimum score, in points, for each assignment with scores."""
    return listings.assignment_stats(
        read_book(spark, data_dir).only(assignment_id=assignment_id)
    )


def course_roster(
    spark: SparkSession, data_dir: str, course_id: int | None = None
) -> DataFrame:
    """List each course's students, numbered in name order ignoring case and accents."""
    return listings.course_roster(read_book(spark, data_dir).only(course_id=course_id))


def score_sheet(
    spark: SparkSession, data_dir: str, course_id: int | None = None
) -> DataFrame:
    """Return one row per enrolled student and course assignment, with null for missing scores."""
    return listings.score_sheet(read_book(spark, data_dir).only(course_id=course_id))


def score_sheet_wide(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    course_id: int | None = None,
) -> DataFrame:
    """Return the score sheet in wide format, one row per student, for use in a spreadsheet.

    Also writes ``score_sheet_csv``: text files in which each course's rows follow a header of
    its assignment names.
    """
    store = Store(spark, store_dir, source=data_dir)
    book = store.book().only(course_id=course_id)
    columns = listings.sheet_columns(book)
    sheet = materialize(listings.wide_score_sheet(book, columns))
    with store.transaction("score_sheet_wide") as tx:
        tx.replace(
            "score_sheet_csv",
            listings.wide_sheet_to_csv(sheet, columns),
            file_format="text",
        )
    return sheet


def course_assignments(
    spark: SparkSession, data_dir: str, course_id: int | None = None
) -> DataFrame:
    """List each course's assignments ordered by id, as shown after adding an assignment."""
    book = read_book(spark, data_dir).only(course_id=course_id)
    return book.assignments.orderBy("course_id", "assignment_id")


def course_weights(
    spark: SparkSession, data_dir: str, course_id: int | None = None
) -> DataFrame:
    """List each course's categories and weights ordered by id, as shown after reweighting."""
    categories = read_book(spark, data_dir).only(course_id=course_id).categories
    ordered = categories.orderBy("course_id", "category_id")
    return ordered.select("course_id", "category_name", "weight_percentage")


def assignment_scores(
    spark: SparkSession, data_dir: str, assignment_id: int | None = None
) -> DataFrame:
    """List each assignment's scores ordered by student id, as shown after a curve."""
    scores = read_book(spark, data_dir).only(assignment_id=assignment_id).scores
    projected = scores.select("assignment_id", "student_id", "score")
    return projected.orderBy("assignment_id", "student_id")


def assignment_scores_named(
    spark: SparkSession, data_dir: str, assignment_id: int | None = None
) -> DataFrame:
    """List each assignment's scores with student last names, as shown after a curve by name."""
    book = read_book(spark, data_dir).only(assignment_id=assignment_id)
    return (
        book.scores.join(book.students, "student_id")
        .select("assignment_id", "student_id", "last_name", "score")
        .orderBy("assignment_id", "student_id")
    )
