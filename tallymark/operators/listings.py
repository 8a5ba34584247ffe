"""Listings of stored data: tables, rosters, score sheets and assignment statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymark.book import Book
from tallymark.functions.amounts import int_div, rounded_mean
from tallymark.functions.text import with_collation
from tallymark.model import POINTS, STRICT, Table
from tallymark.operators.frames import union_all
from tallymark.operators.grading import GRADE_KEY
from tallymark.operators.ordering import (
    GroupSkew,
    group_size,
    with_window_columns,
    position,
)
from tallymark.operators.repeats import with_first_occurrence
from tallymark.operators.skew import salted_join_numbered, join_summary, spread
from tallymark.sources.scratch import materialize

_BLOCK_COLUMNS = 32


def row_text(table: Table) -> Column:
    """Format a row as pipe-delimited text, with nulls as empty strings."""
    values = [
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in table.columns
    ]
    return F.concat_ws("|", *values)


def as_text_rows(df: DataFrame, table: Table, *extra_columns: str) -> DataFrame:
    """Convert a table's rows to text, using a schema common to all six tables."""
    return df.select(
        F.lit(table.name).alias("table_name"),
        F.col(table.id).alias("row_id"),
        *extra_columns,
        row_text(table).alias("row_text"),
    )


def table_contents(book: Book, tables: Sequence[Table] = STRICT.tables) -> DataFrame:
    """Return the rows of ``tables`` as text, table by table and ordered by id within each."""
    return union_all(
        as_text_rows(book.table(table.name).orderBy(table.id), table)
        for table in tables
    )


def score_statistics(scores: DataFrame) -> DataFrame:
    """Compute each assignment's score count and its mean, maximum and minimum in points."""
    return scores.groupBy("assignment_id").agg(
        F.count("*").alias("score_count"),
        rounded_mean("score", POINTS).alias("average_score"),
        F.max("score").alias("highest_score"),
        F.min("score").alias("lowest_score"),
    )


def assignment_stats(book: Book) -> DataFrame:
    stats = score_statistics(book.scores).join(book.assignments, "assignment_id")
    return stats.select(
        "assignment_id",
        "assignment_name",
        "average_score",
        "highest_score",
        "lowest_score",
    )


def _build_numbered_roster(
    book: Book, skew: GroupSkew, *extra_columns: str
) -> DataFrame:
    """Return enrollments with student names and ``extra_columns``, numbered within each course."""
    roster = book.enrollments.join(book.courses, "course_id").join(
        book.students, "student_id"
    )
    columns = [
        "course_id",
        "course_name",
        "student_id",
        "first_name",
        "last_name",
        *extra_columns,
    ]
    return with_window_columns(
        roster.select(*columns),
        ["course_id"],
        [with_collation("last_name"), with_collation("first_name"), "student_id"],
        skew,
        sort_position=position(),
    )


def course_roster(book: Book) -> DataFrame:
    """Return each course's students, numbered by last name, first name and id."""
    return _build_numbered_roster(
        book, GroupSkew.count(book.enrollments, "course_id"), "email"
    )


def sheet_columns(book: Book) -> DataFrame:
    """Return assignments with their sheet position (``column_no``) and width (``cell_count``)."""
    return with_window_columns(
        book.assignments,
        ["course_id"],
        ["assignment_id"],
        column_no=position(),
        cell_count=group_size(),
    )


def _build_sheet_roster(book: Book) -> DataFrame:
    """Build the roster, counting and numbering the students who share a name within a course.

    Collated grouping is slow, so it is done once per student rather than once per enrollment.
    """
    enrolled = book.students.join(book.enrollments, "student_id", "left_semi")
    students = with_first_occurrence(
        enrolled, ["last_name", "first_name"], "student_id"
    )
    students = students.withColumn(
        "first_holder", F.coalesce("first_holder", "student_id")
    )
    skew = GroupSkew.count(book.enrollments, "course_id")
    roster = _build_numbered_roster(
        book.replace(students=students), skew, "first_holder"
    )
    window_columns = {"namesakes": group_size(), "namesake_no": position()}
    return with_window_columns(
        roster, ["course_id", "first_holder"], ["student_id"], skew, **window_columns
    )


def score_sheet(book: Book) -> DataFrame:
    """Return one row per enrolled student and course assignment, with the score or null.

    ``sort_position`` orders by name, then assignment, then student, so students with the same name
    interleave. It is computed from the roster position and column number, which avoids sorting
    the cells. Scores are joined to roster rows as one array per block of columns, which avoids
    shuffling individual cells along with all their name columns.
    """
    assignments = sheet_columns(book).join(
        book.categories.select("category_id", "category_name"), "category_id"
    )
    assignments = assignments.withColumn(
        "block", int_div(F.col("column_no") - 1, _BLOCK_COLUMNS)
    )
    assignments = materialize(assignments.drop("category_id", "max_points", "due_date"))
    blocks = assignments.select("course_id", "block").distinct()
    roster = materialize(_build_sheet_roster(book))
    roster_blocks = salted_join_numbered(roster, blocks, ["course_id"], "sort_position")

    block_key = [*GRADE_KEY, "block"]
    scores = book.scores.drop("course_id").join(assignments, "assignment_id")
    block_scores = (
        spread(scores, book.scores.count(), *block_key)
        .groupBy(*block_key)
        .agg(F.collect_list(F.struct("column_no", "score")).alias("scores"))
    )
    roster_scores = roster_blocks.join(block_scores, block_key, "left")
    cells = salted_join_numbered(
        roster_scores, assignments, ["course_id", "block"], "sort_position"
    )
    cell_score = F.filter(
        "scores", lambda entry: entry["column_no"] == F.col("column_no")
    )["score"]

    name_offset = (F.col("sort_position") - F.col("namesake_no")) * F.col("cell_count")
    column_offset = (F.col("column_no") - 1) * F.col("namesakes")
    cell_position = name_offset + column_offset + F.col("namesake_no")
    return cells.withColumn("score", F.explode_outer(cell_score)).select(
        "course_id",
        "course_name",
        "student_id",
        "first_name",
        "last_name",
        "assignment_id",
        "assignment_name",
        "category_name",
        "score",
        cell_position.alias("sort_position"),
    )


def _collect_in_column_order(value: Column | str) -> Column:
    """Collect values into an array ordered by ``column_no``. The sheet width bounds its size."""
    cell = F.named_struct(F.lit("column_no"), "column_no", F.lit("value"), value)
    return F.sort_array(F.collect_list(cell))["value"]


def wide_score_sheet(book: Book, assignments: DataFrame) -> DataFrame:
    """Return one row per enrollment, with a comma-separated cell for each of ``assignments``.

    Only existing scores are shuffled. Each is prefixed with the commas for the gap before it.
    """
    scores = book.scores.drop("course_id").join(assignments, "assignment_id")
    student_window = Window.partitionBy(*GRADE_KEY).orderBy("column_no")

    def repeat_commas(count: Column) -> Column:
        return F.repeat(F.lit(","), count.cast("int"))

    gap = F.col("column_no") - F.lag("column_no", default=1).over(student_window)
    student_cells = (
        scores.withColumn(
            "cell", F.concat(repeat_commas(gap), F.col("score").cast("string"))
        )
        .groupBy(*GRADE_KEY)
        .agg(
            _collect_in_column_order("cell").alias("cells"),
            F.max("column_no").alias("last_filled"),
        )
    )
    widths = book.assignments.groupBy("course_id").agg(F.count("*").alias("cell_count"))
    enrollments = join_summary(book.enrollments, widths, "course_id", "left").fillna(
        {"cell_count": 0}
    )
    trailing_gap = F.col("cell_count") - F.coalesce("last_filled", F.lit(1))
    return enrollments.join(student_cells, GRADE_KEY, "left").select(
        *GRADE_KEY,
        "cell_count",
        F.concat_ws("", "cells", repeat_commas(trailing_gap)).alias("score_cells"),
    )


def wide_sheet_to_csv(sheet: DataFrame, assignments: DataFrame) -> DataFrame:
    """Format the wide sheet as CSV lines ordered by course, with one header per course."""
    quoted_name = F.concat(
        F.lit('"'), F.replace("assignment_name", F.lit('"'), F.lit('""')), F.lit('"')
    )
    names = assignments.groupBy("course_id").agg(
        _collect_in_column_order(quoted_name).alias("names")
    )
    headers = (
        sheet.select("course_id")
        .distinct()
        .join(names, "course_id", "left")
        .select(
            "course_id",
            F.concat_ws(",", F.lit("course_id,student_id"), "names").alias("line"),
        )
    )
    cells = F.when(F.col("cell_count") > 0, F.col("score_cells"))
    data_lines = sheet.select(
        *GRADE_KEY, F.concat_ws(",", *GRADE_KEY, cells).alias("line")
    )
    csv_lines = data_lines.unionByName(headers, allowMissingColumns=True)
    return csv_lines.orderBy("course_id", F.asc_nulls_first("student_id")).select(
        "line"
    )
