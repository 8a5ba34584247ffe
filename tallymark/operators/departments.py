"""Grade aggregations by department, term and catalogue course."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymark.book import Book
from tallymark.functions.amounts import to_cents, rounded_mean, rounded_quotient
from tallymark.model import TOTAL
from tallymark.operators.grading import course_grades
from tallymark.operators.standings import offered_grades, offerings


def department_rollup(book: Book) -> DataFrame:
    """Roll up counts and averages by department, year and semester, with subtotals and a grand total."""
    levels = ["department", "course_year", "semester"]
    totals = (
        offered_grades(book)
        .rollup(*levels)
        .agg(
            (len(levels) - F.bit_count(F.grouping_id())).alias("rollup_level"),
            F.count_distinct("course_id").alias("courses_graded"),
            F.count_distinct("student_id").alias("students_graded"),
            F.count("*").alias("grade_count"),
            rounded_mean("final_grade").alias("average_grade"),
        )
    )
    return totals.select(
        "rollup_level",
        *levels,
        "courses_graded",
        "students_graded",
        "grade_count",
        "average_grade",
    )


def offering_trends(book: Book) -> DataFrame:
    """Return each catalogue course's yearly average and its change from the previous graded year."""
    per_course = (
        course_grades(book)
        .groupBy("course_id")
        .agg(
            F.count("*").alias("grades"), F.sum(to_cents("final_grade")).alias("total")
        )
    )
    per_year = (
        per_course.join(offerings(book), "course_id")
        .groupBy("department", "course_number", "course_year")
        .agg(
            F.count("*").alias("offerings"),
            F.sum("grades").alias("grade_count"),
            rounded_quotient(F.sum("total"), F.sum("grades")).alias("average_grade"),
        )
    )
    year_window = Window.partitionBy("department", "course_number").orderBy(
        "course_year"
    )
    change = F.col("average_grade") - F.lag("average_grade").over(year_window)
    return per_year.withColumns(
        {
            "previous_year": F.lag("course_year").over(year_window),
            "grade_change": change.cast(TOTAL),
        }
    )


def top_students(book: Book, top_n: int) -> DataFrame:
    """Return the ``top_n`` students by average grade for each department and year.

    Spark also applies the rank limit before the shuffle, so each task sends at most ``top_n`` rows
    per department and year.
    """
    student_averages = (
        offered_grades(book)
        .groupBy("department", "course_year", "student_id")
        .agg(
            F.count("*").alias("courses_graded"),
            rounded_mean("final_grade").alias("average_grade"),
        )
    )
    rank_window = Window.partitionBy("department", "course_year").orderBy(
        F.desc("average_grade"), F.desc("courses_graded"), "student_id"
    )
    return student_averages.select(
        "department",
        "course_year",
        F.row_number().over(rank_window).alias("top_rank"),
        "student_id",
        "courses_graded",
        "average_grade",
    ).filter(F.col("top_rank") <= top_n)
