"""Reports on final grades, grade breakdowns and progress over the term."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymark.operators import gate, grading, progress
from tallymark.plans.bookkeeping import report_gate
from tallymark.sources.store import Store, read_book


def _gated_grades(
    store: Store, course_id: int | None, student_id: int | None, stop_on_failure: bool
) -> DataFrame:
    book = store.book().only(course_id=course_id, student_id=student_id)
    if not book.profile.cross_row_rules:
        return grading.compute_grades_with_names(book)
    courses = gate.courses_to_check(book.courses, course_id)
    with store.transaction("check_gate") as tx:
        report_gate(tx, courses, book.categories, stop_on_failure)
        return grading.compute_grades_with_names(book)


def final_grades(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    course_id: int | None = None,
    student_id: int | None = None,
    stop_on_failure: bool = False,
) -> DataFrame:
    """Compute the weighted grade of every student with a score in a course whose weights total 100.

    Other courses are skipped and written to ``gate_failures``, or raise ``WeightGateError`` if
    ``stop_on_failure`` is set. Flat-profile stores grade every course.
    """
    store = Store(spark, store_dir, source=data_dir)
    grades = _gated_grades(store, course_id, student_id, stop_on_failure)
    return grades.drop("final_grade_with_drop")


def final_grades_with_drop(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    course_id: int | None = None,
    student_id: int | None = None,
    stop_on_failure: bool = False,
) -> DataFrame:
    """Compute final grades after dropping each student's lowest score per category.

    A student's only score in a category is never dropped. Courses whose weights do not total 100
    are handled as in ``final_grades``.
    """
    store = Store(spark, store_dir, source=data_dir)
    return _gated_grades(store, course_id, student_id, stop_on_failure).drop(
        "final_grade"
    )


def category_averages(
    spark: SparkSession,
    data_dir: str,
    course_id: int | None = None,
    student_id: int | None = None,
) -> DataFrame:
    """Return each student's mean percentage per category, weighting all assignments equally."""
    book = read_book(spark, data_dir).only(course_id=course_id, student_id=student_id)
    return grading.category_averages(book).drop("category_average_after_drop")


def category_averages_after_drop(
    spark: SparkSession,
    data_dir: str,
    course_id: int | None = None,
    student_id: int | None = None,
) -> DataFrame:
    """Return each student's category averages, dropping the lowest score if there are several."""
    book = read_book(spark, data_dir).only(course_id=course_id, student_id=student_id)
    return grading.category_averages(book).drop("category_average")


def ranked_scores(
    spark: SparkSession,
    data_dir: str,
    course_id: int | None = None,
    student_id: int | None = None,
) -> DataFrame:
    """Rank each student's scores within each category to show which one would be dropped."""
    book = read_book(spark, data_dir).only(course_id=course_id, student_id=student_id)
    return grading.ranked_scores(book)


def grade_breakdown(
    spark: SparkSession,
    data_dir: str,
    course_id: int | None = None,
    student_id: int | None = None,
) -> DataFrame:
    """Return each score's effective weight and the points it contributes to the final grade."""
    book = read_book(spark, data_dir).only(course_id=course_id, student_id=student_id)
    return grading.compute_score_contributions(book).select(
        *grading.GRADE_KEY, "assignment_id", "effective_weight", "grade_points"
    )


def grade_progress(
    spark: SparkSession,
    data_dir: str,
    course_id: int | None = None,
    student_id: int | None = None,
) -> DataFrame:
    """Return each student's running grade as of every due date, ending with the final grade."""
    book = read_book(spark, data_dir).only(course_id=course_id, student_id=student_id)
    return progress.grade_progress(book)


def missing_work(
    spark: SparkSession,
    data_dir: str,
    course_id: int | None = None,
    student_id: int | None = None,
) -> DataFrame:
    """Return each enrolled student's unscored work and minimum and maximum possible grades."""
    book = read_book(spark, data_dir).only(course_id=course_id, student_id=student_id)
    return progress.missing_work(book)


def marking_progress(
    spark: SparkSession, data_dir: str, course_id: int | None = None
) -> DataFrame:
    """Return the proportion of the class that has been marked for each assignment."""
    return progress.marking_progress(
        read_book(spark, data_dir).only(course_id=course_id)
    )
