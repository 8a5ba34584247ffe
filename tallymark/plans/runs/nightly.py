"""Nightly run: process the three daily queues, then check weights, audit and compute grades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymark.model import CATEGORY_EDITS, CURVE_REQUESTS, FULL_WEIGHT
from tallymark.operators import gate, grading
from tallymark.operators.grading import GRADE_KEY
from tallymark.operators.skew import join_summary
from tallymark.plans.bookkeeping import report_gate
from tallymark.plans.changes.curves import write_curve_requests
from tallymark.plans.changes.scores import merge_entries
from tallymark.plans.changes.weights import write_category_edits
from tallymark.plans.quality.stored import write_audit
from tallymark.sources.store import Store
from tallymark.sources.tables import read_table

NIGHTLY_GRADES = "nightly_grades"


def apply_queues_and_regrade(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    course_id: int | None = None,
    student_id: int | None = None,
) -> DataFrame:
    """Apply the queued category edits, score entries and curves in that order, and regrade.

    Each queue is committed before the next, together with a record of what was processed, so the
    job is safe to rerun at any time. Rejected rows go to ``category_edit_quarantine`` and
    ``score_upsert_quarantine``. Remaining data quality issues go to ``gate_failures`` and
    ``violations``.

    Returns ``nightly_grades``: every student with a score in a course, the course's total weight,
    and the grade if that total is 100. ``course_id`` and ``student_id`` filter that table; the
    queues are always applied in full.
    """
    store = Store(spark, store_dir, source=data_dir)
    with store.transaction("apply category edits") as tx:
        write_category_edits(tx, read_table(spark, data_dir, CATEGORY_EDITS))
    with store.transaction("apply score entries") as tx:
        merge_entries(tx, data_dir)
    with store.transaction("apply curve requests") as tx:
        write_curve_requests(tx, read_table(spark, data_dir, CURVE_REQUESTS))

    book = store.book().only(course_id=course_id, student_id=student_id)
    with store.transaction("gate, audit and grade") as tx:
        courses = gate.courses_to_check(book.courses, course_id)
        report_gate(tx, courses, book.categories, stop_on_failure=False)
        weighted_df = grading.get_weighted_scores(
            book, grading.category_weights(book, gated=False)
        )
        grades = join_summary(
            grading.compute_grades(weighted_df),
            gate.course_totals(book.categories),
            "course_id",
        )
        gated_grade = F.when(F.col("total_weight") == FULL_WEIGHT, F.col("final_grade"))
        nightly_grades = grades.select(
            *GRADE_KEY, "total_weight", gated_grade.alias("final_grade")
        )
        tx.replace(NIGHTLY_GRADES, nightly_grades)
        write_audit(tx)
    return store.read(NIGHTLY_GRADES)
