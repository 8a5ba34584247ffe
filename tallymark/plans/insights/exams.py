"""Exam scheduling. Two courses conflict if they run in the same term and share a student."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymark.operators import timetable
from tallymark.sources.store import read_book


def course_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conflicting courses with their overlap in students and due dates."""
    return timetable.course_overlap(read_book(spark, data_dir))


def exam_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each term's courses so that groups share no students and can be scheduled separately."""
    return timetable.exam_groups(read_book(spark, data_dir))


def exam_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each course the earliest exam slot that does not double-book a student."""
    return timetable.exam_slots(read_book(spark, data_dir))
