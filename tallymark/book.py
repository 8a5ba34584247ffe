"""Immutable container for the six gradebook tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymark.model import STRICT, Profile
from tallymark.sources.scratch import materialize


class Book:
    """A gradebook of students, courses, enrollments, categories, assignments and scores.

    Tables are loaded lazily, so a job never lists files for a table it does not use.
    Operators rely on the constraints common to both profiles: unique IDs, unique keys, required
    columns and referential integrity. ``profile`` sets the validation rules for table changes and
    whether the weight check gates grading; it is strict unless the tables are known to be flat.
    """

    def __init__(
        self, load_table: Callable[[str], DataFrame], profile: Profile | None = None
    ):
        self.table = cache(load_table)
        self.profile = profile or STRICT

    @classmethod
    def of(cls, **tables: DataFrame) -> Book:
        """Create a book from DataFrames keyed by table name."""
        return cls(tables.__getitem__)

    @property
    def students(self) -> DataFrame:
        return self.table("students")

    @property
    def courses(self) -> DataFrame:
        return self.table("courses")

    @property
    def enrollments(self) -> DataFrame:
        return self.table("enrollments")

    @property
    def categories(self) -> DataFrame:
        return self.table("categories")

    @property
    def assignments(self) -> DataFrame:
        return self.table("assignments")

    @property
    def scores(self) -> DataFrame:
        return self.table("scores")

    def replace(self, **tables: DataFrame) -> Book:
        """Return a new book with the given tables replaced."""
        return Book(
            lambda name: tables[name] if name in tables else self.table(name),
            self.profile,
        )

    def only(
        self,
        course_id: int | None = None,
        student_id: int | None = None,
        assignment_id: int | None = None,
    ) -> Book:
        """Filter each table on whichever of the ID columns it has; ``None`` means no filter.

        ``scores.course_id`` may be missing or wrong, so scores are filtered by a semi join to the
        course's assignments. These are materialized first so the planner knows how small they are.
        """
        filters = {
            "course_id": course_id,
            "student_id": student_id,
            "assignment_id": assignment_id,
        }

        def load_filtered_table(name: str) -> DataFrame:
            df = self.table(name)
            for column, value in filters.items():
                if value is None or column not in df.columns:
                    continue
                if (name, column) == ("scores", "course_id"):
                    assignment_ids = materialize(
                        filtered_book.assignments.select("assignment_id")
                    )
                    df = df.join(assignment_ids, "assignment_id", "left_semi").select(
                        *df.columns
                    )
                else:
                    df = df.filter(F.col(column) == value)
            return df

        filtered_book = Book(load_filtered_table, self.profile)
        return filtered_book
