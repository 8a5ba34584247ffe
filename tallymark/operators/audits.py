"""Constraint checks for stored tables and incoming changes under the strict and flat profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymark import settings
from tallymark.book import Book
from tallymark.functions.parsing import out_of_range
from tallymark.model import FLAT, FLAT_ASSIGNMENTS, FLAT_SCORES, FULL_WEIGHT
from tallymark.operators.entries import with_max_points
from tallymark.operators.frames import explode_rules, flag_matches, union_all
from tallymark.operators.gate import gate_failures
from tallymark.operators.repeats import natural_key
from tallymark.sources.key_filter import KeyBloomFilter
from tallymark.sources.scratch import materialize


def _split_valid_scores(book: Book) -> tuple[DataFrame, Book]:
    """Return the scores known to pass every strict rule, and a book with the remaining scores.

    Joining all scores to tables too large to broadcast would shuffle them twice. Instead, validate
    once per assignment and enrollment, and use Bloom filters to isolate possibly invalid scores.
    """
    scores = book.scores
    if book.enrollments.count() <= settings.max_broadcast_keys(scores.sparkSession):
        return scores.limit(0), book

    assignment_key = ["assignment_id", "course_id"]
    enrollment_key = ["student_id", "course_id"]
    max_scores = with_max_points(
        scores.groupBy(*assignment_key).agg(F.max("score").alias("score")),
        book.assignments,
    )
    invalid_groups = max_scores.filter(
        F.isnull("max_points") | (F.col("score") > F.col("max_points"))
    )
    unenrolled = (
        scores.select(*enrollment_key)
        .distinct()
        .join(book.enrollments, enrollment_key, "left_anti")
    )
    invalid_bloom = KeyBloomFilter(materialize(invalid_groups.select(*assignment_key)))
    unenrolled_bloom = KeyBloomFilter(materialize(unenrolled))
    remaining_scores = invalid_bloom.others(scores)
    suspect_scores = invalid_bloom.candidates(scores).union(
        unenrolled_bloom.candidates(remaining_scores)
    )
    return unenrolled_bloom.others(remaining_scores), book.replace(
        scores=suspect_scores
    )


def _enrich_scores(book: Book) -> DataFrame:
    """Add ``is_enrolled`` and the assignment's ``course_id`` and ``max_points`` to each score.

    The score's original ``course_id`` is kept as ``stated_course``.
    """
    scores = book.scores.withColumnRenamed("course_id", "stated_course")
    joined = scores.join(book.assignments, "assignment_id")
    return flag_matches(
        joined, book.enrollments.select("student_id", "course_id"), "is_enrolled"
    )


def _format_violations(
    df: DataFrame, table_name: str, id_column: str, *extra: Column
) -> DataFrame:
    return df.select(
        F.lit(table_name).alias("table_name"),
        F.col(id_column).alias("row_id"),
        "rule",
        *extra,
    )


def _find_course_violations(book: Book) -> DataFrame:
    rule = F.when(F.col("total_weight") > FULL_WEIGHT, "weights_over_100").otherwise(
        F.col("rule")
    )
    detail = F.format_string(
        "%s categories weigh %s in total", "category_count", "total_weight"
    )
    failures = gate_failures(book.courses, book.categories).withColumn("rule", rule)
    return _format_violations(failures, "courses", "course_id", detail.alias("detail"))


def _score_violations(book: Book) -> DataFrame:
    rules = {
        "null_value": F.isnull("stated_course"),
        "score_course_mismatch": F.col("stated_course") != F.col("course_id"),
        "score_over_max": F.col("score") > F.col("max_points"),
        "not_enrolled": ~F.col("is_enrolled"),
    }
    messages = {
        "null_value": ("names no course; its assignment is in course %s", "course_id"),
        "score_course_mismatch": (
            "names course %s, not %s",
            "stated_course",
            "course_id",
        ),
        "score_over_max": ("gives %s points out of %s", "score", "max_points"),
        "not_enrolled": (
            "student %s is not enrolled in course %s",
            "student_id",
            "course_id",
        ),
    }
    detail = F.coalesce(
        *[
            F.when(F.col("rule") == rule, F.format_string(*args))
            for rule, args in messages.items()
        ]
    )
    _, suspect_book = _split_valid_scores(book)
    violations = explode_rules(_enrich_scores(suspect_book), rules)
    return _format_violations(violations, "scores", "score_id", detail.alias("detail"))


def strict_violations(book: Book) -> DataFrame:
    """Return all strict rule violations in stored courses and scores, with a readable message."""
    violations = _find_course_violations(book).union(_score_violations(book))
    return violations.select("rule", "table_name", "row_id", "detail")


def validate_score_migration(book: Book) -> DataFrame:
    """Return each score with its assignment's course and the ``outcome`` of migrating to strict."""
    outcome = (
        F.when(F.col("score") > F.col("max_points"), "score_over_max")
        .when(~F.col("is_enrolled"), "not_enrolled")
        .when(F.isnull("stated_course"), "filled")
        .when(F.col("stated_course") != F.col("course_id"), "corrected")
        .otherwise("kept")
    )
    valid_scores, suspect_book = _split_valid_scores(book)
    checked = _enrich_scores(suspect_book).select(
        *book.scores.columns, outcome.alias("outcome")
    )
    return valid_scores.withColumn("outcome", F.lit("kept")).unionByName(checked)


def _flat_score_violations(df: DataFrame, book: Book) -> DataFrame:
    rules = {"score_range": out_of_range(FLAT_SCORES.field("score"))}
    for key in FLAT_SCORES.foreign_keys:
        (column,) = key.columns
        df = flag_matches(df, book.table(key.parent).select(column), f"known_{column}")
        rules[key.rule] = F.isnotnull(column) & ~F.col(f"known_{column}")
    return explode_rules(df, rules)


def flat_violations(book: Book, entries: DataFrame) -> DataFrame:
    """Return the flat profile's rule violations in stored rows and score entries."""
    range_rules = {
        "max_points_range": out_of_range(FLAT_ASSIGNMENTS.field("max_points"))
    }
    return union_all(
        [
            _format_violations(
                explode_rules(book.assignments, range_rules),
                "assignments",
                "assignment_id",
            ),
            _format_violations(
                _flat_score_violations(book.scores, book), "scores", "score_id"
            ),
            _format_violations(
                _flat_score_violations(entries, book), "score_entries", "entry_id"
            ).distinct(),
        ]
    )


def find_key_violations(book: Book) -> DataFrame:
    """Return violations of the primary, unique and foreign keys that both profiles require."""
    violations = []
    for table in FLAT.tables:
        df = book.table(table.name)
        for key in ([F.col(table.id).alias("id")], natural_key(table)):
            key_counts = df.groupBy(*key).agg(
                F.max(table.id).alias("last"), F.count("*").alias("n")
            )
            duplicates = key_counts.filter("n > 1").withColumn(
                "rule", F.lit("duplicate_key")
            )
            violations.append(_format_violations(duplicates, table.name, "last"))
        for key in table.foreign_keys:
            orphans = df.join(book.table(key.parent), list(key.columns), "left_anti")
            orphans = orphans.withColumn("rule", F.lit(key.rule))
            violations.append(_format_violations(orphans, table.name, table.id))
    return union_all(violations)
