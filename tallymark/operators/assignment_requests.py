"""Validation of requests for new assignments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymark.book import Book
from tallymark.functions.parsing import out_of_range, too_long, parse_field
from tallymark.functions.text import with_collation
from tallymark.model import ASSIGNMENTS, DEFAULT_MAX_POINTS, POINTS, Profile
from tallymark.operators.frames import any_of, flag_matches
from tallymark.operators.gate import course_totals, gate_status
from tallymark.operators.ordering import assign_ids
from tallymark.operators.skew import join_summary
from tallymark.sources.scratch import materialize


def apply_defaults(requests: DataFrame) -> DataFrame:
    """Default a null ``max_points`` and parse ``due_date``, keeping its text in ``due_date_text``."""
    return requests.withColumns(
        {
            "max_points": F.coalesce(
                "max_points", F.lit(DEFAULT_MAX_POINTS).cast(POINTS)
            ),
            "due_date": parse_field(ASSIGNMENTS.field("due_date")),
            "due_date_text": F.col("due_date"),
        }
    )


def _with_first_violation(
    requests: DataFrame, book: Book, profile: Profile
) -> DataFrame:
    """Add ``fault``, the first rule each request violates. Duplicate names are not checked here."""
    table = profile.table("assignments")
    categories = book.categories.select("course_id", "category_id")
    enriched = flag_matches(requests, categories, "is_own_category")
    if profile.cross_row_rules:
        with_totals = join_summary(
            enriched, course_totals(book.categories), "course_id", "left"
        )
        enriched = with_totals.fillna({"category_count": 0}).withColumn(
            "gate", gate_status()
        )
    else:
        enriched = enriched.withColumn("gate", F.lit("ok"))

    required_columns = ["course_id", "category_id", "assignment_name"]
    is_invalid_date = F.isnotnull("due_date_text") & F.isnull("due_date")
    violation = (
        F.when(any_of(F.isnull(name) for name in required_columns), "null_value")
        .when(too_long(table.field("assignment_name")) | is_invalid_date, "bad_type")
        .when(out_of_range(table.field("max_points")), "out_of_range")
        .when(F.col("gate") != "ok", F.col("gate"))
        .when(~F.col("is_own_category"), "category_course_mismatch")
    )
    return enriched.select(*requests.columns, violation.alias("fault"))


def validate_requests(requests: DataFrame, book: Book, profile: Profile) -> DataFrame:
    """Return each request with defaults, an ``outcome`` and, if accepted, an ``assignment_id``."""
    checked = materialize(
        _with_first_violation(apply_defaults(requests.distinct()), book, profile)
    )
    candidates = checked.filter(F.isnull("fault")).select(
        "course_id", "assignment_name", "request_id"
    )
    existing_names = book.assignments.select("course_id", "assignment_name")
    is_name_available = F.every(F.isnotnull("request_id"))
    first_per_new_name = (
        candidates.unionByName(existing_names, allowMissingColumns=True)
        .groupBy("course_id", with_collation("assignment_name"))
        .agg(F.min("request_id").alias("request_id"), is_name_available.alias("free"))
        .filter("free")
        .select("request_id")
    )
    accepted = assign_ids(
        first_per_new_name, "request_id", book.assignments, "assignment_id"
    )
    uniqueness_outcome = F.when(F.isnull("assignment_id"), "duplicate_key").otherwise(
        "accepted"
    )
    validated = checked.join(accepted, "request_id", "left")
    return validated.withColumn(
        "outcome", F.coalesce("fault", uniqueness_outcome)
    ).drop("fault")
