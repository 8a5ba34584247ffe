"""Validate imported students and build upserts keyed by email."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymark.functions.parsing import too_long
from tallymark.functions.text import with_collation
from tallymark.model import STUDENTS
from tallymark.operators.frames import any_of
from tallymark.operators.ordering import assign_missing_ids
from tallymark.operators.raw_checks import select_table_lines


def validate_student_lines(import_rows: DataFrame) -> DataFrame:
    """Return each student line with a ``fault`` (null if valid). The imported id is ignored."""
    non_id_fields = STUDENTS.fields[1:]
    validation_error = F.when(
        any_of(F.isnull(field.name) for field in non_id_fields), "null_value"
    ).when(any_of(too_long(field) for field in non_id_fields), "bad_type")
    return select_table_lines(import_rows, STUDENTS).withColumn(
        "fault", validation_error
    )


def build_student_upserts(validated_lines: DataFrame, students: DataFrame) -> DataFrame:
    """Build ``inserted`` and ``changed`` student rows from the last valid line for each email."""
    email_key = with_collation("email").alias("email_key")
    last_line = F.max(F.struct("line_id", "first_name", "last_name", "email"))
    latest_per_email = (
        validated_lines.filter(F.isnull("fault"))
        .groupBy(email_key)
        .agg(last_line.alias("line"))
        .select("email_key", "line.*")
    )
    full_name = F.struct("first_name", "last_name")
    existing = students.select(
        email_key,
        "student_id",
        F.col("email").alias("stored_email"),
        full_name.alias("stored_name"),
    )
    is_renamed = full_name != F.col("stored_name")
    status = F.when(F.isnull("student_id"), "inserted").when(is_renamed, "changed")
    upserts = (
        latest_per_email.join(existing, "email_key", "left")
        .withColumns({"email": F.coalesce("stored_email", "email"), "status": status})
        .filter(F.isnotnull("status"))
        .select(*STUDENTS.columns, "status", "line_id")
    )
    return assign_missing_ids(upserts, "line_id", students, "student_id").drop(
        "line_id"
    )
