"""Job that upserts imported students."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymark.model import IMPORT_ROWS
from tallymark.operators import student_imports
from tallymark.operators.frames import upsert_rows
from tallymark.plans.bookkeeping import report_counts
from tallymark.sources.store import Store
from tallymark.sources.tables import read_table


def upsert_students(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert imported students by email, updating existing students' names and inserting new ones.

    Returns all students with their ``status`` for this run. Invalid import lines are written to
    ``student_import_quarantine``.
    """
    store = Store(spark, store_dir, source=data_dir)
    existing_students = store.book().students
    validated = student_imports.validate_student_lines(
        read_table(spark, data_dir, IMPORT_ROWS)
    )
    invalid = validated.filter(F.isnotnull("fault")).withColumnRenamed("fault", "rule")
    with store.transaction("upsert_students") as tx:
        tx.replace("student_import_quarantine", invalid.distinct())
        upserts = student_imports.build_student_upserts(validated, existing_students)
        merged = tx.merge("students", upserts, ["student_id"]).result()
        is_inserted = F.col("status") == "inserted"
        report_counts(tx, merged, rows_inserted=is_inserted, rows_changed=~is_inserted)
    return upsert_rows(existing_students, merged, ["student_id"]).fillna(
        {"status": "unchanged"}
    )
