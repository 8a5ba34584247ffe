"""Merge an imported school into the stored database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymark.book import Book
from tallymark.concurrency import map_concurrently
from tallymark.model import ID, IMPORT_ROWS, STORED_TABLE_NAMES, STRICT, Table
from tallymark.operators import audits
from tallymark.operators.frames import union_all
from tallymark.operators.school_merge import merge_lines
from tallymark.plans.runs.load import STAGES, get_rejected_lines, validate_import
from tallymark.sources.scratch import materialize
from tallymark.sources.store import Store
from tallymark.sources.tables import read_table

ID_MAPPING = "imported_ids"


def _build_id_mapping(lines: DataFrame, table: Table) -> DataFrame:
    owner_id_cols = [
        (F.col(name) if name in table.columns else F.lit(None).cast(ID)).alias(name)
        for name in ("course_id", "student_id")
    ]
    return lines.select(
        "line_id",
        F.lit(table.name).alias("target_table"),
        "outcome",
        "imported_id",
        F.col(table.id).alias("merged_id"),
        *owner_id_cols,
    )


def merge_imported_school(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge the ``import_rows`` that pass strict validation into the stored tables by natural key.

    Returns those lines with their ids in the merged database and the first applicable outcome:
    ``orphan``, ``matched``, ``weights_over_100``, ``score_over_max`` or ``inserted``. Existing rows
    are never updated, so a rerun inserts nothing. ``imported_ids`` maps old ids to new ones, and
    ``merge_quarantine`` holds the lines rejected by validation or by the merge. All writes share
    one commit, which is made only if the merged tables satisfy all key and foreign key constraints.
    """
    store = Store(spark, store_dir, source=data_dir)
    book = store.book()
    import_rows = read_table(spark, data_dir, IMPORT_ROWS)
    if not book.profile.cross_row_rules:
        raise ValueError(
            "A school is merged under the strict rules, but this store is flat."
        )
    validated, load_outcomes = validate_import(
        import_rows, STRICT, lambda _, df: materialize(df)
    )
    merged: dict[str, DataFrame] = {}

    def merge_table(name: str) -> DataFrame:
        return merge_lines(
            validated[name].filter(F.isnull("fault")), STRICT.table(name), merged, book
        )

    def get_inserts(name: str) -> DataFrame:
        return (
            merged[name]
            .filter("outcome = 'inserted'")
            .select(*STRICT.table(name).columns)
        )

    for stage in STAGES:
        merged.update(zip(stage, map_concurrently(spark, merge_table, stage)))
    mapping = union_all(
        _build_id_mapping(merged[table.name], table) for table in STRICT.tables
    )
    unmerged = mapping.filter(F.isnull("merged_id"))
    outcomes = union_all(
        df.select("line_id", "outcome") for df in (load_outcomes, unmerged)
    )

    with store.transaction("merge_imported_school") as tx:
        for name in STORED_TABLE_NAMES:
            tx.append(name, get_inserts(name))
        tx.replace(ID_MAPPING, mapping)
        tx.replace("merge_quarantine", get_rejected_lines(import_rows, outcomes))
        merged_book = Book(lambda name: book.table(name).unionByName(get_inserts(name)))
        if row := audits.find_key_violations(merged_book).first():
            raise RuntimeError(
                f"After the merge {row.table_name} {row.row_id} breaks {row.rule}."
            )
    return store.read(ID_MAPPING).drop("imported_id")
