"""Export a full, sorted copy of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymark.model import STORED_TABLE_NAMES, STRICT
from tallymark.operators.frames import union_all
from tallymark.operators.listings import as_text_rows
from tallymark.operators.ordering import number_sorted_files
from tallymark.sources.store import Store


def export_tables(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the six tables ordered by id, register them as views, and return the written rows.

    The export shares no files with its source and replaces any previous export atomically.
    It preserves the source's profile and the lineage from each score to the entry that set it.
    """
    source = Store(spark, data_dir)
    store = Store(spark, store_dir, source=data_dir)
    with store.transaction("export_tables") as tx:
        tx.profile = source.profile
        for table in STRICT.tables:
            tx.replace(
                table.name, source.book(traced=True).table(table.name).orderBy(table.id)
            )
    store.create_views(*STORED_TABLE_NAMES)

    table_listings = []
    for table in STRICT.tables:
        numbered = number_sorted_files(
            store.read(table.name), table.id, "sort_position"
        )
        table_listings.append(as_text_rows(numbered, table, "sort_position"))
    return union_all(table_listings)
