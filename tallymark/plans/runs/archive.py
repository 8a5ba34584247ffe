"""Move past years from the live store to per-year archives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymark.book import Book
from tallymark.model import STORED_TABLE_NAMES, STRICT
from tallymark.operators.archiving import LIVE, with_archive_partition
from tallymark.operators.frames import upsert_rows, union_all
from tallymark.operators.skew import spread
from tallymark.sources import files
from tallymark.sources.store import Store

ARCHIVE_REPORT = "archive_report"


def _collect_row_ids(book: Book, place: Column) -> DataFrame:
    return union_all(
        book.table(table.name).select(
            place.alias("place"),
            F.lit(table.name).alias("table_name"),
            F.col(table.id).alias("row_id"),
        )
        for table in STRICT.tables
    )


def _rows_at(placed: Book, name: str, place: str) -> DataFrame:
    return placed.table(name).filter(F.col("place") == place).drop("place")


def _write_archive(live_store: Store, placed: Book, year: str) -> None:
    """Upsert the year's rows into its archive, replacing any left by an interrupted run."""
    archive = Store(live_store.spark, f"{live_store.root}/archives/{year}")
    with archive.transaction("archive") as tx:
        tx.profile = live_store.profile
        for table in STRICT.tables:
            rows = _rows_at(placed, table.name, year)
            if archive.version:
                rows = upsert_rows(
                    archive.read(table.name, traced=True), rows, [table.id]
                )
            tx.replace(table.name, rows)


def _archived_ids(live_store: Store) -> list[DataFrame]:
    archive_paths = files.glob_paths(live_store.spark, f"{live_store.root}/archives/*")
    archives = [Store(live_store.spark, path) for path in archive_paths]
    return [
        _collect_row_ids(archive.book(), F.lit(archive.root.rpartition("/")[2]))
        for archive in archives
        if archive.version
    ]


def _find_unarchived_rows(expected: DataFrame, archived: DataFrame) -> DataFrame:
    """Return the rows in ``expected`` that are missing from ``archived``.

    Avoids an anti join, which would be pushed below the repartition and sort far more rows per task.
    """
    keys = expected.columns
    combined = expected.withColumn("found", F.lit(False)).unionByName(
        archived.withColumn("found", F.lit(True))
    )
    flagged = (
        spread(combined, combined.count(), *keys)
        .groupBy(*keys)
        .agg(F.max("found").alias("found"))
    )
    return flagged.filter(~F.col("found")).drop("found")


def archive_past_years(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Archive the courses and dependent rows of every year except the latest.

    Each archive is a six-table store at ``archives/<year>`` under the live store. It includes a
    copy of its students, so any job can run on it independently. Live rows are deleted only after
    all have been read back from their archives. ``archive_report`` counts archived and retained rows.

    Returns the id of every row in the live store and in all its archives.
    """
    live_store = Store(spark, store_dir, source=data_dir)
    partitioned = with_archive_partition(
        Book(lambda name: live_store.read(name, traced=True))
    )
    past_courses = partitioned.courses.filter(F.col("place") != LIVE)
    years = past_courses.agg(F.collect_set("place")).first()[0]
    for year in years:
        _write_archive(live_store, partitioned, year)

    expected = _collect_row_ids(partitioned, F.col("place"))
    is_live = F.col("place") == LIVE
    archived = _archived_ids(live_store)
    if years:
        missing = _find_unarchived_rows(expected.filter(~is_live), union_all(archived))
        if row := missing.first():
            raise RuntimeError(
                f"The {row.place} archive lacks {row.table_name} {row.row_id}."
            )

    with live_store.transaction("archive_past_years") as tx:
        for name in STORED_TABLE_NAMES:
            tx.replace(name, _rows_at(partitioned, name, LIVE))
        counts = F.count_if(~is_live).alias("rows_archived"), F.count_if(is_live).alias(
            "rows_kept"
        )
        tx.replace(ARCHIVE_REPORT, expected.groupBy("table_name").agg(*counts))
    return union_all([_collect_row_ids(live_store.book(), F.lit(LIVE)), *archived])
