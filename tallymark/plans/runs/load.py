"""Full refresh jobs that recreate the tables and bulk load them from raw import lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymark.book import Book
from tallymark.concurrency import map_concurrently
from tallymark.model import (
    FLAT,
    IMPORT_ROWS,
    STORED_TABLE_NAMES,
    STRICT,
    Profile,
    Table,
)
from tallymark.operators import gate, loading, raw_checks
from tallymark.operators.frames import union_all
from tallymark.sources.store import Store
from tallymark.sources.tables import read_table

# Load parent tables first. Tables within a stage are independent of each other.
STAGES = (
    ("students", "courses"),
    ("enrollments", "categories"),
    ("assignments",),
    ("scores",),
)


def create_tables(store: Store, profile: Profile = STRICT) -> None:
    """Drop everything in the store and create the six empty tables with their declared schemas."""
    empty_df = store.spark.range(0)
    with store.transaction(f"create_{profile.name}_tables", start_over=True) as tx:
        tx.profile = profile
        for table in profile.tables:
            columns = [
                F.lit(None).cast(field.type).alias(field.name) for field in table.fields
            ]
            tx.replace(table.name, empty_df.select(*columns))


def load_tables(
    store: Store, import_rows: DataFrame, profile: Profile = STRICT
) -> DataFrame:
    """Load raw lines into the store's empty tables and return each line's outcome."""
    if not store.version:
        raise ValueError("A load needs empty tables, but none have been created.")
    if non_empty := [
        name for name in STORED_TABLE_NAMES if not store.read(name).isEmpty()
    ]:
        raise ValueError(
            f"A load needs empty tables, but there are rows in: {', '.join(non_empty)}."
        )
    return recreate_and_load(store, import_rows, profile)


def recreate_and_load(
    store: Store, import_rows: DataFrame, profile: Profile
) -> DataFrame:
    """Replace the store's contents with six newly loaded tables and return each line's outcome.

    The commit is atomic, so readers see either the old or the new tables, never a partial load.
    """
    with store.transaction(f"load_{profile.name}_tables", start_over=True) as tx:
        tx.profile = profile
        validated, outcomes = validate_import(
            import_rows,
            profile,
            lambda name, lines: tx.sift(name, lines, _is_valid()).result(),
        )
        tx.replace("load_quarantine", get_rejected_lines(import_rows, outcomes))
        if profile.cross_row_rules:
            loaded = _loaded_book(validated, profile)
            without_categories = loaded.courses.join(
                gate.course_totals(loaded.categories), "course_id", "anti"
            )
            tx.replace("courses_without_categories", without_categories)
    return outcomes


def validate_import(
    import_rows: DataFrame,
    profile: Profile,
    save: Callable[[str, DataFrame], DataFrame],
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Return each table's typed lines with ``fault``, as written by ``save``, and all outcomes."""
    validated: dict[str, DataFrame] = {}
    loaded = _loaded_book(validated, profile)

    def validate_table(name: str) -> DataFrame:
        return save(
            name,
            loading.validate_lines(import_rows, profile.table(name), profile, loaded),
        )

    for stage in STAGES:
        validated.update(
            zip(
                stage, map_concurrently(import_rows.sparkSession, validate_table, stage)
            )
        )
    outcomes = union_all(
        _outcomes(validated[table.name], table) for table in profile.tables
    )
    return validated, outcomes.unionByName(
        _unknown_table_outcomes(import_rows), allowMissingColumns=True
    )


def _is_valid() -> Column:
    return F.isnull("fault")


def _loaded_book(validated: dict[str, DataFrame], profile: Profile) -> Book:
    return Book(
        lambda name: validated[name]
        .filter(_is_valid())
        .select(*profile.table(name).columns)
    )


def _outcomes(validated: DataFrame, table: Table) -> DataFrame:
    amount = next(
        (F.col(field.name) for field in table.fields if field.low is not None), None
    )
    return validated.select(
        "line_id",
        F.lit(table.name).alias("target_table"),
        F.coalesce("fault", F.lit("loaded")).alias("outcome"),
        F.when(F.isnull("fault"), amount).alias("amount"),
    )


def _unknown_table_outcomes(import_rows: DataFrame) -> DataFrame:
    target = F.col("target_table")
    unknown = import_rows.filter(target.isNull() | ~target.isin(*STORED_TABLE_NAMES))
    return unknown.select(
        "line_id", target, F.lit("unknown_table").alias("outcome")
    ).distinct()


def get_rejected_lines(import_rows: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the distinct raw lines that were not ``loaded``, with their outcome as ``rule``."""
    rejected = outcomes.filter(F.col("outcome") != "loaded")
    lines = import_rows.join(
        rejected.select("line_id", F.col("outcome").alias("rule")), "line_id"
    )
    # The extra shuffle lets AQE split join partitions skewed by heavily duplicated lines.
    return lines.hint("rebalance").distinct()


def _reset_and_load(
    store: Store, data_dir: str, profile: Profile, only: str | None
) -> DataFrame:
    if only == "create":
        create_tables(store, profile)
        schema_rows = [
            (name, *column)
            for name in STORED_TABLE_NAMES
            for column in store.read(name).dtypes
        ]
        return store.spark.createDataFrame(
            schema_rows, ["table_name", "column_name", "column_type"]
        )
    if only not in (None, "load"):
        raise ValueError(f"only must be 'create' or 'load', not {only!r}.")
    load = load_tables if only else recreate_and_load
    return load(store, read_table(store.spark, data_dir, IMPORT_ROWS), profile)


def rebuild_and_load(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    only: str | None = None,
) -> DataFrame:
    """Recreate the six tables and load ``import_rows`` into them using the strict profile.

    Returns each line with its stored amount and the first matching outcome:
    ``unknown_table``, ``null_value``, ``bad_type``, ``out_of_range``, ``orphan``,
    ``score_over_max``, ``duplicate_key``, ``weights_not_100`` or ``loaded``. Rejected lines go to
    ``load_quarantine``, and courses that cannot be graded yet to ``courses_without_categories``.
    Pass ``only="create"`` to create the empty tables and return their schemas, or ``only="load"``
    to load into existing empty tables.
    """
    return _reset_and_load(
        Store(spark, store_dir, source=data_dir), data_dir, STRICT, only
    )


def flat_rebuild_and_load(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    only: str | None = None,
) -> DataFrame:
    """Recreate and load the tables using the flat profile: enrollment optional, amounts up to 100.

    See ``rebuild_and_load`` for the options and return value.
    """
    return _reset_and_load(
        Store(spark, store_dir, source=data_dir), data_dir, FLAT, only
    )


def assign_missing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each import line's id, filling missing ids with the table's next unused integers."""
    return raw_checks.fill_missing_ids(read_table(spark, data_dir, IMPORT_ROWS))
