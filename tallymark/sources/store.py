"""A store of named Parquet tables with atomic multi-table commits.

Every write goes to a new folder, and nothing is overwritten or deleted. A change becomes visible
when a small JSON manifest listing the folders of every table is written under ``_commits``. A job
that fails before then leaves the tables unchanged. The manifest also records the completed steps,
so a restarted job can skip them. A store supports only one writer at a time.

Reading a table is always a plain scan of its folders. A merge target is clustered by the hash of
one id column, with a folder per bucket, so that a merge rewrites only the affected buckets.
Unchanged rows of a large table are copied from file to file without a shuffle.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from concurrent.futures import Future
from contextlib import contextmanager
from copy import copy
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymark import settings
from tallymark.book import Book
from tallymark.concurrency import JobPool
from tallymark.model import PROFILES, STORED_TABLE_NAMES, STRICT, Field, Profile, Table
from tallymark.sources import files
from tallymark.sources.key_filter import split_anti_join
from tallymark.sources.scratch import materialize
from tallymark.sources.tables import commit_path, latest_commit, table_path
from tallymark.sources.writing import write_partitioned

_BUCKET = "bucket_no"

# Every table version is retained, so use zstd to reduce storage.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}

_log = logging.getLogger(__name__)


def _column_types(fields: Iterable[Field]) -> dict[str, str]:
    return {column.name: column.type.simpleString() for column in fields}


def _lineage_column_types(name: str) -> dict[str, str]:
    return _column_types(STRICT.table(name).trace) if name in STORED_TABLE_NAMES else {}


@dataclass(frozen=True)
class _TableLayout:
    """A table's schema, including lineage columns, and its folder-to-bucket mapping."""

    columns: dict[str, str]
    folders: dict[str, int] = field(default_factory=dict)
    cluster_key: str | None = None
    buckets: int = 1
    file_format: str = "parquet"
    version: int = 0

    @classmethod
    def of(cls, name: str, df: DataFrame, file_format: str = "parquet") -> _TableLayout:
        """Create an empty layout for ``df``. A stored table keeps only its declared columns."""
        declared_cols = (
            STRICT.table(name).columns if name in STORED_TABLE_NAMES else df.columns
        )
        dtypes = dict(df.dtypes)
        columns = {
            column: dtypes[column] for column in declared_cols if column in dtypes
        }
        return cls(columns | _lineage_column_types(name), file_format=file_format)

    @classmethod
    def plain(cls, data_dir: str, table: Table) -> _TableLayout:
        """Create the layout for a table in a plain input folder."""
        return cls(
            _column_types(table.fields + table.trace), {table_path(data_dir, table): 0}
        )

    @property
    def write_options(self) -> dict[str, str]:
        return _PARQUET_OPTIONS if self.file_format == "parquet" else {}

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.cluster_key), F.lit(self.buckets))

    def placed(self, df: DataFrame) -> DataFrame:
        """Add the bucket column to ``df``."""
        return df.withColumn(_BUCKET, self.bucket())

    def gathered(self, df: DataFrame) -> DataFrame:
        """Add the bucket column and rebalance by it to reduce the number of output files."""
        return self.placed(df).hint("rebalance", _BUCKET)

    def scan(
        self, spark: SparkSession, buckets: Collection[int] | None = None
    ) -> DataFrame:
        schema = ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())
        paths = [
            p
            for p, bucket in self.folders.items()
            if buckets is None or bucket in buckets
        ]
        return spark.read.load(paths, self.file_format, schema)

    def typed(self, df: DataFrame) -> DataFrame:
        """Cast the columns that ``df`` shares with the table to the table's types."""
        to_cast = [
            name for name, dtype in df.dtypes if self.columns.get(name, dtype) != dtype
        ]
        return df.withColumns(
            {name: F.col(name).cast(self.columns[name]) for name in to_cast}
        )


def _estimate_copy_tasks(
    df: DataFrame, num_buckets: int, in_buckets: bool = False
) -> int | None:
    """Estimate the task count that yields well-sized files in a bucketed write without a shuffle.

    Small input splits are coalesced. Returns ``None`` if the table is too small to use all cores
    that way.
    """
    spark = df.sparkSession
    num_splits = df.rdd.getNumPartitions()
    estimated_files = num_splits * num_buckets
    if in_buckets:
        estimated_files = min(estimated_files, num_splits + len(df.inputFiles()))
    if not estimated_files:
        return None
    target_files = df.count() // settings.task_rows(spark)
    if target_files >= estimated_files:
        return num_splits
    num_tasks = target_files // num_buckets
    return num_tasks if num_tasks >= spark.sparkContext.defaultParallelism else None


class Store:
    """The tables under ``root`` as of its latest commit.

    A store without commits starts as a shallow clone of the six stored tables of ``source``, which
    is a plain input folder or another store. No data is copied: the clone references the source's
    files until a table is rewritten, so those files must stay in place.

    ``version`` is the number of commits, and ``epoch`` is the number of times the store was reset.
    ``profile`` is the rule set it was created under, or ``None`` for a clone of mixed-profile
    tables. ``origin`` is the plain input folder that holds its incoming tables.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, source: str | None = None
    ):
        root = root or files.unique_folder_path(
            settings.checkpoint_dir(spark), "tallymark-store"
        )
        self.spark = spark
        self.root = self.origin = files.qualify_path(spark, str(root))
        self.version = self.epoch = 0
        self.profile: Profile | None = None
        self._steps: dict[str, int] = {}
        if commit := latest_commit(spark, self.root):
            self.version = commit["version"]
            self.epoch = commit["epoch"]
            self.profile = PROFILES.get(commit["profile"])
            self.origin = commit["origin"]
            self._steps = commit["steps"]
            self._tables = {
                name: _TableLayout(**spec) for name, spec in commit["tables"].items()
            }
        elif source:
            source_store = Store(spark, source)
            self.profile = source_store.profile
            self.origin = source_store.origin
            self._tables = {
                name: replace(source_store._tables[name], version=0)
                for name in STORED_TABLE_NAMES
            }
        else:
            self._tables = {
                table.name: _TableLayout.plain(self.root, table)
                for table in STRICT.tables
            }

    @property
    def names(self) -> list[str]:
        return list(self._tables)

    def has(self, name: str) -> bool:
        return name in self._tables

    def folders(self, name: str) -> list[str]:
        """Return the table's data folders."""
        return list(self._tables[name].folders)

    def cluster_key(self, name: str) -> str | None:
        """Return the table's cluster key, or ``None`` if it is not clustered."""
        return self._tables[name].cluster_key

    def bucket_of(self, name: str) -> Column:
        """Return the expression that maps a clustered table's cluster key to its bucket."""
        return self._tables[name].bucket()

    def is_current(self, name: str, inputs: Sequence[str]) -> bool:
        """Return whether a derived table exists and none of its ``inputs`` was written after it."""
        return self.has(name) and all(
            self._tables[upstream].version <= self._tables[name].version
            for upstream in inputs
        )

    def applied(self, step: str, batch_id: int = 0) -> bool:
        """Return whether ``step``, or the given batch of it, has been committed."""
        return self._steps.get(step, -1) >= batch_id

    def read(
        self, name: str, traced: bool = False, buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Read a table, or only the given ``buckets``. ``traced`` includes the lineage columns."""
        df = self._tables[name].scan(self.spark, buckets)
        return df if traced else df.drop(*_lineage_column_types(name))

    def book(self, traced: bool = False) -> Book:
        """Return a snapshot of the six stored tables, conformed to the strict profile's schemas."""
        snapshot = copy(self)

        def load_table(name: str) -> DataFrame:
            table = STRICT.table(name)
            output_table = (
                replace(table, fields=table.fields + table.trace) if traced else table
            )
            return snapshot.read(name, traced).to(output_table.schema)

        return Book(load_table, self.profile)

    def create_views(self, *names: str) -> None:
        """Register the named tables (all by default) as temporary views for ``spark.sql``."""
        for name in names or self.names:
            self.read(name).createOrReplaceTempView(name)

    def cluster(self, **keys: str) -> None:
        """Cluster each named table by the given key, skipping those already clustered by it."""
        if pending := [
            name for name, key in keys.items() if self.cluster_key(name) != key
        ]:
            with self.transaction("cluster") as tx:
                for name in pending:
                    tx.cluster(name, keys[name])

    @contextmanager
    def transaction(
        self, step: str, batch_id: int = 0, start_over: bool = False
    ) -> Iterator[Transaction]:
        """Commit the writes made in this context and mark ``step`` as complete, if all succeed.

        ``start_over`` also drops every other table and clears the step history.
        """
        with JobPool(self.spark) as pool:
            transaction = Transaction(self, step, pool)
            yield transaction
            written = transaction._finish()

        version = self.version + 1
        epoch = self.epoch + start_over
        profile = transaction.profile
        tables = {
            name: replace(layout, version=version) for name, layout in written.items()
        }
        steps = {step: batch_id}
        if not start_over:
            tables = self._tables | tables
            steps = self._steps | steps
        commit = {
            "version": version,
            "epoch": epoch,
            "profile": profile and profile.name,
            "origin": self.origin,
            "steps": steps,
            "tables": tables,
        }
        commit_json = json.dumps(commit, default=asdict, indent=1)
        files.write_text_atomic(
            self.spark, commit_path(self.root, version), commit_json
        )
        self.version, self.epoch, self.profile = version, epoch, profile
        self._tables, self._steps = tables, steps
        _log.info("%s wrote %s in %s", step, ", ".join(sorted(written)), self.root)


class Transaction:
    """A set of writes to different tables, run as concurrent Spark jobs.

    Writing a DataFrame returns a future of its rows, read back from files, so downstream steps do
    not recompute them. For that purpose, rows written to a stored table may carry extra columns,
    such as an outcome. These are not added to the table's schema. Setting ``profile`` changes the
    store's rules.
    """

    def __init__(self, store: Store, step: str, pool: JobPool):
        self.store = store
        self.step = step
        self.profile = store.profile
        self._spark = store.spark
        self._pool = pool
        self._writes: dict[str, Future] = {}
        self._layouts: dict[str, _TableLayout] = {}

    def replace(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> Future[DataFrame]:
        """Replace the table's contents with ``df``."""
        layout = _TableLayout.of(name, df, file_format)
        return self._start(name, lambda: self._add(name, layout, df))

    def sift(self, name: str, df: DataFrame, predicate: Column) -> Future[DataFrame]:
        """Replace the table with the rows matching ``predicate``, but write and return all rows."""

        def write() -> DataFrame:
            folder = self._new_folder(name)
            write_partitioned(
                df.withColumn("kept", predicate), folder, "kept", **_PARQUET_OPTIONS
            )
            table_folders = dict.fromkeys(
                files.glob_paths(self._spark, f"{folder}/kept=true"), 0
            )
            self._layouts[name] = replace(
                _TableLayout.of(name, df), folders=table_folders
            )
            return self._spark.read.schema(df.schema).parquet(folder).drop("kept")

        return self._start(name, write)

    def append(self, name: str, df: DataFrame) -> Future[DataFrame]:
        """Append rows, whose keys must be new, creating the table if it does not exist."""
        layout = self.store._tables.get(name) or _TableLayout.of(name, df)
        return self._start(name, lambda: self._add(name, layout, layout.typed(df)))

    def merge(self, name: str, df: DataFrame, key: Sequence[str]) -> Future[DataFrame]:
        """Upsert ``df`` by ``key``, creating the table if it does not exist.

        A table that is not clustered by a key column is fully rewritten, clustered by ``key[0]``.
        """
        old_layout = self.store._tables.get(name) or _TableLayout.of(name, df)
        staged = self._pool.submit(materialize, old_layout.typed(df), self._spark)

        def rewrite() -> None:
            updates, affected, layout = (
                staged.result(),
                None,
                self._emptied(old_layout, key[0]),
            )
            if old_layout.cluster_key in key:
                affected = set(
                    updates.agg(F.collect_set(old_layout.bucket())).first()[0]
                )
                unaffected_folders = {
                    p: b for p, b in old_layout.folders.items() if b not in affected
                }
                layout = replace(old_layout, folders=unaffected_folders)
            existing = old_layout.scan(self._spark, affected)
            unshuffled, shuffled = split_anti_join(existing, updates.select(*key))
            shuffled = shuffled.unionByName(updates, allowMissingColumns=True).select(
                *old_layout.columns
            )
            num_buckets = layout.buckets if affected is None else len(affected)
            if num_tasks := _estimate_copy_tasks(
                existing, num_buckets, in_buckets=affected is not None
            ):
                merged = layout.placed(unshuffled.coalesce(num_tasks)).unionByName(
                    layout.gathered(shuffled)
                )
            else:
                merged = layout.gathered(unshuffled.unionByName(shuffled))
            self._add_placed(name, layout, merged.select(*old_layout.columns, _BUCKET))

        self._start(name, rewrite)
        return staged

    def cluster(self, name: str, key: str) -> None:
        """Rewrite a table into hash buckets of the id column ``key``, without changing its rows."""
        old_layout = self.store._tables[name]
        layout = self._emptied(old_layout, key)

        def rewrite() -> None:
            df = old_layout.scan(self._spark)
            num_tasks = _estimate_copy_tasks(df, layout.buckets)
            bucketed = (
                layout.placed(df.coalesce(num_tasks))
                if num_tasks
                else layout.gathered(df)
            )
            self._add_placed(name, layout, bucketed)

        self._start(name, rewrite)

    def read(
        self, name: str, traced: bool = False, buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Wait for this transaction's write to a table, then read it like ``Store.read``."""
        self._writes[name].result()
        df = self._layouts[name].scan(self._spark, buckets)
        return df if traced else df.drop(*_lineage_column_types(name))

    def _emptied(self, layout: _TableLayout, cluster_key: str) -> _TableLayout:
        num_buckets = settings.store_buckets(self._spark)
        return replace(layout, folders={}, cluster_key=cluster_key, buckets=num_buckets)

    def _start(self, name: str, write: Callable[[], DataFrame | None]) -> Future:
        if name in self._writes:
            raise ValueError(f"{name} is written twice in one transaction")
        self._writes[name] = self._pool.submit(write)
        return self._writes[name]

    def _new_folder(self, name: str) -> str:
        return files.unique_folder_path(
            f"{self.store.root}/{name}", f"v{self.store.version + 1}"
        )

    def _add(self, name: str, layout: _TableLayout, df: DataFrame) -> DataFrame:
        """Write ``df`` to new folders and stage the table as ``layout`` plus those folders."""
        if layout.cluster_key is None:
            folder = self._new_folder(name)
            df.write.save(folder, layout.file_format, **layout.write_options)
            self._layouts[name] = replace(layout, folders=layout.folders | {folder: 0})
            new_folders = [folder]
        else:
            new_folders = self._add_placed(name, layout, layout.gathered(df))
        return self._spark.read.load(new_folders, layout.file_format, df.schema)

    def _add_placed(
        self, name: str, layout: _TableLayout, bucketed: DataFrame
    ) -> list[str]:
        """Like ``_add`` for rows that already have the bucket column. Returns the new folders."""
        folder = self._new_folder(name)
        write_partitioned(
            bucketed, folder, _BUCKET, layout.file_format, **layout.write_options
        )
        paths = files.glob_paths(self._spark, f"{folder}/{_BUCKET}=*")
        new_folders = {path: int(path.rpartition("=")[2]) for path in paths}
        self._layouts[name] = replace(layout, folders=layout.folders | new_folders)
        return paths

    def _finish(self) -> dict[str, _TableLayout]:
        for future in self._writes.values():
            future.result()
        return self._layouts


def read_book(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> Book:
    """Read the six stored tables of an input folder or store, with any changes in ``store_dir``."""
    store = (
        Store(spark, store_dir, source=data_dir)
        if store_dir
        else Store(spark, data_dir)
    )
    return store.book()
