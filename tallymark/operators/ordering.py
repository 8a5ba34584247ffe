"""Window functions and row numbers for skewed groups that are too large for one task.

A skewed group is range-partitioned into slices. The window is evaluated within each slice, and
one summary row per slice propagates counts and boundary values to the group's other slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallymark import settings
from tallymark.operators.skew import find_skewed_groups, join_summary
from tallymark.sources.scratch import materialize


@dataclass(frozen=True)
class WindowColumn:
    """A window function decomposed so that it can be evaluated slice by slice.

    ``within`` evaluates the function over one slice. ``summary`` aggregates a slice, whose rows
    are ordered by ``_place``. ``carried`` computes a slice's carry-over value from the group's
    slice summaries, and ``combine`` merges that value into the slice's local result.
    """

    within: Callable[[WindowSpec], Column]
    summary: Column
    carried: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame of all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame of all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def whole(window: WindowSpec) -> WindowSpec:
    """Return the unbounded frame. Keeping the ordering lets it share a pass with other frames."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _add(own: Column, carried: Column) -> Column:
    return own + F.coalesce(carried, F.lit(0))


def running_total(value: Column) -> WindowColumn:
    """Sum a non-null ``value`` up to and including the current row."""
    return WindowColumn(
        within=lambda window: F.sum(value).over(cumulative_frame(window)),
        summary=F.sum(value),
        carried=lambda summary, window: F.sum(summary).over(preceding_frame(window)),
        combine=_add,
    )


def position() -> WindowColumn:
    """Return the 1-based row number as a bigint."""
    return running_total(F.lit(1))


def group_total(value: Column) -> WindowColumn:
    """Sum a non-null ``value`` over the whole group."""
    return WindowColumn(
        within=lambda window: F.sum(value).over(whole(window)),
        summary=F.sum(value),
        carried=lambda summary, window: F.sum(summary).over(whole(window)),
        combine=lambda own, carried: carried,
    )


def group_size() -> WindowColumn:
    return group_total(F.lit(1))


def previous_value(value: Column) -> WindowColumn:
    """Return the last non-null ``value`` before the current row."""
    return WindowColumn(
        within=lambda window: F.last(value, ignorenulls=True).over(
            preceding_frame(window)
        ),
        summary=F.max_by(value, F.when(value.isNotNull(), F.col("_place"))),
        carried=lambda summary, window: F.last(summary, ignorenulls=True).over(
            preceding_frame(window)
        ),
        combine=F.coalesce,
    )


def next_value(value: Column) -> WindowColumn:
    """Return the next row's ``value``. The input ``value`` must never be null."""
    return WindowColumn(
        within=lambda window: F.lead(value).over(window),
        summary=F.min_by(value, "_place"),
        carried=lambda summary, window: F.lead(summary).over(window),
        combine=F.coalesce,
    )


@dataclass(frozen=True)
class GroupSkew:
    """The ``key`` values with too many rows for one task. ``groups`` is ``None`` if none exist."""

    key: Sequence[str]
    groups: DataFrame | None

    @classmethod
    def count(cls, df: DataFrame, *key: str) -> GroupSkew:
        groups = find_skewed_groups(df, key, settings.max_group_rows(df.sparkSession))
        return cls(key, None if groups.isEmpty() else groups)


def with_window_columns(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    skew: GroupSkew | None = None,
    **columns: WindowColumn,
) -> DataFrame:
    """Add window ``columns`` over each group. ``order_by`` must be unique within a group.

    Group sizes are counted first, so only skewed groups incur the cost of slicing. ``skew`` may
    come from any cheaper table that bounds those sizes, keyed by all or some of the group columns.
    For example, a student has no more scores in a course than the course has assignments.
    """
    skew = skew or GroupSkew.count(df, *group)
    window = Window.partitionBy(*group).orderBy(*order_by)
    unsliced_columns = {name: column.within(window) for name, column in columns.items()}
    if skew.groups is None:
        return df.withColumns(unsliced_columns)

    # Wrap the join key in a struct to make the join null-safe.
    key = F.struct(*skew.key).alias("_key")
    keyed = df.select("*", key)
    skewed_keys = skew.groups.select(key)
    unskewed = join_summary(keyed, skewed_keys, "_key", "left_anti").withColumns(
        unsliced_columns
    )
    skewed = join_summary(keyed, skewed_keys, "_key", "left_semi").drop("_key")
    skewed = materialize(skewed).withColumn("_group", F.struct(*group))
    output_columns = [*df.columns, *columns]
    return unskewed.select(*output_columns).union(
        _with_sliced_window_columns(skewed, order_by, columns).select(*output_columns)
    )


def _with_sliced_window_columns(
    df: DataFrame, order_by: Sequence[Column | str], columns: dict[str, WindowColumn]
) -> DataFrame:
    spark = df.sparkSession
    num_slices = df.count() // settings.max_group_rows(spark) + 1
    # Range boundaries are resampled on every evaluation, so materialize to keep slices stable.
    sliced = materialize(
        df.repartitionByRange(
            min(num_slices, settings.shuffle_partitions(spark)), "_group", *order_by
        )
        .sortWithinPartitions("_group", *order_by)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    slice_key = ["_group", "_slice"]
    carried_names = {name: f"_carried_{name}" for name in columns}
    summaries = sliced.groupBy(*slice_key).agg(
        *[column.summary.alias(carried_names[name]) for name, column in columns.items()]
    )
    cross_slice_window = Window.partitionBy("_group").orderBy("_slice")
    carried = summaries.withColumns(
        {
            carried_names[name]: column.carried(carried_names[name], cross_slice_window)
            for name, column in columns.items()
        }
    )
    slice_window = Window.partitionBy(*slice_key).orderBy("_place")
    return sliced.join(carried, slice_key).withColumns(
        {
            name: column.combine(
                column.within(slice_window), F.col(carried_names[name])
            )
            for name, column in columns.items()
        }
    )


def number_sorted_files(
    sorted_df: DataFrame, key: str, output_column: str
) -> DataFrame:
    """Number the rows of a Parquet directory written in ``key`` order, without shuffling them."""
    with_metadata = sorted_df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_index"),
    )
    file_stats = with_metadata.groupBy("_file").agg(
        F.min(key).alias("_first"), F.count("*").alias("_rows")
    )
    directory_window = Window.partitionBy(
        F.regexp_replace("_file", "[^/]*$", "")
    ).orderBy("_first")
    rows_before = F.sum("_rows").over(cumulative_frame(directory_window)) - F.col(
        "_rows"
    )
    # Safe to broadcast: one row per file, and the sort wrote one file per shuffle partition.
    offsets = F.broadcast(file_stats.select("_file", rows_before.alias("_before")))
    row_number = F.col("_before") + F.col("_index") + 1
    return with_metadata.join(offsets, "_file").select(
        *sorted_df.columns, row_number.alias(output_column)
    )


def get_max_id(df: DataFrame, id_column: str) -> DataFrame:
    """Return a single row with the maximum id, or 0 if there is none."""
    return df.select(F.zeroifnull(F.max(id_column)).alias(id_column))


def assign_ids(
    df: DataFrame, order_by: str, existing: DataFrame, id_column: str
) -> DataFrame:
    """Assign sequential ids after the maximum in ``existing``, by a unique ``order_by`` column."""
    numbered = number_sorted_files(
        materialize(df.orderBy(order_by)), order_by, id_column
    )
    new_id = F.col(id_column) + get_max_id(existing, id_column).scalar()
    return numbered.withColumn(id_column, new_id)


def assign_missing_ids(
    df: DataFrame, order_by: str, existing: DataFrame, id_column: str
) -> DataFrame:
    """Like ``assign_ids``, but only for rows whose id is null."""
    df = materialize(df)
    assigned = assign_ids(
        df.filter(F.isnull(id_column)).drop(id_column), order_by, existing, id_column
    )
    return df.filter(F.isnotnull(id_column)).unionByName(assigned)
