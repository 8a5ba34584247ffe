"""Data quality checks on a raw import, run independently so that every violation is reported.

A line may be delivered more than once. Where possible, the checks deduplicate the violations,
which are few, rather than the full input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymark.functions.parsing import out_of_range, type_problem, parse_field
from tallymark.model import POINTS, STORED_TABLE_NAMES, STRICT, Field, ForeignKey, Table
from tallymark.operators.frames import union_all
from tallymark.operators.ordering import with_window_columns, position
from tallymark.operators.repeats import with_first_occurrence
from tallymark.operators.skew import join_summary

_LINE_COLUMNS = ["line_id", "target_table"]


def select_table_lines(import_rows: DataFrame, table: Table) -> DataFrame:
    """Select the lines targeting ``table``, keeping the line metadata and that table's columns."""
    return import_rows.filter(F.col("target_table") == table.name).select(
        *_LINE_COLUMNS, *table.columns
    )


def _check_fields(
    import_rows: DataFrame, output_column: str, check: Callable[[Field], Column | None]
) -> DataFrame:
    """Return one row per line and field where ``check`` is not null, using a single scan."""
    violations = [
        (field.name, F.when(F.col("target_table") == table.name, violation))
        for table in STRICT.tables
        for field in table.fields[1:]
        if (violation := check(field)) is not None
    ]
    invalid_lines = import_rows.filter(
        F.coalesce(*[violation for _, violation in violations]).isNotNull()
    )
    violation_structs = [
        F.struct(F.lit(column).alias("column_name"), violation.alias(output_column))
        for column, violation in violations
    ]
    return (
        invalid_lines.select(*_LINE_COLUMNS, F.inline(F.array(*violation_structs)))
        .filter(F.isnotnull(output_column))
        .distinct()
    )


def find_null_violations(import_rows: DataFrame) -> DataFrame:
    """Find nulls in required columns other than the primary key."""

    def is_missing(field: Field) -> Column | None:
        return F.when(F.isnull(field.name), True) if field.required else None

    return _check_fields(import_rows, "missing", is_missing).drop("missing")


def find_type_violations(import_rows: DataFrame) -> DataFrame:
    """Find values that cannot be represented in their column's data type."""
    return _check_fields(import_rows, "problem", type_problem)


def find_range_violations(import_rows: DataFrame) -> DataFrame:
    """Find parseable amounts that are outside their column's range after rounding."""

    def get_out_of_range_amount(field: Field) -> Column | None:
        if field.low is None:
            return None
        amount = parse_field(field)
        return F.when(out_of_range(field, amount), amount.cast(POINTS))

    return _check_fields(import_rows, "amount", get_out_of_range_amount)


def _extract_row_ids(import_rows: DataFrame) -> DataFrame:
    """Return the lines targeting known tables, with their primary key value as ``row_id``."""
    target = F.col("target_table")
    row_id = F.coalesce(
        *[F.when(target == table.name, F.col(table.id)) for table in STRICT.tables]
    )
    return import_rows.filter(target.isin(*STORED_TABLE_NAMES)).select(
        *_LINE_COLUMNS, row_id.alias("row_id")
    )


def find_id_violations(import_rows: DataFrame) -> DataFrame:
    """Find all lines whose primary key is null or shared with another line."""
    lines = _extract_row_ids(import_rows)
    key = ["target_table", "row_id"]
    with_id = lines.filter(F.isnotnull("row_id")).distinct()
    duplicate_ids = (
        with_id.groupBy(*key)
        .agg(F.count("*").alias("line_count"))
        .filter("line_count > 1")
    )
    invalid_lines = join_summary(with_id, duplicate_ids, key).unionByName(
        lines.filter(F.isnull("row_id")).distinct(), allowMissingColumns=True
    )
    problem = F.when(F.isnull("row_id"), "null_id").otherwise("repeated_id")
    return invalid_lines.select(
        *_LINE_COLUMNS, problem.alias("problem"), "row_id", "line_count"
    )


def find_duplicate_keys(import_rows: DataFrame) -> DataFrame:
    """Find lines that duplicate an earlier line's unique key, with the first occurrence's id."""
    with_first_line = union_all(
        with_first_occurrence(
            select_table_lines(import_rows, table),
            table.unique_key,
            "line_id",
            name="first_line_id",
        ).select(*_LINE_COLUMNS, "first_line_id")
        for table in STRICT.tables
    )
    return with_first_line.filter("line_id > first_line_id").distinct()


def _find_orphans(import_rows: DataFrame, table: Table, key: ForeignKey) -> DataFrame:
    """Find lines whose foreign key contains no nulls and matches no line of the parent table."""
    columns = list(key.columns)
    parents = (
        select_table_lines(import_rows, STRICT.table(key.parent))
        .select(*columns)
        .distinct()
    )
    children = select_table_lines(import_rows, table).dropna(subset=columns)
    return join_summary(children, parents, columns, "left_anti")


def find_missing_parents(import_rows: DataFrame) -> DataFrame:
    """Find lines that reference a student or course missing from the import."""
    return union_all(
        _find_orphans(import_rows, table, key).select(
            *_LINE_COLUMNS,
            F.lit(key.columns[0]).alias("column_name"),
            F.col(key.columns[0]).alias("missing_id"),
        )
        for table in STRICT.tables
        for key in table.foreign_keys
        if len(key.columns) == 1
    ).distinct()


def find_cross_course_references(import_rows: DataFrame) -> DataFrame:
    """Find lines that violate the composite foreign keys enforcing same-course references."""
    return union_all(
        _find_orphans(import_rows, table, key).select(
            *_LINE_COLUMNS, F.lit(key.rule).alias("rule"), "course_id"
        )
        for table in STRICT.tables
        for key in table.foreign_keys
        if len(key.columns) > 1
    ).distinct()


def fill_missing_ids(import_rows: DataFrame) -> DataFrame:
    """Return each line's ``row_id``, filling nulls with the table's next ids in line order."""
    lines = _extract_row_ids(import_rows)
    # Safe to broadcast: one row for each of the six tables.
    max_ids = F.broadcast(
        lines.groupBy("target_table").agg(F.max("row_id").alias("greatest"))
    )
    without_id = lines.filter(F.isnull("row_id")).distinct()
    numbered = with_window_columns(
        without_id, ["target_table"], ["line_id"], number=position()
    )
    new_id = F.coalesce("greatest", F.lit(0)) + F.col("number")
    assigned = numbered.join(max_ids, "target_table").select(
        *_LINE_COLUMNS, new_id.alias("row_id"), F.lit(True).alias("assigned")
    )
    with_id = (
        lines.filter(F.isnotnull("row_id"))
        .distinct()
        .withColumn("assigned", F.lit(False))
    )
    return with_id.union(assigned)
