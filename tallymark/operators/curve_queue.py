"""Apply a queue of cumulative, order-dependent curve requests.

A request maps a score ``x`` to ``min(max(x + shift, low), high)``, and functions of this form are
closed under composition. The queue is therefore reduced to one function per *filter group*: the
students on an assignment who match the same requests. Each score is then updated once, regardless
of queue length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymark import settings
from tallymark.book import Book
from tallymark.functions.amounts import to_cents, from_cents, int_div
from tallymark.functions.text import with_collation, substrings
from tallymark.model import POINTS
from tallymark.operators.curves import DEFAULT_POINTS
from tallymark.operators.skew import salted_join, join_summary
from tallymark.sources.scratch import materialize

_MATCH_ALL_FILTER = ""
_FILTER_GROUP_KEY = ["assignment_id", "filters"]


def apply_queue(book: Book, requests: DataFrame) -> DataFrame:
    """Apply deduplicated ``requests`` and return matched scores with ``hits`` and ``changed``."""
    steps = materialize(_requests_to_steps(requests, book.assignments))
    scores = materialize(_with_matching_filters(book, steps))
    filter_groups = (
        scores.select(*_FILTER_GROUP_KEY)
        .distinct()
        .withColumn("filter", F.explode("filters"))
    )
    matched_steps = salted_join(
        steps, filter_groups, ["assignment_id", "filter"], spread_by="curve_id"
    )
    min_id, max_id = steps.agg(F.min("curve_id"), F.max("curve_id")).first()
    composed_steps = _compose_in_order(matched_steps, min_id or 0, max_id or 0)

    new_score = from_cents(_apply_step(to_cents("score"), F.col("step")), POINTS)
    adjusted = join_summary(scores, composed_steps, _FILTER_GROUP_KEY).withColumns(
        {
            "score": new_score,
            "hits": F.col("step.hits"),
            "changed": new_score != F.col("score"),
        }
    )
    return adjusted.select(*book.scores.columns, "hits", "changed")


def _make_step(
    shift: Column, low: Column, high: Column, request_count: Column
) -> Column:
    fields = {"shift": shift, "low": low, "high": high, "hits": request_count}
    return F.struct(
        *[column.cast("bigint").alias(name) for name, column in fields.items()]
    )


def _apply_step(value: Column, step: Column) -> Column:
    return F.least(F.greatest(value + step["shift"], step["low"]), step["high"])


def _compose_steps(first: Column, second: Column) -> Column:
    """Return a single step equivalent to applying ``first`` and then ``second``."""
    return _make_step(
        first["shift"] + second["shift"],
        _apply_step(first["low"], second),
        _apply_step(first["high"], second),
        first["hits"] + second["hits"],
    )


def _requests_to_steps(requests: DataFrame, assignments: DataFrame) -> DataFrame:
    """Convert each request for a known assignment to a name ``filter`` and a ``step``."""
    name_filter = F.col("name_contains")
    shift_cents = F.coalesce(to_cents("points"), F.lit(DEFAULT_POINTS * 100))
    return requests.join(assignments, "assignment_id").select(
        "curve_id",
        "assignment_id",
        F.when(with_collation(name_filter) != "", name_filter)
        .otherwise(_MATCH_ALL_FILTER)
        .alias("filter"),
        _make_step(shift_cents, F.lit(0), to_cents("max_points"), F.lit(1)).alias(
            "step"
        ),
    )


def _with_matching_filters(book: Book, steps: DataFrame) -> DataFrame:
    """Return the requested assignments' scores, each with a sorted array of matching ``filters``.

    An equi-join on name substrings avoids a cross join between names and filters. A score matches
    at most one filter per spelling of a substring.
    """
    requested_filters = steps.select("assignment_id", "filter").distinct()
    name_filters = requested_filters.filter(F.col("filter") != _MATCH_ALL_FILTER)
    collated_filters = (
        name_filters.select("filter")
        .distinct()
        .withColumn("part", with_collation("filter"))
    )
    matching_names = (
        book.students.select("last_name")
        .distinct()
        .withColumn("part", F.explode(substrings(F.col("last_name"))))
        .withColumn("part", with_collation("part"))
        .join(collated_filters, "part")
        .select("last_name", "filter")
        .distinct()
    )
    matching_students = book.students.join(matching_names, "last_name")

    scores = book.scores.join(requested_filters, "assignment_id", "left_semi")
    candidates = scores.join(matching_students, "student_id")
    matched = (
        join_summary(candidates, name_filters, ["assignment_id", "filter"], "left_semi")
        .groupBy("score_id")
        .agg(F.sort_array(F.collect_list("filter")).alias("matched"))
    )
    filters = F.array_prepend(F.coalesce("matched", F.array()), _MATCH_ALL_FILTER)
    return (
        scores.join(matched, "score_id", "left")
        .withColumn("filters", filters)
        .drop("matched")
    )


def _compose_in_order(matched_steps: DataFrame, min_id: int, max_id: int) -> DataFrame:
    """Compose each filter group's steps by tree reduction over blocks of consecutive request ids."""
    block_size = max(settings.max_group_rows(matched_steps.sparkSession), 2)
    sorted_steps = F.sort_array(F.collect_list(F.struct("place", "step")))["step"]
    steps = F.col("steps")
    composed = F.aggregate(F.slice(steps, 2, F.size(steps)), steps[0], _compose_steps)

    # Cast to decimal so that the difference between two bigints cannot overflow.
    level = matched_steps.withColumn(
        "place", F.col("curve_id").cast("decimal(20,0)") - min_id
    )
    max_position = max_id - min_id
    while True:
        level = (
            level.groupBy(
                *_FILTER_GROUP_KEY, int_div(F.col("place"), block_size).alias("block")
            )
            .agg(sorted_steps.alias("steps"))
            .select(
                *_FILTER_GROUP_KEY,
                F.col("block").alias("place"),
                composed.alias("step"),
            )
        )
        max_position //= block_size
        if max_position == 0:
            return level.drop("place")
