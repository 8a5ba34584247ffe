"""Raw score entry processing: validation, inserts, updates, merges and history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymark import settings
from tallymark.book import Book
from tallymark.functions.parsing import out_of_range
from tallymark.model import FLAT_SCORES, SCORES
from tallymark.operators.frames import any_of, flag_matches
from tallymark.operators.ordering import (
    GroupSkew,
    assign_ids,
    assign_missing_ids,
    next_value,
    with_window_columns,
    position,
    previous_value,
)
from tallymark.operators.skew import deduplicate_deliveries, join_summary
from tallymark.sources.key_filter import KeyBloomFilter
from tallymark.sources.scratch import materialize

SCORE_KEY = list(SCORES.unique_key)
ENTRY_ORDER = ["entered_at", "entry_id"]
APPLIED_UPDATES = ["changed", "unchanged"]


def _entry_order() -> Column:
    return F.struct(*ENTRY_ORDER)


def _select_stored_scores(book: Book) -> DataFrame:
    return book.scores.select(
        *SCORE_KEY, "score_id", F.col("score").alias("stored_score")
    )


def prune_book(book: Book, entries: DataFrame) -> Book:
    """Prune the book to the rows that ``entries`` reference, if they are few enough to broadcast.

    A left join cannot broadcast its left side, so a daily batch would shuffle all the scores.
    Larger batches broadcast only a Bloom filter, which keeps their scores and a few false positives.
    """
    entry_count = entries.count()
    if entry_count > settings.max_broadcast_keys(entries.sparkSession):
        bloom = KeyBloomFilter(entries.select(*SCORE_KEY), entry_count)
        return book.replace(scores=bloom.candidates(book.scores))

    def prune_table(table: DataFrame, *join_keys: str) -> DataFrame:
        return table.join(
            F.broadcast(entries.select(*join_keys)), list(join_keys), "left_semi"
        )

    if not book.profile.cross_row_rules:
        book = book.replace(students=prune_table(book.students, "student_id"))
    return book.replace(
        assignments=prune_table(book.assignments, "assignment_id"),
        enrollments=prune_table(book.enrollments, "student_id"),
        scores=prune_table(book.scores, *SCORE_KEY),
    )


def filter_by_kind(entries: DataFrame, kind: str) -> DataFrame:
    """Return the distinct entries of the given kind."""
    return entries.filter(F.col("kind") == kind).distinct()


def with_max_points(df: DataFrame, assignments: DataFrame) -> DataFrame:
    """Add ``max_points``, which is null unless the row's assignment is in the row's course."""
    max_points_lookup = assignments.select("assignment_id", "course_id", "max_points")
    return df.join(max_points_lookup, ["assignment_id", "course_id"], "left")


def check_entry_rules(entries: DataFrame, book: Book) -> DataFrame:
    """Add ``fault``: the first profile rule that an entry violates, independent of other entries."""
    return (_check_strict_rules if book.profile.cross_row_rules else _check_flat_rules)(
        entries, book
    )


def _check_flat_rules(entries: DataFrame, book: Book) -> DataFrame:
    flagged = flag_matches(entries, book.students.select("student_id"), "is_student")
    flagged = flag_matches(
        flagged, book.assignments.select("assignment_id"), "is_assignment"
    )
    violation = (
        F.when(any_of(F.isnull(name) for name in [*SCORE_KEY, "score"]), "null_value")
        .when(out_of_range(FLAT_SCORES.field("score")), "out_of_range")
        .when(~F.col("is_student"), "no_such_student")
        .when(~F.col("is_assignment"), "no_such_assignment")
    )
    return flagged.select(*entries.columns, violation.alias("fault"))


def _check_strict_rules(entries: DataFrame, book: Book) -> DataFrame:
    enrollment_keys = book.enrollments.select("student_id", "course_id")
    flagged = flag_matches(
        with_max_points(entries, book.assignments), enrollment_keys, "is_enrolled"
    )
    violation = (
        F.when(
            any_of(F.isnull(name) for name in [*SCORE_KEY, "course_id", "score"]),
            "null_value",
        )
        .when(F.isnull("max_points"), "score_course_mismatch")
        .when(F.col("score") > F.col("max_points"), "score_over_max")
        .when(F.col("score") < 0, "out_of_range")
        .when(~F.col("is_enrolled"), "not_enrolled")
    )
    return flagged.select(*entries.columns, violation.alias("fault"))


def select_valid_entries(checked: DataFrame) -> DataFrame:
    """Return the entries with no ``fault``, projected to the columns needed for a score."""
    return checked.filter(F.isnull("fault")).select(
        *SCORE_KEY, "course_id", "score", *ENTRY_ORDER
    )


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry for each student and assignment."""
    value_columns = [
        name for name in entries.columns if name not in SCORE_KEY + ENTRY_ORDER
    ]
    latest = entries.groupBy(*SCORE_KEY).agg(
        F.max(F.struct(*ENTRY_ORDER, *value_columns)).alias("last")
    )
    return latest.select(*SCORE_KEY, "last.*")


def validate_inserts(entries: DataFrame, book: Book) -> DataFrame:
    """Return each ``insert`` entry with its ``outcome`` and, if accepted, its new ``score_id``."""
    pruned_book = prune_book(book, entries)
    checked = check_entry_rules(filter_by_kind(entries, "insert"), pruned_book)
    checked = materialize(
        flag_matches(checked, pruned_book.scores.select(*SCORE_KEY), "is_scored")
    )
    first_inserts = (
        select_valid_entries(checked.filter("NOT is_scored"))
        .groupBy(*SCORE_KEY)
        .agg(F.min(_entry_order())["entry_id"].alias("entry_id"))
    )
    accepted = assign_ids(
        first_inserts.select("entry_id"), "entry_id", book.scores, "score_id"
    )
    decision = F.when(F.isnull("score_id"), "duplicate_key").otherwise("accepted")
    return checked.join(accepted, "entry_id", "left").select(
        *entries.columns, F.coalesce("fault", decision).alias("outcome"), "score_id"
    )


def validate_updates(
    entries: DataFrame, book: Book, update_log: DataFrame | None = None
) -> DataFrame:
    """Return each ``update`` entry with its ``outcome``, ``score_id`` and ``score_before``.

    An entry's validity does not depend on other entries, so its ``score_before`` comes from the
    previous valid entry and no sequential replay is needed.

    ``update_log`` is the output of earlier runs. A late-arriving entry is ordered among the logged
    entries for its score, which are also returned, recomputed as if it had arrived on time.
    """
    keys = entries.filter(F.col("kind") == "update").select(*SCORE_KEY)
    pruned_book = prune_book(book, keys)
    checked = check_entry_rules(
        filter_by_kind(entries, "update"), pruned_book
    ).withColumn("new", F.lit(True))
    updates = checked.join(_select_stored_scores(pruned_book), SCORE_KEY, "left")
    if update_log is None:
        skew = GroupSkew.count(keys, *SCORE_KEY)
    else:
        update_log = join_summary(update_log, keys.distinct(), SCORE_KEY, "left_semi")
        update_log = materialize(update_log.filter(F.isnotnull("score_id")))
        skew = GroupSkew.count(keys.union(update_log.select(*SCORE_KEY)), *SCORE_KEY)
        updates = _union_with_logged_updates(updates, update_log, skew)

    last_valid = previous_value(F.when(F.isnull("fault"), F.struct("score", "new")))
    ordered = with_window_columns(
        updates, SCORE_KEY, ENTRY_ORDER, skew, last=last_valid
    )
    previous_score = F.when(F.col("last.new"), F.col("last.score")).otherwise(
        F.col("stored_score")
    )
    score_before = F.when(F.isnotnull("score_id"), previous_score)
    outcome = (
        F.when(F.col("fault") == "null_value", "null_value")
        .when(F.isnull("score_id"), "no_such_score")
        .when(F.isnotnull("fault"), F.col("fault"))
        .when(F.col("score") == score_before, "unchanged")
        .otherwise("changed")
    )
    return ordered.select(
        *entries.columns,
        outcome.alias("outcome"),
        "score_id",
        score_before.alias("score_before"),
    )


def _union_with_logged_updates(
    new_updates: DataFrame, update_log: DataFrame, skew: GroupSkew
) -> DataFrame:
    """Union new and logged updates, each with the ``stored_score`` as of its entry time.

    For a late-arriving entry, that is the ``score_before`` of the next logged entry.
    """
    violation = F.when(~F.col("outcome").isin(APPLIED_UPDATES), F.col("outcome"))
    update_log = update_log.withColumns({"fault": violation, "new": F.lit(False)}).drop(
        "outcome"
    )
    combined = with_window_columns(
        new_updates.unionByName(update_log, allowMissingColumns=True),
        SCORE_KEY,
        [F.desc(name) for name in ENTRY_ORDER],
        skew,
        found_next=previous_value(F.col("score_before")),
    )
    as_of_score = F.coalesce("score_before", "found_next", "stored_score")
    return combined.withColumn("stored_score", as_of_score).drop(
        "score_before", "found_next"
    )


def validate_in_order(entries: DataFrame, book: Book) -> DataFrame:
    """Return each entry's ``outcome`` when inserts and updates are processed as one sequence.

    An insert requires its score to be absent and an update requires it to exist. Both can be
    derived from the stored scores and the first valid insert, so no replay is needed.
    """
    pruned_book = prune_book(book, entries)
    checked = check_entry_rules(entries.distinct(), pruned_book)
    checked = materialize(
        flag_matches(checked, pruned_book.scores.select(*SCORE_KEY), "is_scored")
    )
    first_inserts = (
        select_valid_entries(checked.filter("kind = 'insert' AND NOT is_scored"))
        .groupBy(*SCORE_KEY)
        .agg(F.min(_entry_order()).alias("created"))
    )
    is_insert = F.col("kind") == "insert"
    outcome = (
        F.when(~F.col("kind").isin("insert", "update"), "unknown_kind")
        .when(F.isnotnull("fault"), F.col("fault"))
        .when(is_insert & ~_entry_order().eqNullSafe(F.col("created")), "duplicate_key")
        .when(F.col("is_scored") | (_entry_order() >= F.col("created")), "accepted")
        .otherwise("no_such_score")
    )
    needs_lookup = F.isnull("fault") & ~F.col("is_scored")
    enriched = join_summary(
        checked.filter(needs_lookup), first_inserts, SCORE_KEY, "left"
    )
    enriched = enriched.unionByName(
        checked.filter(~needs_lookup), allowMissingColumns=True
    )
    return enriched.select(*entries.columns, outcome.alias("outcome"))


def resolve_score_changes(
    latest_entries: DataFrame, scores_with_lineage: DataFrame
) -> DataFrame:
    """Convert entries to score rows marked ``inserted`` (null id), ``changed`` or ``unchanged``.

    An entry is dropped unless it is newer than the one that set the stored value, so late and
    duplicate deliveries are safe.
    """
    stored = scores_with_lineage.select(
        *SCORE_KEY,
        "score_id",
        F.col("score").alias("stored_score"),
        _entry_order().alias("set_by"),
    )
    status = (
        F.when(F.isnull("score_id"), "inserted")
        .when(F.col("score") != F.col("stored_score"), "changed")
        .otherwise("unchanged")
    )
    return (
        latest_entries.drop("score_id")
        .join(stored, SCORE_KEY, "left")
        .filter(F.isnull("set_by.entry_id") | (_entry_order() > F.col("set_by")))
        .select(*SCORES.columns, *ENTRY_ORDER, status.alias("status"))
    )


def build_score_upserts(
    latest_entries: DataFrame, scores_with_lineage: DataFrame, ids: DataFrame
) -> DataFrame:
    """Run ``resolve_score_changes`` and assign new rows ids after the max ``score_id`` in ``ids``."""
    return assign_missing_ids(
        resolve_score_changes(latest_entries, scores_with_lineage),
        "entry_id",
        ids,
        "score_id",
    )


def score_history(entries: DataFrame, book: Book) -> DataFrame:
    """Return every version of each score with its validity interval (SCD Type 2).

    Window functions run only over the entries. The much larger stored table is only joined.
    """
    skew = GroupSkew.count(entries, *SCORE_KEY)
    valid_entries = deduplicate_deliveries(
        select_valid_entries(check_entry_rules(entries, book)), "entry_id"
    )
    ordered = with_window_columns(
        valid_entries.join(_select_stored_scores(book), SCORE_KEY, "left"),
        SCORE_KEY,
        ENTRY_ORDER,
        skew,
        last_entered=previous_value(F.col("score")),
    )
    changes = ordered.filter(
        ~F.col("score").eqNullSafe(F.coalesce("last_entered", "stored_score"))
    )
    versions = materialize(
        with_window_columns(
            changes.select(*SCORE_KEY, *ENTRY_ORDER, "score", "score_id"),
            SCORE_KEY,
            ENTRY_ORDER,
            skew,
            change_no=position(),
            valid_to=next_value(F.col("entered_at")),
        )
    )

    first_changes = versions.filter("change_no = 1").select(
        *SCORE_KEY, F.col("entered_at").alias("valid_to")
    )
    stored_versions = book.scores.join(first_changes, SCORE_KEY, "left").select(
        *SCORE_KEY, F.lit(1).alias("version_no"), "score", "valid_to"
    )
    entry_versions = versions.select(
        *SCORE_KEY,
        (F.col("change_no") + F.isnotnull("score_id").cast("int")).alias("version_no"),
        "score",
        "entry_id",
        F.col("entered_at").alias("valid_from"),
        "valid_to",
    )
    return entry_versions.unionByName(stored_versions, allowMissingColumns=True)
