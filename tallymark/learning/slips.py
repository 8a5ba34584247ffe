"""Detect score entries that pass validation but are likely data entry errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymark.book import Book
from tallymark.functions.amounts import to_cents, from_cents, int_div
from tallymark.learning.baseline import Baseline
from tallymark.model import POINTS
from tallymark.operators.entries import check_entry_rules, select_valid_entries
from tallymark.operators.skew import deduplicate_deliveries, join_summary

# Floor on the standard deviation, as a ratio, even for students whose scores are all identical.
MIN_SPREAD = 0.02
# A correction is plausible if it is within this many standard deviations of the expected score.
MAX_EXPLAINED_Z_SCORE = 2.0
# Scores use quarter-point steps, so ten times an entered value is only accurate to five steps.
MARKING_STEP_CENTS = 25
# Zeros are not flagged if the student's or the assignment's zero rate reaches this threshold.
HABITUAL_ZERO_RATE = 0.05
# Prior weight of the global zero rate, as a pseudo-count of scores.
ZERO_RATE_PRIOR = 20


def _z_score(cents: Column) -> Column:
    """Return the signed distance from the expected score, in standard deviations."""
    stddev = F.greatest("spread", F.lit(MIN_SPREAD))
    return (cents / to_cents("max_points") - F.col("expected")) / stddev


def _candidate_corrections(score_cents: Column) -> dict[str, tuple[Column, int]]:
    """Map each error type to its corrected score and margin of error, both in cents."""
    tens = int_div(score_cents, 1000) % 10
    ones = int_div(score_cents, 100) % 10
    expected_tens = F.round(F.col("expected") * to_cents("max_points") / 1000).cast(
        "bigint"
    )
    is_tens_dropped = (score_cents == 0) & expected_tens.between(1, 9)
    return {
        "tens_dropped": (F.when(is_tens_dropped, expected_tens * 1000), 0),
        "digit_dropped": (score_cents * 10, 5 * MARKING_STEP_CENTS),
        "digit_added": (int_div(score_cents, 10), 0),
        "digits_swapped": (
            F.when(score_cents >= 1000, score_cents + (ones - tens) * 900),
            0,
        ),
    }


def _most_likely_error(score_cents: Column) -> Column:
    """Return the error whose correction best fits the expected score, or null if none fits."""
    max_cents, candidates = to_cents("max_points"), []
    for error_type, (value, margin) in _candidate_corrections(score_cents).items():
        distance = F.greatest(_z_score(value - margin), -_z_score(value + margin))
        corrected = F.least(value, max_cents).alias("intended")
        candidate = F.struct(
            distance.alias("miss"), F.lit(error_type).alias("slip"), corrected
        )
        candidates.append(
            F.when(
                (value - margin <= max_cents) & (distance <= MAX_EXPLAINED_Z_SCORE),
                candidate,
            )
        )
    return F.least(*candidates)


def _with_zero_rate(df: DataFrame, scores: DataFrame) -> DataFrame:
    """Add ``zero_rate``: the higher of the student's and the assignment's smoothed zero rates."""
    is_zero = (F.col("score") == 0).cast("double")
    global_rate = scores.select(F.zeroifnull(F.avg(is_zero))).scalar()
    result_df = df.withColumn("zero_rate", F.lit(0.0))
    for key in ("student_id", "assignment_id"):
        stats = scores.groupBy(key).agg(
            F.sum(is_zero).alias("zeros"), F.count("*").alias("scored")
        )
        smoothed_zeros = F.zeroifnull("zeros") + global_rate * ZERO_RATE_PRIOR
        rate = F.greatest(
            "zero_rate", smoothed_zeros / (F.zeroifnull("scored") + ZERO_RATE_PRIOR)
        )
        joined_df = join_summary(result_df, stats, key, "left")
        result_df = joined_df.select(*df.columns, rate.alias("zero_rate"))
    return result_df


def find_suspicious_entries(
    entries: DataFrame, book: Book, threshold: float
) -> DataFrame:
    """Return valid entries at least ``threshold`` standard deviations from their expected score.

    A two-part model is fitted to the stored scores: zero rates per student and assignment, and a
    baseline for non-zero scores. An entered 0 is compared with the baseline like any other score,
    unless a high zero rate explains it.
    """
    valid_df = select_valid_entries(check_entry_rules(entries, book)).select(
        "entry_id", "assignment_id", "student_id", "score"
    )
    nonzero_model = Baseline.fit(book.scores.filter("score <> 0"), book.assignments)
    score_cents = to_cents("score")
    is_expected_zero = (score_cents == 0) & (F.col("zero_rate") >= HABITUAL_ZERO_RATE)
    outliers = (
        nonzero_model.expect(valid_df)
        .withColumn("deviation", _z_score(score_cents))
        .filter(F.abs("deviation") >= threshold)
    )
    flagged_df = (
        _with_zero_rate(outliers, book.scores)
        .filter(~is_expected_zero)
        .withColumn("best", _most_likely_error(score_cents))
        .select(
            *valid_df.columns,
            (F.col("expected") * F.col("max_points"))
            .cast(POINTS)
            .alias("expected_score"),
            F.round("deviation", 3).alias("deviation"),
            F.coalesce("best.slip", F.lit("unexplained")).alias("likely_slip"),
            from_cents(F.col("best.intended"), POINTS).alias("suggested_score"),
        )
    )
    return deduplicate_deliveries(flagged_df, "entry_id")
