"""Grading quality checks: item discrimination, outlier detection and moderation sampling."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymark import settings
from tallymark.book import Book
from tallymark.functions.amounts import to_cents
from tallymark.functions.ratios import score_ratio
from tallymark.operators.grading import (
    GRADE_KEY,
    join_scores_to_assignments,
    with_student_window_columns,
)
from tallymark.operators.ordering import preceding_frame, group_size, group_total, whole
from tallymark.operators.skew import find_skewed_groups, join_summary
from tallymark.sources.scratch import materialize

MIN_PAIRS = 3
MIN_SPREAD = 1e-6
MIN_SCORES_FOR_OUTLIERS = 10
IQR_MULTIPLIER = 1.5


def assignment_discrimination(book: Book) -> DataFrame:
    """Correlate each assignment's score ratios with its students' mean on the rest of the course."""
    ratios = join_scores_to_assignments(book).select(
        *GRADE_KEY, "assignment_id", score_ratio().alias("own")
    )
    item_stddev = F.stddev_pop("own")
    rest_stddev = F.stddev_pop("others")
    correlation = F.try_divide(F.covar_pop("own", "others"), item_stddev * rest_stddev)
    is_measurable = (F.count("*") >= MIN_PAIRS) & (
        F.least(item_stddev, rest_stddev) >= MIN_SPREAD
    )
    return (
        with_student_window_columns(
            ratios, book, total=group_total(F.col("own")), scored=group_size()
        )
        .filter("scored > 1")
        .withColumn("others", (F.col("total") - F.col("own")) / (F.col("scored") - 1))
        .groupBy("assignment_id", "course_id")
        .agg(
            F.count("*").alias("pairs"),
            F.when(is_measurable, F.round(correlation, 6)).alias("discrimination"),
        )
    )


def score_outliers(scores: DataFrame) -> DataFrame:
    """Return the scores outside Tukey's fences for their assignment.

    With scores in integer hundredths, quartiles and fences are multiples of 1/8 and are exact as
    doubles. The percentile uses partial aggregation, keeping one count per distinct score.
    """
    score_cents = to_cents("score")
    quartiles = F.percentile(score_cents, [0.25, 0.75])
    assignment_quartiles = (
        scores.groupBy("assignment_id")
        .agg(
            F.count("*").alias("scored"),
            quartiles[0].alias("lower"),
            quartiles[1].alias("upper"),
        )
        .filter(F.col("scored") >= MIN_SCORES_FOR_OUTLIERS)
    )
    q1, q3 = F.col("lower"), F.col("upper")
    margin = (q3 - q1) * IQR_MULTIPLIER
    side = F.when(score_cents < q1 - margin, "low").when(
        score_cents > q3 + margin, "high"
    )

    def to_points(quartile: Column) -> Column:
        return (quartile.cast("decimal(9,2)") * F.lit(Decimal("0.01"))).cast(
            "decimal(9,4)"
        )

    return (
        join_summary(scores, assignment_quartiles, "assignment_id")
        .filter(side.isNotNull())
        .select(
            "score_id",
            "assignment_id",
            "student_id",
            "score",
            to_points(q1).alias("lower_quartile"),
            to_points(q3).alias("upper_quartile"),
            side.alias("side"),
        )
    )


def sample_for_moderation(scores: DataFrame, one_in_n: int, seed: int) -> DataFrame:
    """Sample exactly ``ceil(count / one_in_n)`` scores per assignment, using a hash of the id.

    The scores with the lowest hashes are selected. A skewed assignment's hash range is split into
    buckets that are ranked separately, and buckets beyond its sample size are never sorted.
    """
    max_rows = settings.max_group_rows(scores.sparkSession)
    skewed_groups = materialize(find_skewed_groups(scores, ["assignment_id"], max_rows))
    normalized_hash = F.shiftrightunsigned(
        F.xxhash64("score_id", F.lit(seed)), 11
    ) / float(2**53)
    bucket = F.floor(normalized_hash * F.ceil(F.zeroifnull("group_rows") / max_rows))
    bucket_key = ["assignment_id", "stripe"]
    with_group_sizes = scores.join(skewed_groups, "assignment_id", "left")
    bucketed = with_group_sizes.withColumn("stripe", bucket).repartition(*bucket_key)

    preceding_buckets = preceding_frame(
        Window.partitionBy("assignment_id").orderBy("stripe")
    )
    offsets = (
        bucketed.filter(F.isnotnull("group_rows"))
        .groupBy(*bucket_key)
        .agg(F.count("*").alias("size"))
        .select(*bucket_key, F.sum("size").over(preceding_buckets).alias("offset"))
    )
    bucket_window = Window.partitionBy(*bucket_key).orderBy("ticket", "score_id")
    score_count = F.coalesce("group_rows", F.count("*").over(whole(bucket_window)))
    return (
        bucketed.join(offsets, bucket_key, "left")
        .filter(F.isnull("offset") | (F.col("offset") * one_in_n < F.col("group_rows")))
        .withColumn("ticket", normalized_hash)
        .withColumns(
            {"place": F.row_number().over(bucket_window), "score_count": score_count}
        )
        .withColumn("draw_no", F.zeroifnull("offset") + F.col("place"))
        .filter((F.col("draw_no") - 1) * one_in_n < F.col("score_count"))
        .select(
            "assignment_id", "draw_no", "score_count", "score_id", "student_id", "score"
        )
    )
