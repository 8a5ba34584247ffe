"""Cluster students with k-means on mean score, score variability and missing assignment rate."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymark.book import Book
from tallymark.concurrency import map_concurrently
from tallymark.functions.ratios import score_ratio
from tallymark.operators.grading import GRADE_KEY, join_scores_to_assignments
from tallymark.operators.skew import join_summary
from tallymark.sources.scratch import materialize

FEATURES = ["mean_percent", "spread_percent", "missing_share"]
MIN_SCORES = 5
# Features with a standard deviation below this are constant apart from rounding noise.
MIN_VARIATION = 1e-9
# k-means can converge to a poor local optimum, so keep the best model across several seeds.
SEEDS = (1, 2, 3)


def build_student_profiles(book: Book) -> DataFrame:
    """Compute ``FEATURES`` for each student with enough scores in their enrolled courses."""
    percent = score_ratio() * 100
    score_stats = (
        join_scores_to_assignments(book)
        .join(book.enrollments, GRADE_KEY, "left_semi")
        .groupBy("student_id")
        .agg(
            F.count("*").alias("scored"),
            F.avg(percent).alias("mean_percent"),
            F.stddev_pop(percent).alias("spread_percent"),
        )
        .filter(F.col("scored") >= MIN_SCORES)
    )
    assignment_counts = book.assignments.groupBy("course_id").agg(
        F.count("*").alias("work")
    )
    workloads = (
        join_summary(book.enrollments, assignment_counts, "course_id")
        .groupBy("student_id")
        .agg(F.sum("work").alias("work"))
    )
    missing_rate = (F.col("work") - F.col("scored")) / F.col("work")
    profiles = score_stats.join(workloads, "student_id").withColumn(
        "missing_share", missing_rate
    )
    return profiles.select("student_id", *FEATURES)


def segment(profiles: DataFrame, k: int) -> DataFrame:
    """Cluster on standardized features, adding ``segment`` from 0 (highest mean) to ``k - 1``."""
    profiles = materialize(profiles)
    means, stddevs = profiles.agg(
        F.array(*map(F.avg, FEATURES)), F.array(*map(F.stddev_pop, FEATURES))
    ).first()
    scaled_features = [
        (F.col(name) - mean) / stddev
        for name, mean, stddev in zip(FEATURES, means, stddevs)
        if stddev is not None and stddev > MIN_VARIATION
    ]
    if not scaled_features:
        return profiles.withColumn("segment", F.lit(0))

    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    estimators = [KMeans(k=k, seed=seed, maxIter=60, tol=0.01) for seed in SEEDS]
    models = map_concurrently(
        features_df.sparkSession, lambda km: km.fit(features_df), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centers = [tuple(center) for center in best_model.clusterCenters()]
    segment_ids = F.lit(
        [sorted(centers, reverse=True).index(center) for center in centers]
    )
    segment_id = F.get(segment_ids, F.col("prediction"))
    return best_model.transform(features_df).select(
        *profiles.columns, segment_id.alias("segment")
    )
