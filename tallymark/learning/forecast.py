"""Mid-term forecasts of final grades, trained on earlier years.

An assignment is *early* if it is due in the first half of its course's due date range. Features
use only early scores, the course structure and the student's grades from earlier years, which
prevents leakage from scores later in the year.

The models learn a correction to a baseline projection of the early scores. A fixed ridge penalty
shrinks the correction towards zero, so the correction gains weight as the training set grows.
"""

from __future__ import annotations

import logging

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymark.book import Book
from tallymark.learning.baseline import capped_ratio
from tallymark.operators import grading
from tallymark.operators.grading import GRADE_KEY
from tallymark.operators.ordering import preceding_frame
from tallymark.operators.skew import join_summary
from tallymark.sources.scratch import materialize

FEATURES = [
    "projected_grade",
    "early_percent",
    "early_missing",
    "reachable_weight",
    "skipped_weight",
    "weight_at_stake",
    "past_form",
    "thin_evidence",
    "thin_projection",
]

# Assumed projection error in grade points, used to convert a projection to a failure risk.
PROJECTION_SPREAD = 6.0
RIDGE_STRENGTH = 10.0

_log = logging.getLogger(__name__)


def _build_course_plans(book: Book) -> tuple[DataFrame, DataFrame]:
    """Return graded assignments flagged with ``is_early``, and a per-course summary.

    The summary has each course's year, early assignment count and category weight totals.
    """
    date_ranges = book.assignments.groupBy("course_id").agg(
        F.min("due_date").alias("first_due"), F.max("due_date").alias("last_due")
    )
    is_early = F.datediff("due_date", "first_due") * 2 <= F.datediff(
        "last_due", "first_due"
    )
    flagged_df = join_summary(book.assignments, date_ranges, "course_id").select(
        *book.assignments.columns, is_early.eqNullSafe(True).alias("is_early")
    )
    assignments = grading.weighted_assignments(
        flagged_df, grading.category_weights(book)
    )
    weight = F.col("weight_cents") / 100
    summary = (
        assignments.groupBy("course_id", "category_id", "weight_cents")
        .agg(F.count_if("is_early").alias("early_work"))
        .groupBy("course_id")
        .agg(
            F.sum("early_work").alias("early_work"),
            F.sum(weight).alias("reachable_weight"),
            F.sum(F.when(F.col("early_work") > 0, weight)).alias("early_weight"),
        )
    )
    return assignments, summary.join(
        book.courses.select("course_id", "course_year"), "course_id"
    )


def _get_early_results(book: Book) -> DataFrame:
    """Return the actual grade, early score aggregates and course summary per student and course.

    Only pairs with at least one early score are included.
    """
    assignments, course_summary = _build_course_plans(book)
    early_ratio = F.when(F.col("is_early"), capped_ratio())
    category_stats = grading.category_totals(
        grading.partition_scores_by_student(book, assignments),
        "weight_cents",
        early_count=F.count(early_ratio),
        early_mean=F.avg(early_ratio),
    )
    weight = F.col("weight_cents") / 100
    student_stats = category_stats.groupBy(*GRADE_KEY).agg(
        grading.grade().alias("final_grade"),
        F.sum("early_count").alias("early_count"),
        F.sum(F.col("early_mean") * F.col("early_count")).alias("early_total"),
        F.sum(F.col("early_mean") * weight).alias("earned"),
        F.sum(F.when(F.col("early_count") > 0, weight)).alias("started_weight"),
    )
    return join_summary(
        student_stats.filter("early_count > 0"), course_summary, "course_id"
    )


def _with_past_grades(df: DataFrame) -> DataFrame:
    """Add the ``past_count`` and ``past_total`` of the student's grades in earlier years."""
    join_keys = ["student_id", "course_year"]
    yearly_totals = df.groupBy(*join_keys).agg(
        F.count("*").alias("past_count"), F.sum(_capped_grade()).alias("past_total")
    )
    window = preceding_frame(Window.partitionBy("student_id").orderBy("course_year"))
    sums = {
        name: F.zeroifnull(F.sum(name).over(window))
        for name in ("past_count", "past_total")
    }
    return df.join(yearly_totals.withColumns(sums), join_keys)


def _capped_grade() -> Column:
    """Return the final grade, capped at 100 so that outlier scores cannot distort the fit."""
    return F.least(F.col("final_grade").cast("double"), F.lit(100.0))


def build_midterm_features(book: Book) -> DataFrame:
    """Build ``FEATURES`` for each student and course with an early score.

    Rows also include ``course_year`` and the actual ``final_grade``.
    """
    early_mean = F.col("early_total") / F.col("early_count")
    unstarted_weight = F.col("reachable_weight") - F.col("started_weight")
    projected_grade = F.col("earned") + unstarted_weight * early_mean
    early_missing_rate = 1 - F.col("early_count") / F.col("early_work")
    past_grade_delta = F.col("past_total") - F.col("past_count") * early_mean * 100
    features = {
        "projected_grade": projected_grade,
        "early_percent": early_mean * 100,
        "early_missing": early_missing_rate,
        "skipped_weight": F.col("early_weight") - F.col("started_weight"),
        "weight_at_stake": unstarted_weight * early_missing_rate,
        "past_form": past_grade_delta / (F.col("past_count") + 2),
        "thin_evidence": 1 / F.col("early_count"),
        "thin_projection": projected_grade / F.col("early_count"),
    }
    features_df = _with_past_grades(materialize(_get_early_results(book))).withColumns(
        features
    )
    return features_df.select(*GRADE_KEY, "course_year", "final_grade", *FEATURES)


def _forecast(book: Book, family: str, label: Column, offset: Column) -> DataFrame:
    """Train on earlier years and return the latest year's rows with a ``prediction`` of ``label``.

    ``offset`` is the baseline projection: a grade, or log odds for the binomial family.
    """
    latest_year = F.lit(book.courses.agg(F.max("course_year")).first()[0])
    features_df = materialize(build_midterm_features(book)).withColumns(
        {"label": label.cast("double"), "offset": offset}
    )
    train_df = features_df.filter(F.col("course_year") < latest_year)
    latest_df = features_df.filter(F.col("course_year") == latest_year)

    count, label_range = train_df.agg(
        F.count("*"), F.max("label") - F.min("label")
    ).first()
    if not count or (family == "binomial" and not label_range):
        _log.warning(
            "Nothing can be fitted to %d past grades; forecasting by projection", count
        )
        fallback = 1 / (1 + F.exp(-offset)) if family == "binomial" else offset
        return latest_df.withColumn("prediction", fallback)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    regression = GeneralizedLinearRegression(
        family=family, offsetCol="offset", regParam=RIDGE_STRENGTH / count
    )
    return regression.fit(assembler.transform(train_df)).transform(
        assembler.transform(latest_df)
    )


def predict_final_grades(book: Book) -> DataFrame:
    """Return the latest year's actual grades and their least-squares predictions."""
    forecast = _forecast(book, "gaussian", _capped_grade(), F.col("projected_grade"))
    predicted = F.greatest("prediction", F.lit(0.0))
    return forecast.select(
        *GRADE_KEY, "final_grade", predicted.alias("predicted_grade")
    )


def predict_failure_risks(book: Book, pass_mark: int) -> DataFrame:
    """Return the ``failed`` flag and mid-term failure ``risk`` for the latest year's grades."""
    failed = F.col("final_grade") < pass_mark
    log_odds = (pass_mark - F.col("projected_grade")) / PROJECTION_SPREAD
    forecast = _forecast(book, "binomial", failed, log_odds)
    return forecast.select(
        *GRADE_KEY, failed.alias("failed"), F.col("prediction").alias("risk")
    )
