"""Fraud scoring model, trained on analyst review labels to prioritise transactions for review."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    count_if,
    exp,
    floor,
    lit,
    make_dt_interval,
)

from tillwatch.models.signals import DEFAULT_CUTOFF, SIGNALS, signal, start_of_day
from tillwatch.rules.context import Scope, with_context
from tillwatch.rules.rulebook import DEFAULT_THRESHOLDS
from tillwatch.rules.tuning import get_closed_reviews
from tillwatch.session import checkpoint

# Interaction features, which a linear model cannot learn from the individual signals.
COMBINED_SIGNALS = (
    "txn_type = 'Payment' AND amount >= 500",
    "txn_type = 'Payment' AND amount <= 15 AND upper(transaction_mode) = 'ONLINE'",
    "status = 'DECLINED' AND recent_foreign >= 1",
    "hour(txn_time) <= 5 AND amount >= 200",
)
FEATURES = SIGNALS + COMBINED_SIGNALS

SCORE_BUCKETS = 10_000


def train_fraud_model(
    transactions: DataFrame, reviews: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> LogisticRegressionModel:
    """Fit a logistic regression to the review labels of transactions before ``cutoff``."""
    training_features = _with_features(
        transactions.filter(col("txn_time") < start_of_day(cutoff))
    )
    examples = training_features.join(
        get_closed_reviews(reviews), "transaction_id"
    ).select("signals", col("confirmed_fraud").cast("double").alias("label"))
    # One all-false example per class acts as a weak prior and keeps the fit defined when a class is absent.
    prior = transactions.sparkSession.range(2, numPartitions=1).select(
        array_repeat(lit(False), len(FEATURES)), col("id").cast("double")
    )
    # Signals are few and binary, so fit on distinct patterns weighted by count instead of on every example.
    patterns = checkpoint(examples.union(prior).groupBy("signals", "label").count())
    vectors = patterns.withColumn(
        "features", array_to_vector(col("signals").cast("array<double>"))
    )
    return LogisticRegression(weightCol="count", regParam=0.005, tol=1e-5).fit(vectors)


def score_transactions(
    model: LogisticRegressionModel,
    transactions: DataFrame,
    start_date: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Compute a ``fraud_score`` between 0 and 1 for every transaction on or after ``start_date``."""
    context_start = start_of_day(start_date) - make_dt_interval(
        secs=lit(DEFAULT_THRESHOLDS.seconds_back)
    )
    txn_time = col("txn_time")
    signals = col("signals")
    features = _with_features(transactions.filter(txn_time >= context_start)).filter(
        txn_time >= start_of_day(start_date)
    )
    # Scoring with a column expression runs in whole-stage codegen and avoids allocating a vector per row.
    terms = [
        signals[index].cast("double") * float(weight)
        for index, weight in enumerate(model.coefficients)
    ]
    score = 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    return features.select(
        "transaction_id", "account_number", "txn_time", score.alias("fraud_score")
    )


def area_under_roc(scored: DataFrame, reviews: DataFrame) -> float | None:
    """Return the ROC AUC over closed reviews, counting ties as half, or None if either class is absent.

    Scores are compared exactly. They are ranked in parallel within ``SCORE_BUCKETS`` buckets, and only the
    per-bucket totals are collected to the driver.
    """
    is_fraud = col("confirmed_fraud")
    by_score = (
        scored.join(get_closed_reviews(reviews), "transaction_id")
        .groupBy(
            "fraud_score", floor(col("fraud_score") * SCORE_BUCKETS).alias("range")
        )
        .agg(count_if(is_fraud).alias("frauds"), count_if(~is_fraud).alias("cleared"))
    )
    bucket_negatives_below = (
        F.sum("cleared").over(Window.partitionBy("range").orderBy("fraud_score"))
        - col("cleared") / 2
    )
    buckets = (
        by_score.withColumn("wins", col("frauds") * bucket_negatives_below)
        .groupBy("range")
        .sum("frauds", "cleared", "wins")
    )
    concordant_pairs = total_positives = negatives_below = 0
    for _, positives, negatives, bucket_concordant_pairs in sorted(buckets.collect()):
        concordant_pairs += bucket_concordant_pairs + positives * negatives_below
        total_positives += positives
        negatives_below += negatives
    return (
        concordant_pairs / (total_positives * negatives_below)
        if total_positives and negatives_below
        else None
    )


def _with_features(transactions: DataFrame) -> DataFrame:
    return with_context(transactions, scope=Scope.HISTORY).select(
        "transaction_id",
        "account_number",
        "txn_time",
        array(*map(signal, FEATURES)).alias("signals"),
    )
