"""Train and apply the models on the input tables in a data directory. Held-out metrics are logged and stored."""

import logging

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from tillwatch.models import anomalies, categories, fraud_score, segments, volumes
from tillwatch.models.rule_discovery import discover_rules
from tillwatch.operators.literals import create_literal_table
from tillwatch.schemas import DOUBLE, STRING, schema
from tillwatch.session import checkpoint
from tillwatch.sources.inputs import POSTED, REVIEWS
from tillwatch.sources.warehouse import TableSpec, Warehouse

log = logging.getLogger(__name__)

MODEL_METRICS = TableSpec(
    "model_metrics", schema(metric=STRING, value=DOUBLE), rebalance=False
)


def fraud_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on reviewed transactions before October 2024, save the model, and score all later transactions."""
    posted = POSTED.read(spark, data_dir)
    reviews = REVIEWS.read(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "fraud_model")
    model_path = warehouse.path("models", "fraud_score")
    fraud_score.train_fraud_model(posted, reviews).save(model_path)

    scored = checkpoint(
        fraud_score.score_transactions(LogisticRegressionModel.load(model_path), posted)
    )
    _record_metric(
        warehouse,
        "fraud score area under ROC",
        fraud_score.area_under_roc(scored, reviews),
    )
    return scored


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score for each transaction, to detect activity that no rule covers."""
    return anomalies.compute_anomaly_scores(POSTED.read(spark, data_dir))


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into five behaviour segments, and store the scaling parameters and centroids."""
    profiles = checkpoint(
        segments.build_behaviour_profiles(POSTED.read(spark, data_dir))
    )
    segment_features = segments.fit_segments(profiles)
    segments.store_segments(Warehouse.scratch(spark, "segments"), segment_features)
    return segments.with_segment(profiles, segment_features)


def category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on rows before October 2024, and predict categories for later and uncategorised rows."""
    predictions = categories.predict_categories(POSTED.read(spark, data_dir))
    _record_metric(
        Warehouse.scratch(spark, "categories"),
        "category accuracy",
        categories.held_out_accuracy(predictions),
    )
    return predictions


def daily_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the last four weeks, returning actual and forecast daily counts per channel."""
    return volumes.backtest_volumes(POSTED.read(spark, data_dir))


def rule_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn short rules for confirmed fraud that the existing rules miss, and evaluate them on later data."""
    return discover_rules(POSTED.read(spark, data_dir), REVIEWS.read(spark, data_dir))


def _record_metric(warehouse: Warehouse, metric: str, value: float | None) -> None:
    table = warehouse.table(MODEL_METRICS)
    table.append(
        create_literal_table(warehouse.spark, [(metric, value)], MODEL_METRICS.schema)
    )
    log.info("Held-out %s: %s (stored in %s).", metric, value, table.name)
