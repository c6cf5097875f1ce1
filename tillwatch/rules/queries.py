"""Rule analysis queries over the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.rules import blocking, context, labels, tuning
from tillwatch.sources.inputs import POSTED, REVIEWS


def neighbour_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with the previous and next ones in its account and month, and the gaps in minutes."""
    return context.neighbour_gaps(POSTED.read(spark, data_dir))


def trailing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with the three counts used by the rolling count rules."""
    return context.trailing_counts(POSTED.read(spark, data_dir))


def rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rule that each transaction matches, with the supporting evidence."""
    return labels.rule_hits(POSTED.read(spark, data_dir))


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each pair of rules matches the same transaction, to identify redundant rules."""
    return tuning.rule_overlap(POSTED.read(spark, data_dir))


def rule_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's precision and recall on transactions with a closed review."""
    return tuning.rule_precision_recall(
        POSTED.read(spark, data_dir), REVIEWS.read(spark, data_dir)
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the alert volume of the rolling count rules for different window lengths and minimum counts."""
    return tuning.threshold_sweep(POSTED.read(spark, data_dir))


def month_boundary_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose labels differ between per-month and full-history evaluation."""
    return tuning.month_boundary_misses(POSTED.read(spark, data_dir))


def card_block_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the confirmed fraud and legitimate spending that a one-day account block after a fraud alert would stop."""
    return blocking.backtest_blocking(
        POSTED.read(spark, data_dir), REVIEWS.read(spark, data_dir)
    )
