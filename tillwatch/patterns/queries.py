"""Queries that detect suspicious patterns in the input tables of a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.patterns import (
    card_testing,
    coverage,
    retries,
    spikes,
    splitting,
    streaks,
    travel,
)
from tillwatch.patterns.double_charges import find_repeated_payments
from tillwatch.rules.labels import with_labels
from tillwatch.sources.inputs import POSTED, TRANSFERS


def decline_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks of three or more consecutive declines, including the first two that the rule leaves unlabelled."""
    return streaks.decline_streaks(POSTED.read(spark, data_dir))


def decline_retry_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each decline with a successful retry for a smaller amount at the same merchant within ten minutes."""
    return retries.decline_retry_pairs(POSTED.read(spark, data_dir))


def impossible_travel_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each foreign transaction with the latest domestic one in the preceding 30 minutes, adjacent or not."""
    return travel.find_travel_legs(POSTED.read(spark, data_dir))


def card_testing_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all small online payments in a burst, including those that the velocity rule skips."""
    return card_testing.card_testing_bursts(POSTED.read(spark, data_dir))


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate payments posted under a different id within two minutes."""
    return find_repeated_payments(POSTED.read(spark, data_dir))


def amount_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spending transactions above five times the account's mean over the previous 30 days."""
    return spikes.find_amount_spikes(POSTED.read(spark, data_dir))


def split_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days on which an account paid one merchant at least the high-amount limit, in payments each below it."""
    return splitting.find_split_payments(POSTED.read(spark, data_dir))


def split_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days on which an account sent one payee at least the high-amount limit, in transfers each below it."""
    return splitting.find_split_transfers(TRANSFERS.read(spark, data_dir))


def pattern_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posted transactions that the rules label and miss for each of eight known fraud patterns."""
    return coverage.pattern_coverage(with_labels(POSTED.read(spark, data_dir)))
