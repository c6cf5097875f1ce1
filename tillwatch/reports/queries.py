"""Reports over the input tables in a data directory. Alert reports label the posted transactions first."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.reports import alerts, spending, worklists
from tillwatch.rules.labels import with_labels
from tillwatch.sources.inputs import ACCOUNTS, POSTED, REVIEWS


def label_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelling control totals: row count, distinct id count and amount per month and label pair."""
    return alerts.label_totals(with_labels(POSTED.read(spark, data_dir)))


def flag_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the transaction count, rate and total amount per month and fraud or monitoring label."""
    return alerts.flag_rates(with_labels(POSTED.read(spark, data_dir)))


def fraud_exposure_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fraud counts and amounts by month, country and channel, with all subtotals for dashboards."""
    return alerts.exposure_cube(with_labels(POSTED.read(spark, data_dir)))


def merchant_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each merchant's fraud alert rate with the overall rate."""
    return alerts.merchant_fraud_rates(with_labels(POSTED.read(spark, data_dir)))


def account_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top 20 accounts by fraud alert count, with their rank in the previous month."""
    return worklists.riskiest_accounts(with_labels(POSTED.read(spark, data_dir)))


def alert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each account's alerts into cases, using a 45-minute inactivity gap."""
    return worklists.alert_cases(with_labels(POSTED.read(spark, data_dir)))


def review_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the review status of each month's fraud alerts and the amount awaiting a decision."""
    return worklists.review_backlog(
        with_labels(POSTED.read(spark, data_dir)), REVIEWS.read(spark, data_dir)
    )


def review_sample_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted audit sample of 25 transactions per month and fraud type, including unlabelled ones."""
    return worklists.stratified_sample(with_labels(POSTED.read(spark, data_dir)))


def spend_location_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly transactions by location: home city, other domestic and foreign."""
    return spending.location_breakdown(
        POSTED.read(spark, data_dir), ACCOUNTS.read(spark, data_dir)
    )


def time_band_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly transactions by time band: night, day and the remaining hours."""
    return spending.time_band_mix(POSTED.read(spark, data_dir))
