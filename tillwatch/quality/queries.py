"""Data quality queries over the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwatch.cleansing.standardise import cleanse
from tillwatch.quality import arrivals
from tillwatch.quality.coverage import compute_month_coverage
from tillwatch.quality.currencies import find_currency_mismatches
from tillwatch.quality.drift import compute_monthly_drift
from tillwatch.quality.profile import find_duplicate_keys, profile_text_columns
from tillwatch.quality.reconciliation import reconcile_layers
from tillwatch.rules.labels import RULE_INPUT_COLUMNS, with_labels
from tillwatch.session import checkpoint
from tillwatch.sources.inputs import CURRENCIES, INTAKE, POSTED, RAW


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw feed's text columns per delivery month to show how much cleansing they need."""
    return profile_text_columns(RAW.read(spark, data_dir))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate transaction ids and account numbers, distinguishing exact duplicates from conflicts."""
    duplicate_ids = find_duplicate_keys(
        RAW.read(spark, data_dir), "transaction_id", ignoring=["landed_at"]
    )
    duplicate_accounts = find_duplicate_keys(
        INTAKE.read(spark, data_dir), "account_number", ignoring=["intake_id"]
    )
    return duplicate_ids.select(lit(RAW.name).alias("source_table"), "*").union(
        duplicate_accounts.select(lit(INTAKE.name), "*")
    )


def month_coverage_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage against a full calendar to reveal missing months and days."""
    return compute_month_coverage(POSTED.read(spark, data_dir))


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly arrival latency, including how many days after month end the last transaction landed."""
    return arrivals.arrival_delays(POSTED.read(spark, data_dir))


def currency_derivation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose stated currency is missing or differs from their country's currency."""
    return find_currency_mismatches(
        POSTED.read(spark, data_dir), CURRENCIES.read(spark, data_dir)
    )


def monthly_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feature's monthly distribution drift against all earlier months."""
    return compute_monthly_drift(POSTED.read(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse and label the raw feed, then report counts and amounts by layer. Fails if a month does not reconcile."""
    raw = RAW.read(spark, data_dir)
    silver = checkpoint(cleanse(raw).select(*RULE_INPUT_COLUMNS, "year_month"))
    return reconcile_layers(raw, silver, with_labels(silver))
