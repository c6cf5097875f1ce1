"""Account queries over the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.accounts import activity, enrichment, master, sampling
from tillwatch.sources.inputs import ACCOUNTS, CITIES, INTAKE, POSTED
from tillwatch.sources.warehouse import Warehouse


def account_master_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the account master from the first valid candidate for each account number."""
    return master.write_master(
        Warehouse.scratch(spark, "master"),
        master.build_master(INTAKE.read(spark, data_dir)),
    )


def account_master_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the ten lowest-numbered accounts of the master built from the intake, without writing it."""
    return master.preview_accounts(master.build_master(INTAKE.read(spark, data_dir)))


def account_master_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the account pool as the master, upsert the intake into it, and return each account's outcome."""
    warehouse = Warehouse.scratch(spark, "upsert")
    master.write_master(warehouse, ACCOUNTS.read(spark, data_dir))
    return master.upsert_master(warehouse, INTAKE.read(spark, data_dir))


def account_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate accounts with a missing required field or an out-of-range balance or weight."""
    return master.find_range_violations(INTAKE.read(spark, data_dir))


def account_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every transaction with its account's balance, weight and home city from the master."""
    transactions = POSTED.read(spark, data_dir).select(
        "transaction_id", "account_number", "txn_time", "amount"
    )
    return enrichment.with_account_attributes(
        transactions, ACCOUNTS.read(spark, data_dir)
    )


def home_city_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all known and external accounts, backfilling missing home cities deterministically from the city list."""
    return enrichment.backfill_home_cities(
        ACCOUNTS.read(spark, data_dir),
        POSTED.read(spark, data_dir),
        CITIES.read(spark, data_dir),
    )


def account_usage_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each account's expected share of transactions, based on its weight, with its observed share."""
    return activity.compute_usage_shares(
        ACCOUNTS.read(spark, data_dir), POSTED.read(spark, data_dir)
    )


def known_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for master accounts that have transactions."""
    return activity.known_accounts(
        POSTED.read(spark, data_dir), ACCOUNTS.read(spark, data_dir)
    )


def external_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for accounts that have transactions but are missing from the master."""
    return activity.external_accounts(
        POSTED.read(spark, data_dir), ACCOUNTS.read(spark, data_dir)
    )


def pool_account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, idle, new and lapsed master accounts per month."""
    return activity.summarise_monthly_activity(
        ACCOUNTS.read(spark, data_dir), POSTED.read(spark, data_dir)
    )


def activity_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise account counts, balances and transaction activity for the heavy and light usage tiers."""
    return activity.activity_tiers(
        ACCOUNTS.read(spark, data_dir), POSTED.read(spark, data_dir)
    )


def weighted_account_draw(
    spark: SparkSession, data_dir: str, draws_per_account: int = 20, seed: int = 42
) -> DataFrame:
    """Sample accounts with replacement, with probability proportional to usage weight."""
    accounts = ACCOUNTS.read(spark, data_dir)
    return sampling.sample_accounts(
        accounts, draws_per_account * accounts.count(), seed
    )
