"""Account activity metrics. Transactions are always aggregated per account before joining to the master."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    lit,
    median,
    try_divide,
    when,
    zeroifnull,
)

from tillwatch.accounts.master import HEAVY_USAGE_WEIGHT_RANGE, usage_weight
from tillwatch.functions.money import money_sum, sum_or_zero
from tillwatch.functions.times import shift_month, year_month
from tillwatch.functions.transactions import has_time, is_declined
from tillwatch.session import checkpoint


def compute_account_totals(transactions: DataFrame) -> DataFrame:
    """Return each account's transaction and decline counts, total amount across all statuses, and first and last timestamps."""
    return (
        transactions.filter(col("account_number").isNotNull())
        .groupBy("account_number")
        .agg(
            count("*").alias("txn_count"),
            count_if(is_declined()).alias("declined_count"),
            money_sum("amount").alias("amount_sum"),
            F.min("txn_time").alias("first_seen"),
            F.max("txn_time").alias("last_seen"),
        )
    )


def known_accounts(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return totals for accounts that have transactions and are in the master."""
    return compute_account_totals(transactions).join(
        accounts, "account_number", "left_semi"
    )


def external_accounts(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return totals for accounts that have transactions but are missing from the master."""
    return compute_account_totals(transactions).join(
        accounts, "account_number", "left_anti"
    )


def compute_usage_shares(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute each master account's share of the master's total usage weight and transaction count."""
    weighted = accounts.select(
        "account_number", usage_weight(accounts).alias("usage_weight")
    )
    account_totals = _with_totals(weighted, transactions)
    return account_totals.select(
        "account_number",
        "usage_weight",
        (col("usage_weight") / weighted.agg(F.sum("usage_weight")).scalar()).alias(
            "usage_share"
        ),
        "txn_count",
        try_divide("txn_count", account_totals.agg(F.sum("txn_count")).scalar()).alias(
            "observed_share"
        ),
    )


def activity_tiers(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Summarise account counts, balances and transaction activity for the heavy and light usage tiers.

    The exact median is cheap: Spark keeps a frequency per distinct value, and n rows allow at most sqrt(2n) distinct counts.
    """
    tier = when(
        usage_weight(accounts) >= HEAVY_USAGE_WEIGHT_RANGE[0], "heavy"
    ).otherwise("light")
    return (
        _with_totals(accounts, transactions)
        .groupBy(tier.alias("tier"))
        .agg(
            count("*").alias("account_count"),
            (money_sum("current_balance") / count("*")).alias("mean_balance"),
            F.sum("txn_count").alias("txn_count"),
            money_sum("amount_sum").alias("amount_sum"),
            median("txn_count").alias("median_txns"),
        )
    )


def summarise_monthly_activity(
    accounts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Count active, idle, new and lapsed master accounts for each month with transactions."""
    account_months = transactions.filter(has_time()).select(
        "account_number", year_month("txn_time").alias("year_month")
    )
    master_accounts = accounts.select("account_number", lit(True).alias("in_master"))
    last_active = lag("year_month").over(
        Window.partitionBy("account_number").orderBy("year_month")
    )
    transitions = (
        account_months.distinct()
        .join(master_accounts, "account_number", "left")
        .withColumn("last_active", last_active)
        .groupBy("year_month", "last_active")
        .agg(count("in_master").alias("accounts"))
    )

    def count_accounts_if(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("accounts")))

    monthly_counts = checkpoint(
        transitions.groupBy("year_month").agg(
            F.sum("accounts").alias("active_accounts"),
            count_accounts_if(col("last_active").isNull()).alias("new_accounts"),
            count_accounts_if(
                col("last_active") == shift_month("year_month", -1)
            ).alias("stayed"),
        )
    )
    previous_month_counts = monthly_counts.select(
        shift_month("year_month", 1).alias("year_month"),
        col("active_accounts").alias("active_before"),
    )
    return monthly_counts.join(previous_month_counts, "year_month", "left").select(
        "year_month",
        "active_accounts",
        (accounts.agg(count("*")).scalar() - col("active_accounts")).alias(
            "idle_accounts"
        ),
        "new_accounts",
        (zeroifnull("active_before") - col("stayed")).alias("lapsed_accounts"),
    )


def _with_totals(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    return accounts.join(
        compute_account_totals(transactions), "account_number", "left"
    ).fillna(0, ["txn_count"])
