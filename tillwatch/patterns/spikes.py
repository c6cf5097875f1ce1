"""Detect spending spikes relative to an account's recent baseline, which a fixed threshold misses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillwatch.functions.money import cents, from_cents
from tillwatch.functions.times import DAY, period_number
from tillwatch.functions.transactions import (
    SPENDING_TYPES,
    has_account_and_time,
    is_type,
)
from tillwatch.operators.joins import lookup_join
from tillwatch.session import checkpoint


def find_amount_spikes(
    transactions: DataFrame,
    baseline_days: int = 30,
    min_baseline_rows: int = 5,
    factor: int = 5,
) -> DataFrame:
    """Return spending transactions above ``factor`` times the account's mean over the previous ``baseline_days`` days.

    An account's rows for one day share a baseline, so the rolling window runs over daily totals. Only days whose
    largest amount is a spike are joined back to their transactions.
    """
    spending = transactions.filter(
        has_account_and_time() & is_type(*SPENDING_TYPES) & (col("amount") > 0)
    ).select(
        "transaction_id",
        "account_number",
        "amount",
        period_number("txn_time", DAY).alias("day"),
    )

    def is_spike(amount_column: str) -> Column:
        return cents(amount_column) * col("baseline_count") > factor * col(
            "baseline_cents"
        )

    baseline_window = (
        Window.partitionBy("account_number")
        .orderBy("day")
        .rangeBetween(-baseline_days, -1)
    )
    baseline_exprs = {
        "baseline_count": F.sum("rows").over(baseline_window),
        "baseline_cents": F.sum("cents").over(baseline_window),
    }
    spike_days = checkpoint(
        spending.groupBy("account_number", "day")
        .agg(
            count("*").alias("rows"),
            F.sum(cents("amount")).alias("cents"),
            F.max("amount").alias("largest"),
        )
        .withColumns(baseline_exprs)
        .filter((col("baseline_count") >= min_baseline_rows) & is_spike("largest"))
        .select("account_number", "day", *baseline_exprs)
    )
    baseline_mean = from_cents(col("baseline_cents") / col("baseline_count"))
    return (
        lookup_join(spending, spike_days, ["account_number", "day"], "inner")
        .filter(is_spike("amount"))
        .select(
            "transaction_id",
            "account_number",
            "amount",
            "baseline_count",
            baseline_mean.alias("baseline_mean"),
            (col("amount") / baseline_mean).alias("spike_ratio"),
        )
    )
