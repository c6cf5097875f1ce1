"""Approximate distinct account counts using HyperLogLog sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
)
from pyspark.sql.types import BinaryType

from tillwatch.functions.text import ALL, upper_or_missing
from tillwatch.functions.times import date_of, year_month
from tillwatch.functions.transactions import has_account_and_time, is_declined
from tillwatch.schemas import DATE, LONG, schema
from tillwatch.sources.warehouse import TableSpec

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8 percent.
HLL_LG_CONFIG_K = 14

DAILY_DECLINE_SKETCHES = TableSpec(
    "daily_decline_sketches",
    schema(txn_date=DATE, declines=LONG, accounts=BinaryType()),
)


def active_accounts(transactions: DataFrame) -> DataFrame:
    """Count transactions and estimate distinct accounts per country, by month and overall.

    The overall estimates are computed by merging the monthly sketches.
    """
    return (
        transactions.filter(has_account_and_time())
        .groupBy(
            year_month("txn_time").alias("month"),
            upper_or_missing("country").alias("country"),
        )
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("account_number", HLL_LG_CONFIG_K).alias("accounts"),
        )
        .withColumn("year_month", explode(array("month", lit(ALL))))
        .groupBy("year_month", "country")
        .agg(
            F.sum("rows").alias("txn_count"),
            _estimate_distinct_accounts().alias("approx_accounts"),
        )
    )


def daily_decline_sketches(transactions: DataFrame) -> DataFrame:
    """Return one row per date with the decline count and an HLL sketch of the accounts with declines."""
    return (
        transactions.filter(has_account_and_time() & is_declined())
        .groupBy(date_of("txn_time").alias("txn_date"))
        .agg(
            count("*").alias("declines"),
            hll_sketch_agg("account_number", HLL_LG_CONFIG_K).alias("accounts"),
        )
    )


def estimate_rolling_declined_accounts(
    daily_sketches: DataFrame, window_days: int = 30
) -> DataFrame:
    """Count declines and estimate distinct declined accounts over the ``window_days`` ending on each input date."""
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(window_days - 1)))
        )
        .groupBy(date_add("txn_date", col("age")).alias("txn_date"))
        .agg(
            F.sum("declines").alias(f"declines_{window_days}d"),
            _estimate_distinct_accounts().alias(f"approx_accounts_{window_days}d"),
            (F.min("age") == 0).alias("is_summarised"),
        )
        .filter("is_summarised")
        .drop("is_summarised")
    )


def _estimate_distinct_accounts() -> Column:
    return hll_sketch_estimate(hll_union_agg("accounts"))
