"""Approximate transaction amount quantiles for calibrating the amount thresholds."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, percentile_approx

from tillwatch.functions.text import fill_missing
from tillwatch.functions.times import year_month
from tillwatch.functions.transactions import has_time

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_amount_quantiles(
    transactions: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate amount quantiles per month and category, with a relative rank error of at most ``rank_error``."""
    estimates = percentile_approx(
        "amount", list(QUANTILES.values()), round(1 / rank_error)
    )
    return (
        transactions.filter(has_time() & col("amount").isNotNull())
        .groupBy(
            year_month("txn_time").alias("year_month"),
            fill_missing("category").alias("category"),
        )
        .agg(
            count("*").alias("txn_count"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)]
        )
    )
