"""Bounded-memory approximate queries over the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.sketches import distinct_accounts
from tillwatch.sketches.heavy_hitters import find_heavy_hitters
from tillwatch.sketches.quantiles import estimate_amount_quantiles
from tillwatch.sources.inputs import POSTED, RAW
from tillwatch.sources.warehouse import Warehouse


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active accounts per country, by month and overall."""
    return distinct_accounts.active_accounts(POSTED.read(spark, data_dir))


def approx_rolling_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily decline sketches and use them to estimate distinct declined accounts over a rolling 30-day window."""
    sketch_table = Warehouse.scratch(spark, "sketches").table(
        distinct_accounts.DAILY_DECLINE_SKETCHES
    )
    sketch_table.overwrite(
        distinct_accounts.daily_decline_sketches(POSTED.read(spark, data_dir))
    )
    return distinct_accounts.estimate_rolling_declined_accounts(sketch_table.read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of amounts per month and category."""
    return estimate_amount_quantiles(POSTED.read(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts and merchants that appear in roughly one percent or more of the raw feed's rows."""
    return find_heavy_hitters(RAW.read(spark, data_dir))
