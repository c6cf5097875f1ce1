"""Detect impossible travel: foreign transactions that occur too soon after a domestic one."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, last, struct, upper, when

from tillwatch.functions.times import MINUTE, seconds_between
from tillwatch.functions.transactions import has_account_and_time, is_foreign
from tillwatch.operators.time_slices import (
    OverlapSummary,
    WindowRange,
    with_range_window_columns,
)


def find_travel_legs(
    transactions: DataFrame, within_seconds: int = 30 * MINUTE
) -> DataFrame:
    """Pair each foreign transaction with its account's latest domestic one, at most ``within_seconds`` earlier.

    This is an as-of join, implemented by sorting all transactions together and forward-filling the last domestic row.
    """
    valid_transactions = transactions.filter(
        has_account_and_time() & col("country").isNotNull()
    )
    is_domestic = ~col("abroad")
    domestic_row = when(
        is_domestic, struct("transaction_id", "txn_time", "txn_location")
    )
    window_range = WindowRange(
        back=within_seconds,
        only=is_domestic,
        digest=OverlapSummary(nearest=("abroad", "txn_location")),
        ties=["abroad"],
    )

    def get_latest_domestic(window: WindowSpec) -> dict[str, Column]:
        running_window = window.orderBy(
            "txn_time", "abroad", "transaction_id"
        ).rowsBetween(Window.unboundedPreceding, 0)
        return {"home": last(domestic_row, ignorenulls=True).over(running_window)}

    gap_seconds = seconds_between("home.txn_time", "txn_time")
    return (
        with_range_window_columns(
            valid_transactions.withColumn("abroad", is_foreign()),
            ["account_number"],
            window_range,
            get_latest_domestic,
        )
        .filter(col("abroad") & (gap_seconds <= within_seconds))
        .select(
            col("transaction_id").alias("foreign_id"),
            col("home.transaction_id").alias("home_id"),
            "account_number",
            upper("country").alias("foreign_country"),
            col("home.txn_location").alias("home_location"),
            gap_seconds.alias("gap_seconds"),
        )
    )
