"""Detect payments posted twice under different ids, which deduplicating by id cannot catch."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import col, lag, struct

from tillwatch.functions.text import is_valid_name
from tillwatch.functions.times import MINUTE, seconds_between
from tillwatch.functions.transactions import (
    HISTORY_ORDER,
    PAYMENT,
    has_account_and_time,
    is_completed,
    is_type,
    merchant_key,
)
from tillwatch.operators.time_slices import (
    WindowRange,
    order_chronologically,
    with_range_window_columns,
)


def find_repeated_payments(
    transactions: DataFrame, within_seconds: int = 2 * MINUTE
) -> DataFrame:
    """Return completed payments made at most ``within_seconds`` after one with the same account, merchant and amount."""
    # Spark normalises floating-point window keys, which would add a second shuffle; a string key is just as exact.
    payments = (
        transactions.filter(
            is_type(PAYMENT)
            & is_completed()
            & has_account_and_time()
            & (col("amount") > 0)
        )
        .withColumns(
            {"merchant_key": merchant_key(), "amount_key": col("amount").cast("string")}
        )
        .filter(is_valid_name("merchant_key"))
    )
    window_range = WindowRange(back=within_seconds)

    def get_previous_payment(window: WindowSpec) -> dict[str, Column]:
        return {
            "earlier": lag(struct(*HISTORY_ORDER)).over(order_chronologically(window))
        }

    return (
        with_range_window_columns(
            payments,
            ["account_number", "merchant_key", "amount_key"],
            window_range,
            get_previous_payment,
        )
        .select(
            "transaction_id",
            col("earlier.transaction_id").alias("earlier_id"),
            "account_number",
            "amount",
            seconds_between("earlier.txn_time", "txn_time").alias("gap_seconds"),
        )
        .filter(col("gap_seconds") <= within_seconds)
    )
