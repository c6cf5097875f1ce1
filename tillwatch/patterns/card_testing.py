"""Detect card testing: bursts of small online payments used to validate stolen cards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillwatch.functions.times import MINUTE
from tillwatch.functions.transactions import (
    PAYMENT,
    SMALL_AMOUNT_RANGE,
    has_account_and_time,
    is_online,
    is_type,
)
from tillwatch.operators.bursts import find_burst_rows

SPAN_SECONDS = 5 * MINUTE
MIN_PAYMENTS = 4


def is_test_payment(amounts: tuple[float, float] = SMALL_AMOUNT_RANGE) -> Column:
    """Return whether a transaction is an online payment small enough to be a card test."""
    return is_type(PAYMENT) & is_online() & col("amount").between(*amounts)


def card_testing_bursts(
    transactions: DataFrame,
    span_seconds: int = SPAN_SECONDS,
    min_payments: int = MIN_PAYMENTS,
    amounts: tuple[float, float] = SMALL_AMOUNT_RANGE,
) -> DataFrame:
    """Return each small online payment in a burst, with the peak payment count of any time window containing it."""
    small_payments = transactions.filter(
        has_account_and_time() & is_test_payment(amounts)
    ).select("transaction_id", "account_number", "txn_time", "amount")
    return find_burst_rows(
        small_payments, ["account_number"], span_seconds, min_payments
    )
