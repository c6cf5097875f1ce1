"""Checks for transactions whose status, balance or amount violates the bank's accounting rules."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, upper, when

from tillwatch.functions.columns import holds
from tillwatch.functions.money import cents, from_cents
from tillwatch.functions.transactions import (
    COMPLETED,
    DECLINED,
    DEPOSIT,
    PAYMENT,
    SPENDING_TYPES,
    TRANSFER,
    WITHDRAWAL,
    has_account_and_time,
    is_completed,
    is_foreign,
    is_type,
)
from tillwatch.operators.time_slices import with_adjacent_rows

# Standard ATM withdrawal amounts, and the minimum and maximum amount per transfer.
CASH_AMOUNTS = (10, 20, 30, 40, 50, 60, 80, 100, 150, 200, 250, 300)
TRANSFER_LIMITS = (50.0, 2000.0)


def find_status_mismatches(transactions_df: DataFrame) -> DataFrame:
    """Return debits whose status contradicts the available funds. Foreign payments should complete at any balance."""
    exceeds_funds = col("amount") > col("opening_balance")
    expected_status = when(
        exceeds_funds & ~holds(is_type(PAYMENT) & is_foreign()), DECLINED
    ).otherwise(COMPLETED)
    return (
        transactions_df.filter(is_type(*SPENDING_TYPES) & exceeds_funds.isNotNull())
        .withColumns({"status": upper("status"), "expected_status": expected_status})
        .filter(~col("status").eqNullSafe(col("expected_status")))
        .select(
            "transaction_id",
            "account_number",
            "txn_type",
            "opening_balance",
            "amount",
            "status",
            "expected_status",
        )
    )


def find_closing_balance_errors(transactions_df: DataFrame) -> DataFrame:
    """Return rows with an incorrect closing balance.

    Only completed deposits and completed debits with sufficient funds should change the balance.
    """
    money_columns = ["opening_balance", "amount", "closing_balance"]
    opening, amount, closing = map(cents, money_columns)
    expected_closing = (
        when(is_completed() & is_type(DEPOSIT), opening + amount)
        .when(is_completed() & (amount <= opening), opening - amount)
        .otherwise(opening)
    )
    return (
        transactions_df.dropna(subset=money_columns)
        .filter(closing != expected_closing)
        .select(
            "transaction_id",
            "account_number",
            *money_columns,
            from_cents(expected_closing).alias("expected_closing"),
            from_cents(closing - expected_closing).alias("difference"),
        )
    )


def find_balance_chain_breaks(transactions_df: DataFrame) -> DataFrame:
    """Return rows whose opening balance differs from the closing balance of the account's previous transaction."""
    lagged_df = with_adjacent_rows(
        transactions_df.filter(has_account_and_time()),
        ["account_number"],
        previous=("transaction_id", "closing_balance"),
    )
    difference = cents("opening_balance") - cents("previous.closing_balance")
    return lagged_df.filter(difference != 0).select(
        "transaction_id",
        "account_number",
        "txn_time",
        "opening_balance",
        col("previous.transaction_id").alias("previous_id"),
        col("previous.closing_balance").alias("previous_closing"),
        from_cents(difference).alias("difference"),
    )


def find_nonstandard_withdrawals(
    transactions_df: DataFrame, allowed_amounts: Sequence[float] = CASH_AMOUNTS
) -> DataFrame:
    """Return withdrawals not in ``allowed_amounts``, with the nearest allowed amount (the smaller on a tie)."""
    amount = col("amount")
    sorted_amounts = sorted(map(float, allowed_amounts))
    nearest = coalesce(
        *[
            when(amount <= (low + high) / 2, low)
            for low, high in pairwise(sorted_amounts)
        ],
        lit(sorted_amounts[-1]),
    )
    return transactions_df.filter(
        is_type(WITHDRAWAL) & ~amount.isin(sorted_amounts)
    ).select(
        "transaction_id",
        "account_number",
        "merchant_name",
        "amount",
        nearest.alias("nearest_amount"),
    )


def find_out_of_range_transfers(
    transactions_df: DataFrame, limits: tuple[float, float] = TRANSFER_LIMITS
) -> DataFrame:
    """Return transfers outside ``limits``, with the violated limit and the difference from it."""
    amount, (min_amount, max_amount) = col("amount"), limits
    violated_limit = when(amount < min_amount, min_amount).otherwise(max_amount)
    return transactions_df.filter(
        is_type(TRANSFER) & ~amount.between(min_amount, max_amount)
    ).select(
        "transaction_id",
        "account_number",
        "amount",
        violated_limit.alias("broken_limit"),
        from_cents(cents(amount) - cents(violated_limit)).alias("difference"),
    )
