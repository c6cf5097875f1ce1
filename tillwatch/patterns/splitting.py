"""Detect structuring: spending split into smaller transactions that each stay below the high-amount limit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillwatch.functions.money import money_sum
from tillwatch.functions.text import is_valid_name
from tillwatch.functions.times import date_of
from tillwatch.functions.transactions import (
    PAYMENT,
    has_account_and_time,
    is_completed,
    is_type,
    merchant_key,
)
from tillwatch.rules.rulebook import DEFAULT_THRESHOLDS


def find_split_payments(
    transactions: DataFrame, limit: float = DEFAULT_THRESHOLDS.high_amount
) -> DataFrame:
    """Return each account, merchant and date whose completed payments below ``limit`` total at least ``limit``.

    The merchant name identifies the payee only for payments. For transfers and withdrawals it names the service or ATM.
    """
    payments = transactions.filter(is_type(PAYMENT) & is_valid_name(merchant_key()))
    return _find_splits_reaching_limit(
        limit, payments, merchant_key().alias("merchant_key")
    )


def find_split_transfers(
    transfers: DataFrame, limit: float = DEFAULT_THRESHOLDS.high_amount
) -> DataFrame:
    """Return each account, ``payee_account`` and date whose completed transfers below ``limit`` total at least ``limit``.

    Rows are deduplicated and self-transfers are excluded.
    """
    outgoing_transfers = transfers.filter(
        col("payee_account") != col("account_number")
    ).distinct()
    return _find_splits_reaching_limit(limit, outgoing_transfers, col("payee_account"))


def _find_splits_reaching_limit(
    limit: float, df: DataFrame, payee: Column
) -> DataFrame:
    is_split_candidate = is_completed() & (col("amount") > 0) & (col("amount") < limit)
    return (
        df.filter(has_account_and_time() & is_split_candidate)
        .groupBy("account_number", payee, date_of("txn_time").alias("txn_date"))
        .agg(
            count("*").alias("part_count"),
            money_sum("amount").alias("amount_sum"),
            F.max("amount").alias("largest_part"),
        )
        .filter(col("amount_sum") >= limit)
    )
