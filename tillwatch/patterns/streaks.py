"""Detect streaks of consecutive declines, regardless of their duration."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, upper, when

from tillwatch.functions.columns import holds
from tillwatch.functions.money import cents, from_cents, sum_or_zero
from tillwatch.functions.transactions import (
    HISTORY_ORDER,
    has_account_and_time,
    is_declined,
)
from tillwatch.operators.slices import SLICE_COLUMN, slice_window
from tillwatch.operators.time_slices import compute_history_cuts

_ACCOUNT_KEYS = ["account_number"]


def decline_streaks(transactions: DataFrame, min_declines: int = 3) -> DataFrame:
    """Return one row per streak of at least ``min_declines`` consecutive declines, with the transaction that ended it.

    Streaks are first computed within each time slice. Only a slice's first streak and its unterminated last streak
    can cross a boundary, so only those two are merged across slices.
    """
    declined = holds(is_declined())
    valid_transactions = transactions.filter(has_account_and_time())
    cuts = compute_history_cuts(valid_transactions, _ACCOUNT_KEYS)
    partial_streaks = cuts.spread(cuts.attach(valid_transactions)).select(
        "account_number",
        SLICE_COLUMN,
        struct(*HISTORY_ORDER).alias("first"),
        when(declined, col("txn_time")).alias("last_time"),
        declined.cast("long").alias("decline_count"),
        when(declined, cents("amount")).alias("cents"),
        when(
            ~declined, struct("transaction_id", upper("status").alias("status"))
        ).alias("ended_by"),
    )
    has_min_declines = col("decline_count") >= min_declines
    is_at_boundary = (col("run_no") == 0) | col("ended_by").isNull()
    streaks = _merge_partial_streaks(partial_streaks).filter(
        is_at_boundary | has_min_declines
    )
    if cuts:
        streaks = _merge_partial_streaks(
            cuts.spread(
                streaks.withColumn(
                    SLICE_COLUMN, when(~is_at_boundary, col(SLICE_COLUMN))
                )
            )
        )
    return streaks.filter(has_min_declines).select(
        col("first.transaction_id").alias("first_id"),
        "account_number",
        col("first.txn_time").alias("first_time"),
        "last_time",
        "decline_count",
        from_cents("cents").alias("amount_sum"),
        col("ended_by.transaction_id").alias("next_id"),
        col("ended_by.status").alias("next_status"),
    )


def _merge_partial_streaks(partial_streaks: DataFrame) -> DataFrame:
    """Merge consecutive partial streaks, starting a new streak after each row with a non-null ``ended_by``."""
    preceding_window = (
        slice_window(_ACCOUNT_KEYS)
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_streaks.withColumn("run_no", count("ended_by").over(preceding_window))
        .groupBy("account_number", SLICE_COLUMN, "run_no")
        .agg(
            F.min("first").alias("first"),
            F.max("last_time").alias("last_time"),
            F.sum("decline_count").alias("decline_count"),
            sum_or_zero("cents").alias("cents"),
            F.max("ended_by").alias("ended_by"),
        )
    )
