"""Detect declines followed by a smaller, successful payment to the same merchant."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence, when

from tillwatch.functions.columns import holds
from tillwatch.functions.text import is_valid_name
from tillwatch.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    epoch_micros,
    seconds_between,
)
from tillwatch.functions.transactions import (
    has_account_and_time,
    is_completed,
    is_declined,
    merchant_key,
)
from tillwatch.operators.batches import sort_into_groups, map_batches, rebatch_by_group
from tillwatch.operators.slices import SLICE_COLUMN, Cuts, slice_window
from tillwatch.operators.time_slices import compute_history_cuts

_PAYEE_KEYS = ["account_number", "merchant_key"]
_SORT_COLUMNS = ["txn_time", "completed", "transaction_id"]


def decline_retry_pairs(
    transactions: DataFrame, within_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Pair each decline with the next completed transaction for a smaller amount with the same account and merchant.

    Joining declines to later rows would be quadratic in a burst. Instead, each account-merchant group is
    sorted and searched as arrays, and only if it contains both a declined and a completed transaction.
    """
    attempts = transactions.filter(
        has_account_and_time()
        & col("amount").isNotNull()
        & is_valid_name(merchant_key())
        & (is_declined() | is_completed())
    ).select(
        "transaction_id",
        "account_number",
        "txn_time",
        "amount",
        merchant_key().alias("merchant_key"),
        is_completed().alias("completed"),
    )
    cuts = compute_history_cuts(attempts, _PAYEE_KEYS, ties=["completed"])
    sliced = cuts.attach(attempts)
    if cuts:
        sliced = sliced.unionByName(
            _replicate_to_earlier_slices(sliced, cuts, within_seconds)
        )
    sorted_attempts = sort_into_groups(
        cuts.spread(sliced), [*_PAYEE_KEYS, SLICE_COLUMN], _SORT_COLUMNS
    )
    has_both_statuses = F.max("completed").over(slice_window(_PAYEE_KEYS)) & ~F.min(
        "completed"
    ).over(slice_window(_PAYEE_KEYS))
    candidates = sorted_attempts.withColumn("has_both", has_both_statuses).filter(
        "has_both"
    )

    pairs = map_batches(
        candidates.select("starts_group", "account_number", "amount", *_SORT_COLUMNS),
        _find_next_smaller_completed,
        "account_number long, decline struct<transaction_id: string, txn_time: timestamp_ntz, amount: double>, "
        "retry struct<transaction_id: string, txn_time: timestamp_ntz, amount: double>",
    )
    return pairs.select(
        col("decline.transaction_id").alias("decline_id"),
        col("retry.transaction_id").alias("retry_id"),
        "account_number",
        col("decline.amount").alias("declined_amount"),
        col("retry.amount").alias("retry_amount"),
        seconds_between("decline.txn_time", "retry.txn_time").alias("gap_seconds"),
    ).filter(col("gap_seconds") <= within_seconds)


def _replicate_to_earlier_slices(
    sliced: DataFrame, cuts: Cuts, within_seconds: int
) -> DataFrame:
    """Replicate completed rows that set a new minimum amount in their slice; only these can match an earlier slice."""
    preceding_window = (
        slice_window(_PAYEE_KEYS)
        .orderBy(*_SORT_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    completed = sliced.filter(col(SLICE_COLUMN).isNotNull() & col("completed"))
    running_minima = completed.withColumn(
        "is_low", ~holds(F.min("amount").over(preceding_window) <= col("amount"))
    ).filter("is_low")
    first_slice = cuts.slice_at(
        epoch_micros("txn_time") - within_seconds * MICROS_PER_SECOND
    )
    last_slice = col(SLICE_COLUMN) - 1
    return running_minima.drop("is_low").withColumn(
        SLICE_COLUMN,
        explode(when(first_slice <= last_slice, sequence(first_slice, last_slice))),
    )


def _find_next_smaller_completed(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches):
        starts_group, completed = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("starts_group", "completed")
        )
        amounts = batch["amount"].to_numpy()
        group_ids = np.cumsum(starts_group)
        decline_indices = np.flatnonzero(~completed)
        completed_amounts = np.where(completed, amounts, np.inf)
        retry_indices = _find_first_below(
            completed_amounts,
            decline_indices + 1,
            amounts[decline_indices],
            within=np.bincount(group_ids).max(),
        )
        has_match = np.append(group_ids, 0)[retry_indices] == group_ids[decline_indices]
        decline_indices = decline_indices[has_match]
        retry_indices = retry_indices[has_match]
        rows = batch.select(["transaction_id", "txn_time", "amount"]).to_struct_array()
        accounts = batch["account_number"].take(decline_indices)
        yield pa.record_batch(
            {
                "account_number": accounts,
                "decline": rows.take(decline_indices),
                "retry": rows.take(retry_indices),
            }
        )


def _find_first_below(
    values: np.ndarray, start_indices: np.ndarray, limits: np.ndarray, within: int
) -> np.ndarray:
    """Return the first index from each start with a value below its limit, else one beyond ``within`` values or the end.

    The vectorised search uses a sparse table of range minima to skip blocks of halving size that contain no match.
    """
    range_minima = [np.append(values, -np.inf)]
    for width in 2 ** np.arange(int(within).bit_length() - 1):
        range_minima.append(
            np.minimum(range_minima[-1], np.roll(range_minima[-1], -width))
        )
    for level in reversed(range(len(range_minima))):
        start_indices = (
            start_indices + (range_minima[level][start_indices] >= limits) * 2**level
        )
    return start_indices
