"""Replay transactions against a running balance for each account and month.

A declined transaction leaves the balance unchanged, so each step depends on the outcome of all previous
steps and cannot be expressed as a cumulative sum. Account-months are replayed in parallel. A skewed month
that is too large for one task is split by time to minimise the sequential work:

1. Sort its time slices and pack them into blocks, in parallel.
2. Compute each block's opening balance in a single streaming pass over the amounts, using the precomputed
   total for any block in which no transaction can be declined.
3. Replay the blocks from those opening balances, in parallel.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    struct,
    when,
)

from tillwatch.functions.money import cents, from_cents
from tillwatch.functions.times import year_month
from tillwatch.functions.transactions import (
    COMPLETED,
    DECLINED,
    DEPOSIT,
    HISTORY_ORDER,
    has_time,
    is_type,
)
from tillwatch.ledger.balances import compute_balances_before, closing_balance
from tillwatch.operators.batches import sort_into_groups, map_batches, iter_row_values
from tillwatch.operators.joins import lookup_join, plan_lookup
from tillwatch.operators.slices import SLICE_COLUMN
from tillwatch.operators.time_slices import assign_time_slices
from tillwatch.session import checkpoint

# One task replays this many rows in a few seconds, roughly the overhead of splitting them.
SKEWED_MONTH_ROWS = 2_000_000
SAMPLED_ROWS_PER_SKEWED_MONTH = 500
BLOCK_ROWS = 256

_SERIES_KEYS = ["account_number", "year_month"]
_STEP_COLUMNS = ["transaction_id", "needs", "change"]

# A block is keyed by its account-month and the timestamp and transaction ID of its first step.
_BLOCK_KEYS = [*_SERIES_KEYS, *HISTORY_ORDER]
_BLOCK_SCHEMA = "account_number long, year_month string, txn_time timestamp_ntz, transaction_id string, opening double"


def replay_ledger(
    transactions_df: DataFrame,
    accounts_df: DataFrame,
    busy_rows: int = SKEWED_MONTH_ROWS,
) -> DataFrame:
    """Apply or decline each transaction in order for accounts in the master, ignoring its reported status.

    Each month opens at the account's ``current_balance``. Months with more than about ``busy_rows`` rows are split.
    """
    steps_df = _build_steps(transactions_df)
    openings_df = accounts_df.select(
        "account_number", cents("current_balance").alias("opening")
    )
    return _replay(
        lookup_join(steps_df, openings_df, ["account_number"], "inner"),
        _find_skewed_months(steps_df, busy_rows),
    )


def replay_external(
    transactions_df: DataFrame,
    accounts_df: DataFrame,
    busy_rows: int = SKEWED_MONTH_ROWS,
) -> DataFrame:
    """Replay accounts missing from the master, starting each month from its first non-null opening balance.

    If no row in a month has an opening balance, all balances and statuses for that month are null.
    """
    steps_df = _build_steps(transactions_df.filter(col("account_number").isNotNull()))
    first_balance = F.min(
        when(col("stated").isNotNull(), struct(*HISTORY_ORDER, "stated"))
    )["stated"]
    months_df = steps_df.groupBy(*_SERIES_KEYS).agg(
        first_balance.alias("opening"), count("*").alias("rows")
    )
    months_df = checkpoint(months_df.join(accounts_df, "account_number", "left_anti"))
    # Use NaN for an unknown balance because it propagates through every step.
    openings_df = months_df.select(
        *_SERIES_KEYS, coalesce("opening", lit(float("nan"))).alias("opening")
    )
    return _replay(
        lookup_join(steps_df, openings_df, _SERIES_KEYS, "inner"),
        months_df.filter(col("rows") > busy_rows).select(*_SERIES_KEYS),
    )


def _build_steps(transactions_df: DataFrame) -> DataFrame:
    """Convert transactions to replay steps in cents. A step applies ``change`` if the balance is at least ``needs``."""
    return transactions_df.filter(has_time() & col("amount").isNotNull()).select(
        "transaction_id",
        "account_number",
        "txn_time",
        year_month("txn_time").alias("year_month"),
        when(is_type(DEPOSIT), float("-inf")).otherwise(cents("amount")).alias("needs"),
        when(is_type(DEPOSIT), cents("amount"))
        .otherwise(-cents("amount"))
        .alias("change"),
        cents("opening_balance").alias("stated"),
    )


def _replay(steps_df: DataFrame, skewed_months_df: DataFrame) -> DataFrame:
    replayed_df = map_batches(
        _build_runs(steps_df, skewed_months_df),
        _compute_step_balances,
        "account_number long, year_month string, transaction_id string, needs double, change double, before double",
    )
    has_funds = col("before") >= col("needs")
    return replayed_df.select(
        "transaction_id",
        *_SERIES_KEYS,
        from_cents("before").alias("balance_before"),
        when(has_funds, COMPLETED).when(~has_funds, DECLINED).alias("replay_status"),
        from_cents(col("before") + when(has_funds, col("change")).otherwise(0)).alias(
            "balance_after"
        ),
    )


def _find_skewed_months(steps_df: DataFrame, busy_rows: int) -> DataFrame:
    """Find the account-months to split. Sampling is safe because splitting does not change the replay result."""
    fraction = SAMPLED_ROWS_PER_SKEWED_MONTH / max(
        busy_rows, SAMPLED_ROWS_PER_SKEWED_MONTH
    )
    sample_counts_df = steps_df.sample(fraction, seed=0).groupBy(*_SERIES_KEYS).count()
    return checkpoint(
        sample_counts_df.filter(col("count") > busy_rows * fraction).select(
            *_SERIES_KEYS
        )
    )


def _build_runs(steps_df: DataFrame, skewed_months_df: DataFrame) -> DataFrame:
    """Group steps into ordered runs with a known ``opening``: one per account-month, or one per block if skewed."""

    def build_monthly_runs(df: DataFrame) -> DataFrame:
        return sort_into_groups(df, _SERIES_KEYS, HISTORY_ORDER).select(
            *_SERIES_KEYS, *_STEP_COLUMNS, "opening", "starts_group"
        )

    if skewed_months_df.isEmpty():
        return build_monthly_runs(steps_df)
    lookup_plan = plan_lookup(steps_df, skewed_months_df, _SERIES_KEYS)
    non_skewed_df, skewed_df = (
        lookup_plan.join(steps_df, skewed_months_df, how)
        for how in ("left_anti", "left_semi")
    )
    return build_monthly_runs(non_skewed_df).unionByName(_split_into_blocks(skewed_df))


def _split_into_blocks(steps_df: DataFrame) -> DataFrame:
    blocks_df = checkpoint(
        map_batches(
            sort_into_groups(
                assign_time_slices(steps_df, _SERIES_KEYS),
                [*_SERIES_KEYS, SLICE_COLUMN],
                HISTORY_ORDER,
            ),
            _pack_blocks,
            f"{_BLOCK_SCHEMA}, ids array<string>, needs array<double>, changes array<double>, "
            "covers_all double, total_change double",
        )
    )
    openings_df = map_batches(
        sort_into_groups(blocks_df.drop("ids"), _SERIES_KEYS, HISTORY_ORDER),
        _compute_block_openings,
        _BLOCK_SCHEMA,
    )
    return (
        blocks_df.drop("opening")
        .join(checkpoint(openings_df), _BLOCK_KEYS)
        .select(
            *_SERIES_KEYS,
            "opening",
            posexplode(arrays_zip("ids", "needs", "changes")).alias("step_no", "step"),
        )
        .select(*_SERIES_KEYS, "step.*", "opening", col("step_no") == 0)
        .toDF(*_SERIES_KEYS, *_STEP_COLUMNS, "opening", "starts_group")
    )


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack consecutive steps into blocks. ``covers_all`` is the minimum opening balance that avoids any decline."""
    for batch in batches:
        is_slice_start = batch["starts_group"].to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(
            is_slice_start | (np.arange(len(batch)) % BLOCK_ROWS == 0)
        )
        offsets = pa.array([*starts, len(batch)], pa.int32())
        required_balances, deltas = (
            np.split(batch[name].to_numpy(), starts[1:]) for name in ("needs", "change")
        )
        required_openings = [
            required - (delta.cumsum() - delta)
            for required, delta in zip(required_balances, deltas, strict=True)
        ]
        yield pa.record_batch(
            {
                **{
                    name: batch[name].take(starts) for name in [*_BLOCK_KEYS, "opening"]
                },
                "ids": pa.ListArray.from_arrays(offsets, batch["transaction_id"]),
                "needs": pa.ListArray.from_arrays(offsets, batch["needs"]),
                "changes": pa.ListArray.from_arrays(offsets, batch["change"]),
                "covers_all": [required.max() for required in required_openings],
                "total_change": [delta.sum() for delta in deltas],
            }
        )


def _compute_block_openings(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute the opening balance of each block in an account-month."""
    balance = 0.0
    for batch in batches:
        opening_balances = []
        summaries = iter_row_values(
            batch, "starts_group", "opening", "covers_all", "total_change"
        )
        for block_index, (
            is_month_start,
            month_opening,
            required_opening,
            total_delta,
        ) in enumerate(summaries):
            if is_month_start:
                balance = month_opening
            opening_balances.append(balance)
            if balance < required_opening:
                required_balances, deltas = (
                    batch[name][block_index].values.to_numpy()
                    for name in ("needs", "changes")
                )
                balance = closing_balance(balance, required_balances, deltas)
            else:
                balance += total_delta
        yield batch.select(_BLOCK_KEYS).append_column(
            "opening", pa.array(opening_balances, pa.float64())
        )


def _compute_step_balances(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute the balance before each step, carrying it forward when a run spans multiple batches."""
    carried_balance = 0.0
    for batch in batches:
        is_run_start = batch["starts_group"].to_numpy(zero_copy_only=False)
        starts = np.union1d(np.flatnonzero(is_run_start), [0])
        opening_balances = np.where(
            is_run_start[starts], batch["opening"].to_numpy()[starts], carried_balance
        )
        required_balances = batch["needs"].to_numpy()
        deltas = batch["change"].to_numpy()
        balances_before = compute_balances_before(
            starts, opening_balances, required_balances, deltas
        )
        carried_balance = closing_balance(
            balances_before[-1], required_balances[-1:], deltas[-1:]
        )
        yield batch.select([*_SERIES_KEYS, *_STEP_COLUMNS]).append_column(
            "before", pa.array(balances_before, mask=np.isnan(balances_before))
        )
