"""Skew-resistant window operations over each key's transaction history.

A window partitioned only by account sends all rows of a hot account to a single task. These operators split such a
history into :mod:`~tillwatch.operators.slices` and handle frames that cross slice boundaries:

* :func:`with_range_window_columns` computes columns with a bounded lookback and lookahead. Each slice receives one
  summary row for every second of the other slices that falls within its window range.
* :func:`with_adjacent_rows` adds the previous and next row, regardless of the time gap.

Each costs one shuffle, plus a second scan if any key is split. Results never depend on the slice boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from tillwatch.functions.times import MICROS_PER_SECOND, epoch_micros, epoch_second
from tillwatch.functions.transactions import HISTORY_ORDER
from tillwatch.operators.slices import (
    SLICE_COLUMN,
    Cuts,
    RunningAggregate,
    merge_across_slices,
    slice_window,
)

SECOND = "_second"
OVERLAP_COLUMN = "_lent"


@dataclass(frozen=True)
class OverlapSummary:
    """Defines how one second of a slice's rows is aggregated into a single row for replication to another slice.

    The ``totals`` columns are summed. Timestamp, id and ``nearest`` columns come from the row closest to the target slice.
    """

    totals: Sequence[str] = ()
    nearest: Sequence[str] = ()


@dataclass(frozen=True)
class WindowRange:
    """The range a window reads: a key's rows from ``back`` seconds before the current row to ``ahead`` seconds after.

    ``only`` is an optional predicate for the rows the window needs. ``ties`` names the boolean columns that break
    timestamp ties before the transaction id does.
    """

    back: int = 0
    ahead: int = 0
    only: Column | None = None
    digest: OverlapSummary = OverlapSummary()
    ties: Sequence[str] = ()


def compute_history_cuts(
    df: DataFrame, keys: Sequence[str], ties: Sequence[str] = ()
) -> Cuts:
    """Compute slice boundaries for the transaction histories of hot keys."""
    return Cuts.measure(df, keys, epoch_micros("txn_time"), *ties, "transaction_id")


def with_range_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    window_range: WindowRange,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window columns computed from a key's rows within ``window_range`` of each row's ``txn_time``.

    ``build_columns`` receives a partitioned window to order and frame. The window may include rows outside the range.
    """
    sliced = assign_overlapping_slices(df, keys, window_range)
    return (
        sliced.withColumns(dict(build_columns(slice_window(keys))))
        .filter(~col(OVERLAP_COLUMN))
        .drop(SLICE_COLUMN, SECOND, OVERLAP_COLUMN)
    )


def assign_overlapping_slices(
    df: DataFrame, keys: Sequence[str], window_range: WindowRange
) -> DataFrame:
    """Partition rows into slices and add summaries of in-range rows from other slices, flagged by ``OVERLAP_COLUMN``."""
    cuts = compute_history_cuts(df, keys, window_range.ties)
    sliced = cuts.attach(df).withColumns(
        {SECOND: epoch_second("txn_time"), OVERLAP_COLUMN: lit(False)}
    )
    if cuts:
        sliced = sliced.unionByName(
            _build_overlap_summaries(sliced, cuts, window_range),
            allowMissingColumns=True,
        )
    return cuts.spread(sliced)


def order_chronologically(window: WindowSpec) -> WindowSpec:
    """Order a :func:`with_range_window_columns` window by time and id. Trailing totals listed after it reuse its sort."""
    return window.orderBy(SECOND, *HISTORY_ORDER)


def trailing_total(column: str, seconds: int, window: WindowSpec) -> Column:
    """Return the rolling sum of ``column`` over the last ``seconds`` of a :func:`with_range_window_columns` window.

    Both bounds are inclusive and timestamps are truncated to seconds. Spark recomputes a sliding frame for every
    row, which is quadratic in a burst; the difference of two running totals is linear.
    """
    ordered_window = window.orderBy(SECOND)
    running_total = F.sum(column).over(
        ordered_window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total_before_frame = F.sum(column).over(
        ordered_window.rangeBetween(Window.unboundedPreceding, -seconds - 1)
    )
    return running_total - zeroifnull(total_before_frame)


def assign_time_slices(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Partition each key's rows into non-overlapping slices."""
    cuts = compute_history_cuts(df, keys)
    return cuts.spread(cuts.attach(df))


def with_adjacent_rows(
    df: DataFrame,
    keys: Sequence[str],
    *,
    previous: Sequence[str] = (),
    following: Sequence[str] = ()
) -> DataFrame:
    """Add ``previous`` and ``following`` structs with the timestamp, id and named columns of a key's adjacent rows.

    A struct is null where there is no such row.
    """
    previous_struct, following_struct = (
        struct(*dict.fromkeys([*HISTORY_ORDER, *names]))
        for names in (previous, following)
    )
    cuts = compute_history_cuts(df, keys)
    window = slice_window(keys).orderBy(*HISTORY_ORDER)
    sliced = cuts.attach(df)
    adjacent_exprs = {
        "previous": lag(previous_struct).over(window),
        "following": lead(following_struct).over(window),
    }
    aggregates = {
        "previous": RunningAggregate(F.max, previous_struct),
        "following": RunningAggregate(F.min, following_struct, after=True),
    }
    return merge_across_slices(
        cuts.spread(sliced).withColumns(adjacent_exprs), sliced, cuts, aggregates
    )


def _build_overlap_summaries(
    sliced: DataFrame, cuts: Cuts, window_range: WindowRange
) -> DataFrame:
    """Pre-aggregate each slice by second before the shuffle, then replicate each summary to the other slices in range."""
    row_struct = struct(*HISTORY_ORDER, *window_range.digest.nearest)
    totals = [F.sum(name).alias(name) for name in window_range.digest.totals]
    eligible_rows = sliced.filter(
        col(SLICE_COLUMN).isNotNull()
        & (lit(True) if window_range.only is None else window_range.only)
    )
    per_second = eligible_rows.groupBy(*cuts.keys, SLICE_COLUMN, SECOND)
    per_second = per_second.agg(
        F.min(row_struct).alias("_first"), F.max(row_struct).alias("_last"), *totals
    )

    slice_bounds = [
        cuts.slice_at((col(SECOND) + offset) * MICROS_PER_SECOND)
        for offset in (-window_range.ahead, window_range.back + 1)
    ]
    target_slice = col("_borrower")
    replicated = per_second.withColumn(
        "_borrower", explode(sequence(*slice_bounds))
    ).filter(target_slice != col(SLICE_COLUMN))
    nearest_row = when(target_slice > col(SLICE_COLUMN), col("_last")).otherwise(
        col("_first")
    )
    summaries = replicated.withColumns(
        {"_nearest": nearest_row, SLICE_COLUMN: target_slice, OVERLAP_COLUMN: lit(True)}
    )
    return summaries.select(
        *cuts.keys,
        SLICE_COLUMN,
        SECOND,
        OVERLAP_COLUMN,
        *window_range.digest.totals,
        "_nearest.*"
    )
