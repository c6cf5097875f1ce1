"""Per-account window features used by the rules: adjacent transactions and rolling counts.

Rows with a null account are treated as a single account. Rows with a null timestamp have no context and are dropped.
"""

from enum import Enum

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import col, lag, lead, upper

from tillwatch.functions.columns import one_if
from tillwatch.functions.times import MINUTE, epoch_second, month_start, year_month
from tillwatch.functions.transactions import has_time
from tillwatch.operators.time_slices import (
    SECOND,
    OverlapSummary,
    WindowRange,
    order_chronologically,
    trailing_total,
    with_range_window_columns,
    with_adjacent_rows,
)
from tillwatch.rules.rulebook import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    build_rolling_count_rules,
    add_rule_flags,
)


class Scope(Enum):
    """Window partition keys for rule evaluation. ``MONTH`` allows each month to be labelled independently."""

    MONTH = ("account_number", "month_start")
    HISTORY = ("account_number",)


def with_scope_keys(transactions: DataFrame) -> DataFrame:
    """Drop rows with a null timestamp and add ``month_start``, so the keys of every :class:`Scope` are present."""
    return transactions.filter(has_time()).withColumn(
        "month_start", month_start("txn_time")
    )


def with_context(
    transactions: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    scope: Scope = Scope.MONTH,
) -> DataFrame:
    """Add all rule features using one shuffle and one sort, and uppercase status and country.

    Adds ``year_month``, the row-level rule flags, ``prev_declined``, ``prev_foreign``, ``prev_gap_seconds``,
    ``next_completed``, ``next_gap_seconds``, ``recent_declines``, ``recent_foreign`` and ``recent_txns``.
    Lag and lead columns may be null if the adjacent row is outside every rule's window; :func:`neighbour_gaps`
    has no such limit.
    """
    rules_by_indicator = {
        f"_{name}": rule for name, rule in build_rolling_count_rules(thresholds).items()
    }

    def build_context_columns(window: WindowSpec) -> dict[str, Column]:
        ordered_window = order_chronologically(window)
        return {
            "prev_declined": lag("is_declined").over(ordered_window),
            "prev_foreign": lag("is_foreign").over(ordered_window),
            "prev_gap_seconds": col(SECOND) - lag(SECOND).over(ordered_window),
            "next_completed": lead("is_completed").over(ordered_window),
            "next_gap_seconds": lead(SECOND).over(ordered_window) - col(SECOND),
            **{
                rule.count_column: trailing_total(name, rule.seconds, window)
                for name, rule in rules_by_indicator.items()
            },
        }

    indicators = add_rule_flags(with_scope_keys(transactions), thresholds).withColumns(
        {name: one_if(rule.counted) for name, rule in rules_by_indicator.items()}
    )
    overlap_summary = OverlapSummary(
        totals=list(rules_by_indicator),
        nearest=("is_declined", "is_completed", "is_foreign"),
    )
    window_range = WindowRange(
        back=thresholds.seconds_back,
        ahead=thresholds.seconds_ahead,
        digest=overlap_summary,
    )
    return _normalise_transactions(
        with_range_window_columns(
            indicators, scope.value, window_range, build_context_columns
        ).drop(*rules_by_indicator)
    )


def trailing_counts(
    transactions: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return each transaction with its account's rolling counts of declined, foreign and all transactions."""
    return with_context(transactions, thresholds).select(
        "transaction_id",
        "account_number",
        "txn_time",
        col("recent_declines").alias(f"declines_{thresholds.decline_minutes}min"),
        col("recent_foreign").alias(f"foreign_{thresholds.foreign_minutes}min"),
        col("recent_txns").alias(f"txns_{thresholds.velocity_minutes}min"),
    )


def neighbour_gaps(transactions: DataFrame, scope: Scope = Scope.MONTH) -> DataFrame:
    """Return each transaction with its account's previous and next transactions and the gaps to them in minutes."""
    txns_with_neighbours = with_adjacent_rows(
        _normalise_transactions(with_scope_keys(transactions)),
        scope.value,
        previous=("txn_time", "status", "country"),
        following=("txn_time", "status"),
    )
    epoch_seconds = epoch_second("txn_time")
    return txns_with_neighbours.select(
        "transaction_id",
        "account_number",
        year_month("txn_time").alias("year_month"),
        col("previous.txn_time").alias("prev_time"),
        col("previous.status").alias("prev_status"),
        col("previous.country").alias("prev_country"),
        ((epoch_seconds - epoch_second("previous.txn_time")) / MINUTE).alias(
            "prev_gap_minutes"
        ),
        col("following.txn_time").alias("next_time"),
        col("following.status").alias("next_status"),
        ((epoch_second("following.txn_time") - epoch_seconds) / MINUTE).alias(
            "next_gap_minutes"
        ),
    )


def _normalise_transactions(transactions: DataFrame) -> DataFrame:
    return transactions.withColumns(
        {
            "status": upper("status"),
            "country": upper("country"),
            "year_month": year_month("txn_time"),
        }
    )
