"""Backtest temporary account blocks after fraud alerts, measuring the fraud and legitimate spending they would block."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    make_dt_interval,
    struct,
    when,
)

from tillwatch.functions.columns import holds
from tillwatch.functions.money import money_sum
from tillwatch.functions.times import DAY, period_number, seconds_between
from tillwatch.functions.transactions import (
    HISTORY_ORDER,
    SPENDING_TYPES,
    has_account_and_time,
    is_completed,
    is_type,
)
from tillwatch.operators.dedup import keep_first
from tillwatch.operators.joins import lookup_join, plan_lookup
from tillwatch.operators.slices import RunningAggregate, with_running_aggregates
from tillwatch.operators.time_slices import compute_history_cuts
from tillwatch.rules.labels import with_labels
from tillwatch.rules.rulebook import DEFAULT_THRESHOLDS, Thresholds
from tillwatch.session import checkpoint

_ACCOUNT_TIME_KEYS = ["account_number", "txn_time"]


def backtest_blocking(
    transactions: DataFrame,
    reviews: DataFrame,
    block_seconds: int = DAY,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return one row per block with the completed spending it would have prevented, summed by review outcome.

    A fraud alert outside an active block starts a new one, but the triggering transaction is not blocked. The block
    applies to the account's subsequent transactions up to ``block_seconds`` later, inclusive. Alerts during an active
    block neither start nor extend a block.
    """
    valid_txns = transactions.filter(has_account_and_time())
    alerts = (
        with_labels(valid_txns, thresholds)
        .filter("is_fraud")
        .select(*_ACCOUNT_TIME_KEYS, "transaction_id", "fraud_type")
    )
    alerts = checkpoint(keep_first(alerts, _ACCOUNT_TIME_KEYS, ["transaction_id"]))
    blocks = checkpoint(
        alerts.join(
            _find_block_starts(alerts, block_seconds), _ACCOUNT_TIME_KEYS
        ).selectExpr(
            "transaction_id AS trigger_id",
            "account_number",
            "txn_time AS blocked_at",
            "fraud_type",
        )
    )

    # Bin the range join by block duration. An account starts at most one block per period, so a row joins at most two.
    first_period = period_number("blocked_at", block_seconds)
    blocks_by_period = blocks.withColumn(
        "period", explode(array(first_period, first_period + 1))
    )
    spending = valid_txns.filter(
        is_completed() & is_type(*SPENDING_TYPES) & (col("amount") > 0)
    )
    spending = spending.withColumn("period", period_number("txn_time", block_seconds))
    trigger = struct(
        col("blocked_at").alias("txn_time"), col("trigger_id").alias("transaction_id")
    )
    is_after_trigger = struct(*HISTORY_ORDER) > trigger
    is_blocked = is_after_trigger & (
        seconds_between("blocked_at", "txn_time") <= block_seconds
    )
    blocked_txns = lookup_join(
        spending, blocks_by_period, ["account_number", "period"], "inner"
    ).filter(is_blocked)

    confirmed_fraud = col("confirmed_fraud")
    totals = (
        blocked_txns.join(reviews, "transaction_id", "left")
        .groupBy("trigger_id")
        .agg(
            count("*").alias("stopped_rows"),
            money_sum("amount", confirmed_fraud).alias("confirmed_amount"),
            money_sum("amount", ~confirmed_fraud).alias("cleared_amount"),
            money_sum("amount", confirmed_fraud.isNull()).alias("undecided_amount"),
        )
    )
    return blocks.join(totals, "trigger_id", "left").fillna(0)


def _find_block_starts(alerts: DataFrame, block_seconds: int) -> DataFrame:
    """Return the account and start time of each block.

    An alert with no other alert in the preceding ``block_seconds`` always starts a block. From there, each block links
    to the first alert after it ends, forming a chain. Pointer jumping doubles the span of these edges on every
    iteration, so a year of daily blocks takes nine iterations and no task scans an account's history sequentially.
    """
    is_end = col("is_end")
    txn_time = col("txn_time")
    events = alerts.withColumns(
        {"alert_time": txn_time, "is_end": explode(lit([False, True]))}
    )
    events = events.withColumn(
        "txn_time", txn_time + make_dt_interval(secs=is_end.cast("int") * block_seconds)
    )
    alert_ts = when(~is_end, txn_time)
    aggregates = {
        "alert_before": RunningAggregate(F.max, alert_ts),
        "alert_after": RunningAggregate(F.min, alert_ts, after=True),
    }
    events = with_running_aggregates(
        events,
        compute_history_cuts(events, ["account_number"], ties=["is_end"]),
        aggregates,
    )

    is_chain_start = ~is_end & ~holds(
        seconds_between("alert_before", txn_time) <= block_seconds
    )
    # If the next alert is more than block_seconds after the block ends, it starts its own chain and needs no edge.
    is_edge = is_end & (seconds_between(txn_time, "alert_after") <= block_seconds)
    graph = events.filter(is_chain_start | is_edge)
    graph = checkpoint(
        graph.selectExpr(
            "is_end",
            "account_number",
            "alert_time AS txn_time",
            "alert_after AS target",
        )
    )
    starts = graph.filter(~is_end).select(*_ACCOUNT_TIME_KEYS)
    edges = graph.filter(is_end).drop("is_end")

    next_edge_columns = ("account_number", "target", "onward")
    lookup_plan = plan_lookup(
        edges, edges.toDF(*next_edge_columns), next_edge_columns[:2]
    )
    while not (
        reachable_edges := checkpoint(
            edges.join(starts, _ACCOUNT_TIME_KEYS, "left_semi")
        )
    ).isEmpty():
        starts = checkpoint(starts.union(reachable_edges.drop("txn_time")).distinct())
        two_hop_paths = lookup_plan.join(edges, edges.toDF(*next_edge_columns), "inner")
        edges = checkpoint(
            two_hop_paths.select(*_ACCOUNT_TIME_KEYS, col("onward").alias("target"))
        )
    return starts
