"""Analyst worklists built from labelled transactions: high-risk accounts, alert cases and an audit sample."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    broadcast,
    col,
    count,
    count_if,
    least,
    lit,
    row_number,
    struct,
    xxhash64,
)

from tillwatch.functions.money import money_sum
from tillwatch.functions.times import MINUTE, shift_month
from tillwatch.functions.transactions import HISTORY_ORDER
from tillwatch.operators.sessions import merge_into_sessions, union_of_sets
from tillwatch.reports.alerts import alert_measures
from tillwatch.rules.labels import NO_LABEL
from tillwatch.rules.rulebook import FRAUD_PRIORITY
from tillwatch.session import checkpoint


def riskiest_accounts(labelled: DataFrame, top: int = 20) -> DataFrame:
    """Return each month's ``top`` accounts by fraud alerts, with their previous month's rank even if outside the top.

    Ranking all of a month's accounts would run in a single task. Instead, the top-N limit is applied per task before
    the shuffle, and the previous rank is computed by counting the accounts that ranked at least as high.
    """
    accounts = checkpoint(_accounts_with_fraud(labelled))
    rank = row_number().over(Window.partitionBy("year_month").orderBy("standing"))
    top_accounts = accounts.withColumn("risk_rank", rank).filter(
        col("risk_rank") <= top
    )

    # Both broadcast DataFrames have at most ``top`` rows per month.
    join_keys = ["year_month", "account_number"]
    previous_month = accounts.select(
        shift_month("year_month", 1).alias("year_month"), "account_number", "standing"
    )
    top_accounts_previous_month = previous_month.join(
        broadcast(top_accounts.select(*join_keys)), join_keys, "left_semi"
    )
    previous_ranks = (
        previous_month.select("year_month", col("standing").alias("rival"))
        .join(broadcast(top_accounts_previous_month), "year_month")
        .groupBy(*join_keys)
        .agg(count_if(col("rival") <= col("standing")).alias("previous_rank"))
    )
    return top_accounts.join(previous_ranks, join_keys, "left").select(
        "year_month",
        col("risk_rank").cast("long"),
        "account_number",
        "fraud_count",
        "monitor_count",
        "fraud_amount",
        "main_fraud_type",
        "previous_rank",
    )


def alert_cases(labelled: DataFrame, gap_seconds: int = 45 * MINUTE) -> DataFrame:
    """Sessionise each account's alerts into cases. A gap of more than ``gap_seconds`` starts a new case."""
    alerts = labelled.filter(
        (col("is_fraud") | col("need_monitor")) & col("account_number").isNotNull()
    ).select(
        "account_number",
        col("txn_time").alias("first_time"),
        col("txn_time").alias("last_time"),
        struct(*HISTORY_ORDER).alias("first_alert"),
        lit(1).alias("alert_count"),
        col("is_fraud").cast("int").alias("fraud_count"),
        col("amount").alias("amount_sum"),
        array_remove(array("fraud_type", "monitor_type"), NO_LABEL).alias("types"),
    )
    measures = [
        F.min("first_alert").alias("first_alert"),
        F.sum("alert_count").alias("alert_count"),
        F.sum("fraud_count").alias("fraud_count"),
        money_sum("amount_sum").alias("amount_sum"),
        union_of_sets("types").alias("types"),
    ]
    return merge_into_sessions(
        alerts, ["account_number"], gap_seconds, measures
    ).select(
        col("first_alert.transaction_id").alias("case_id"),
        "account_number",
        "first_time",
        "last_time",
        "alert_count",
        "fraud_count",
        "amount_sum",
        array_join("types", ",").alias("alert_types"),
    )


def review_backlog(labelled: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count confirmed, cleared, open and unreviewed alerts per month and fraud type."""
    confirmed_fraud = col("confirmed_fraud")
    is_reviewed = col("opened_on").isNotNull()
    return (
        labelled.filter("is_fraud")
        .join(reviews, "transaction_id", "left")
        .groupBy("year_month", "fraud_type")
        .agg(
            count("*").alias("alert_count"),
            count_if(confirmed_fraud).alias("confirmed_count"),
            count_if(~confirmed_fraud).alias("cleared_count"),
            count_if(is_reviewed & confirmed_fraud.isNull()).alias("open_count"),
            count_if(~is_reviewed).alias("unreviewed_count"),
            money_sum("amount", confirmed_fraud.isNull()).alias("undecided_amount"),
        )
    )


def stratified_sample(
    labelled: DataFrame, picks: int = 25, seed: int = 42
) -> DataFrame:
    """Sample up to ``picks`` random transactions per month and fraud type, weighted by inverse sampling fraction.

    The rows with the lowest seeded hash of their id are selected. Each task counts its rows per stratum and limits
    them to ``picks``, so only partial counts and candidate rows are shuffled.
    """
    stratum_keys = ["year_month", "fraud_type"]
    population = checkpoint(labelled.select(*stratum_keys, "transaction_id"))
    # Small enough to broadcast: one row per month and fraud rule.
    stratum_sizes = broadcast(
        population.groupBy(*stratum_keys).agg(count("*").alias("stratum_rows"))
    )
    window = Window.partitionBy(*stratum_keys).orderBy(
        xxhash64(lit(seed), "transaction_id"), "transaction_id"
    )
    ranked = population.select(
        *stratum_keys, row_number().over(window).alias("pick_no"), "transaction_id"
    )
    weight = col("stratum_rows") / least("stratum_rows", lit(picks))
    return (
        ranked.filter(col("pick_no") <= picks)
        .join(stratum_sizes, stratum_keys)
        .withColumn("sample_weight", weight)
    )


def _accounts_with_fraud(labelled: DataFrame) -> DataFrame:
    """Return monthly alert totals for accounts with fraud, with a ``standing`` sort key (highest risk first)."""
    fraud_type_counts = [
        struct(
            (-count_if(col("fraud_type") == name)).alias("order"),
            lit(name).alias("name"),
        )
        for name in FRAUD_PRIORITY
    ]
    return (
        labelled.filter(
            col("account_number").isNotNull() & (col("is_fraud") | col("need_monitor"))
        )
        .groupBy("year_month", "account_number")
        .agg(
            *alert_measures(),
            least(*fraud_type_counts)["name"].alias("main_fraud_type")
        )
        .filter(col("fraud_count") > 0)
        .withColumn(
            "standing",
            array(-col("fraud_count"), -col("monitor_count"), "account_number"),
        )
    )
