"""Summaries of labelled transactions. These functions also run on the stored gold layer."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    grouping_id,
    lit,
    try_divide,
    when,
)

from tillwatch.functions.money import money_sum
from tillwatch.functions.text import ALL, MISSING_MARKER, upper_or_missing
from tillwatch.functions.transactions import merchant_key
from tillwatch.rules.labels import NO_LABEL
from tillwatch.session import checkpoint

ALERT_COUNTS = ("txn_count", "fraud_count", "monitor_count")


def alert_measures() -> list[Column]:
    """Return the common report aggregates: transaction count, fraud and monitoring alert counts, and fraud amount."""
    return [
        count("*").alias("txn_count"),
        count_if("is_fraud").alias("fraud_count"),
        count_if("need_monitor").alias("monitor_count"),
        money_sum("amount", col("is_fraud")).alias("fraud_amount"),
    ]


def alert_totals() -> list[Column]:
    """Return the aggregates that roll :func:`alert_measures` up to a coarser grain."""
    return [
        *[F.sum(name).alias(name) for name in ALERT_COUNTS],
        money_sum("fraud_amount").alias("fraud_amount"),
    ]


def label_totals(labelled: DataFrame) -> DataFrame:
    """Return control totals for comparing runs: row count, distinct id count and amount per month and label pair."""
    return labelled.groupBy("year_month", "fraud_type", "monitor_type").agg(
        count("*").alias("row_count"),
        count_distinct("transaction_id").alias("distinct_ids"),
        money_sum("amount").alias("amount_sum"),
    )


def flag_rates(labelled: DataFrame) -> DataFrame:
    """Return the row count, rate and total amount for each fraud and monitoring label, by month and overall."""
    labels_by_kind = create_map(
        lit("fraud"), "fraud_type", lit("monitor"), "monitor_type"
    )
    period_rows = F.sum("row_count").over(
        Window.partitionBy("year_month", "label_kind")
    )
    return (
        labelled.groupBy("year_month", "fraud_type", "monitor_type")
        .agg(count("*").alias("row_count"), money_sum("amount").alias("amount_sum"))
        .withColumn("year_month", explode(array("year_month", lit(ALL))))
        .select("*", explode(labels_by_kind).alias("label_kind", "label_name"))
        .replace(NO_LABEL, "none", ["label_name"])
        .groupBy("year_month", "label_kind", "label_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            money_sum("amount_sum").alias("amount_sum"),
        )
        .withColumn("period_rows", period_rows)
        .withColumn("rate", col("row_count") / col("period_rows"))
        .select(
            "year_month",
            "label_kind",
            "label_name",
            "row_count",
            "period_rows",
            "rate",
            "amount_sum",
        )
    )


def exposure_cube(labelled: DataFrame) -> DataFrame:
    """Aggregate alerts by month, country and channel, with all subtotals.

    Rows are pre-aggregated to the finest grain before the cube expands them. Only fraud rows are also grouped by
    account, which is enough for an exact distinct count of fraud accounts.
    """
    dimensions = ("year_month", "country", "channel")
    pre_aggregated = labelled.groupBy(
        "year_month",
        upper_or_missing("country").alias("country"),
        upper_or_missing("channel").alias("channel"),
        when(col("is_fraud"), col("account_number")).alias("fraud_account"),
    ).agg(*alert_measures())
    return (
        pre_aggregated.cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("total_level"),
            count_distinct("fraud_account").alias("fraud_accounts"),
            *alert_totals(),
        )
        .fillna(ALL, list(dimensions))
        .select(
            "total_level", *dimensions, *ALERT_COUNTS, "fraud_accounts", "fraud_amount"
        )
    )


def merchant_fraud_rates(labelled: DataFrame) -> DataFrame:
    """Return each merchant's fraud alert rate and its ``lift`` over the overall rate."""
    merchant_totals = checkpoint(
        labelled.groupBy(
            coalesce(merchant_key(), lit(MISSING_MARKER.lower())).alias("merchant_key"),
            "account_number",
        )
        .agg(*alert_measures())
        .groupBy("merchant_key")
        .agg(count("account_number").alias("account_count"), *alert_totals())
        .select(
            "merchant_key", "txn_count", "account_count", "fraud_count", "fraud_amount"
        )
    )
    overall_rate = merchant_totals.agg(
        F.sum("fraud_count") / F.sum("txn_count")
    ).scalar()
    rate = col("fraud_count") / col("txn_count")
    return merchant_totals.withColumns(
        {"fraud_rate": rate, "lift": try_divide(rate, overall_rate)}
    )
