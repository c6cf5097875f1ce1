"""Reconciliation of row counts and amounts across the raw, silver and gold layers."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, grouping, lit, when

from tillwatch.cleansing.standardise import BAD_TIME, DUPLICATE
from tillwatch.functions.money import cents, from_cents, round_money, sum_or_zero
from tillwatch.functions.text import trim_or_missing
from tillwatch.functions.times import (
    UNKNOWN_MONTH,
    month_start,
    parse_feed_time,
    year_month,
)
from tillwatch.session import checkpoint


class ReconciliationError(RuntimeError):
    """Raised when rows are lost or duplicated between layers."""


def reconcile_layers(
    raw: DataFrame,
    silver: DataFrame,
    gold: DataFrame,
    rejected: DataFrame | None = None,
) -> DataFrame:
    """Return row counts and amount totals by layer for each transaction month.

    The inputs are counted independently. If ``rejected`` is omitted, reject counts are derived from the ids and
    timestamps in ``raw``. Raises :class:`ReconciliationError` unless, in every month, each raw row
    was either rejected or cleansed and each cleansed row was labelled.
    """
    txn_time = parse_feed_time("txn_time")
    feed = raw.select(
        trim_or_missing("transaction_id"), txn_time, cents(round_money("amount"))
    ).toDF("id", "time", "cents")
    row_count = count("*")
    partial_totals = [
        silver.groupBy("year_month").agg(row_count.alias("silver_rows")),
        gold.groupBy("year_month").agg(
            row_count.alias("gold_rows"), F.sum(cents("amount")).alias("gold_cents")
        ),
    ]
    if rejected is None:
        partial_totals.append(_compute_raw_partial_totals(feed))
    else:
        reject_counts = [
            count_if(col("reason") == reason).alias(f"{reason}_rows")
            for reason in (BAD_TIME, DUPLICATE)
        ]
        partial_totals.append(rejected.groupBy(_month_of(txn_time)).agg(*reject_counts))
        partial_totals.append(
            feed.groupBy(_month_of(feed.time)).agg(
                row_count.alias("raw_rows"), F.sum("cents").alias("raw_cents")
            )
        )

    prefixes = ("raw", BAD_TIME, DUPLICATE, "silver", "gold")
    counts = [
        sum_or_zero(f"{prefix}_rows").alias(f"{prefix}_rows") for prefix in prefixes
    ]
    amounts = [
        from_cents(sum_or_zero(f"{layer}_cents")).alias(f"{layer}_amount")
        for layer in ("raw", "gold")
    ]
    report = checkpoint(
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            partial_totals,
        )
        .groupBy("year_month")
        .agg(*counts, *amounts)
    )
    _assert_balanced(report)
    return report


def _month_of(timestamp: Column) -> Column:
    return coalesce(year_month(timestamp), lit(UNKNOWN_MONTH)).alias("year_month")


def _compute_raw_partial_totals(feed: DataFrame) -> DataFrame:
    """Compute partial aggregates for the raw layer in a single scan.

    A month's duplicate count is its valid row count minus one for each id whose latest version falls in that month.
    """
    is_month_group = grouping("id") == 1
    has_valid_time = F.max("time").isNotNull()
    row_count = count("*")
    groups = feed.withColumn("month", month_start("time")).groupingSets(
        [["month"], ["id"]], "month", "id"
    )
    return groups.agg(
        _month_of(F.max("time")),
        when(is_month_group, row_count).alias("raw_rows"),
        when(is_month_group, F.sum("cents")).alias("raw_cents"),
        when(is_month_group & ~has_valid_time, row_count).alias("bad_time_rows"),
        when(has_valid_time, when(is_month_group, row_count).otherwise(-1)).alias(
            "duplicate_rows"
        ),
    ).drop("month", "id")


def _assert_balanced(report: DataFrame) -> None:
    expected_raw_rows = (
        col("bad_time_rows") + col("duplicate_rows") + col("silver_rows")
    )
    mismatches = report.filter(
        (col("raw_rows") != expected_raw_rows)
        | (col("silver_rows") != col("gold_rows"))
    ).collect()
    if mismatches:
        details = [
            f"{row.year_month} has {row.raw_rows} raw rows, {row.bad_time_rows} with a bad time, "
            f"{row.duplicate_rows} duplicates, {row.silver_rows} cleansed and {row.gold_rows} curated"
            for row in sorted(mismatches)
        ]
        raise ReconciliationError(f"The layers do not balance: {'; '.join(details)}.")
