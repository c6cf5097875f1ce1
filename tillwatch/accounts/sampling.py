"""Random sampling of accounts with replacement, with probability proportional to usage weight."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    call_function,
    col,
    explode,
    floor,
    last,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from tillwatch.accounts.master import usage_weight
from tillwatch.operators.line_up import assign_offsets
from tillwatch.operators.literals import create_literal_table
from tillwatch.schemas import LONG, schema
from tillwatch.session import get_shuffle_partitions

CUMULATIVE_WEIGHT_BITS = 62


def sample_accounts(accounts: DataFrame, num_draws: int, seed: int) -> DataFrame:
    """Return ``draw_no`` and ``account_number`` for independent draws, deterministic for a given seed and accounts.

    Uses inverse transform sampling: each account gets an interval of the cumulative weight range, and each
    draw a uniform point in that range. The range is partitioned into equal-width buckets, and sorting a bucket
    places each point after the start of the interval that contains it. Points are uniform, so buckets stay
    balanced even when the weights are heavily skewed.
    """
    spark = accounts.sparkSession
    if num_draws == 0:
        return create_literal_table(
            spark, [], schema(draw_no=LONG, account_number=LONG)
        )
    intervals, total_weight = _build_weight_intervals(accounts)
    bucket_width = total_weight // (4 * get_shuffle_partitions(spark)) + 1

    def get_bucket(point: Column) -> Column:
        return call_function("div", point, lit(bucket_width))

    start = col("start")
    overlapping_buckets = sequence(
        get_bucket(start), get_bucket(start + col("length") - 1)
    )
    interval_starts = intervals.select(
        "account_number",
        start.alias("point"),
        explode(overlapping_buckets).alias("block"),
    )

    uniform = shiftrightunsigned(xxhash64(lit(seed), "id"), 11) / float(2**53)
    point = least(floor(uniform * total_weight), lit(total_weight - 1))
    points = spark.range(1, num_draws + 1).select(
        col("id").alias("draw_no"), point.alias("point")
    )

    bucket_window = Window.partitionBy("block").orderBy(
        "point", asc_nulls_first("draw_no")
    )
    sampled_account = last("account_number", ignorenulls=True).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        interval_starts.unionByName(
            points.withColumn("block", get_bucket(col("point"))),
            allowMissingColumns=True,
        )
        .select("draw_no", sampled_account.alias("account_number"))
        .filter(col("draw_no").isNotNull())
    )


def _build_weight_intervals(accounts: DataFrame) -> tuple[DataFrame, int]:
    """Return the accounts' cumulative weight intervals and the total weight.

    Weights are scaled to the largest integers whose sum cannot overflow.
    """
    weight = usage_weight(accounts)
    weighted = accounts.filter(weight > 0)
    count, max_weight = weighted.agg(F.count("*"), F.max(weight)).first()
    if count == 0:
        raise ValueError("There is no account with a positive weight to draw from.")
    return assign_offsets(
        weighted,
        "account_number",
        floor(weight / max_weight * 2 ** (CUMULATIVE_WEIGHT_BITS - count.bit_length()))
        + 1,
    )
