"""Find the most frequent accounts and merchants in the feed without computing an exact count for every key."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    expr,
    inline,
    lit,
    nullif,
    spark_partition_id,
)

from tillwatch.functions.transactions import merchant_key

# Per-partition sketches are first merged into this many groups, so that no single task merges them all.
MERGE_GROUPS = 256

# With COUNTERS_PER_SHARE / share counters, a frequent-items sketch has an error below one fifth of that share.
COUNTERS_PER_SHARE = 20


def find_heavy_hitters(raw_txns: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every account and merchant that appears in at least ``min_share`` of the rows.

    Less frequent keys may also be returned, but none below half of ``min_share``.
    """
    num_counters = ceil(COUNTERS_PER_SHARE / min_share)
    top_k = ceil(2 / min_share)
    keys = create_map(
        lit("account"),
        col("account_number").cast("string"),
        lit("merchant"),
        nullif(merchant_key(), lit("")),
    )
    return (
        raw_txns.select(explode(keys).alias("key_kind", "key_value"))
        .groupBy("key_kind", spark_partition_id() % MERGE_GROUPS)
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(key_value, {num_counters})").alias("sketch"),
        )
        .groupBy("key_kind")
        .agg(
            F.sum("rows").alias("total_rows"),
            expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        )
        .select(
            "key_kind",
            inline(expr(f"approx_top_k_estimate(sketch, {top_k})")),
            "total_rows",
        )
        .toDF("key_kind", "key_value", "approx_rows", "total_rows")
        .filter(
            col("key_value").isNotNull()
            & (col("approx_rows") >= 0.75 * min_share * col("total_rows"))
        )
    )
