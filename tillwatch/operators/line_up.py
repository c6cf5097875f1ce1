"""A distributed prefix sum that avoids the single-task bottleneck of an unpartitioned window."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, pmod, xxhash64

from tillwatch.operators.literals import create_literal_table
from tillwatch.schemas import LONG, schema

# Rows are ordered by hash bucket first. The bucket count is fixed so that offsets are the same on every cluster.
NUM_BUCKETS = 8192


def assign_offsets(df: DataFrame, key: str, length: Column) -> tuple[DataFrame, int]:
    """Assign contiguous ranges from offset 0. Return the rows with ``start`` and ``length``, and the total length.

    The order depends only on the unique ``key``. Lengths are integers, so their running totals do not depend
    on the order of addition.
    """
    bucketed = df.withColumns(
        {"length": length, "_group": pmod(xxhash64(key), NUM_BUCKETS)}
    )
    bucket_lengths = dict(
        sorted(bucketed.groupBy("_group").agg(F.sum("length")).collect())
    )
    *bucket_starts, total_length = accumulate(bucket_lengths.values(), initial=0)
    offsets = create_literal_table(
        df.sparkSession,
        zip(bucket_lengths, bucket_starts, strict=True),
        schema(_group=LONG, _group_start=LONG),
    )

    bucket_window = (
        Window.partitionBy("_group")
        .orderBy(key)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    start = col("_group_start") + F.sum("length").over(bucket_window) - col("length")
    return (
        bucketed.join(broadcast(offsets), "_group").select(
            *df.columns, start.alias("start"), "length"
        ),
        total_length,
    )
