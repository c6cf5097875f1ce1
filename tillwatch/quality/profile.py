"""Data profiling of deliveries before cleansing."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, trim, upper, when

from tillwatch import schemas
from tillwatch.functions.money import sum_or_zero
from tillwatch.functions.times import year_month
from tillwatch.operators.batches import map_batches

# Target number of values per profiling task, which also bounds the distinct values it holds in memory.
VALUES_PER_TASK = 1_500_000


def profile_text_columns(
    feed: DataFrame, values_per_task: int = VALUES_PER_TASK
) -> DataFrame:
    """Return exact counts of null, blank, padded and distinct values per delivery month and text column.

    Values are pre-aggregated per batch, which collapses frequent values before the shuffle and holds only one batch
    in memory. They are then repartitioned by cleaned value, with the partition count scaled to the size of the feed,
    and aggregated by raw value, then by cleaned value, then by column.
    """
    value = col("value")
    group_keys = ("delivery_month", "column_name")
    text_columns = schemas.get_columns_of_type(feed.schema, schemas.STRING)
    num_partitions = max(
        feed.sparkSession.sparkContext.defaultParallelism,
        feed.count() * len(text_columns) // values_per_task,
    )

    def count_rows_where(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("count")))

    batch_counts = map_batches(
        feed.select(year_month("landed_at").alias("delivery_month"), *text_columns),
        _count_values_per_batch,
        "delivery_month string, column_name string, value string, count bigint",
    )
    by_cleaned_value = (
        batch_counts.withColumn("cleaned", upper(trim(value)))
        .repartition(num_partitions, *group_keys, "cleaned")
        .groupBy(*group_keys, "cleaned", "value")
        .agg(F.sum("count").alias("count"))
        .groupBy(*group_keys, "cleaned")
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_where(value.isNull()).alias("null_rows"),
            count_rows_where(trim(value) == "").alias("blank_rows"),
            count_rows_where(~trim(value).isin("", value)).alias("padded_rows"),
            count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
        )
    )
    additive_measures = (
        "row_count",
        "null_rows",
        "blank_rows",
        "padded_rows",
        "distinct_values",
    )
    return by_cleaned_value.groupBy(*group_keys).agg(
        *[F.sum(name).alias(name) for name in additive_measures],
        count("cleaned").alias("distinct_cleaned"),
        F.max("max_length").alias("max_length"),
    )


def find_duplicate_keys(
    df: DataFrame, key: str, ignoring: Sequence[str] = ()
) -> DataFrame:
    """Return duplicate values of ``key`` as trimmed strings, flagging those whose rows conflict.

    Rows count as distinct versions if they differ in any column other than ``key`` and those in ``ignoring``.
    """
    compare_columns = [
        name for name in df.columns if name != key and name not in ignoring
    ]
    return (
        df.filter(col(key).isNotNull())
        .groupBy(trim(col(key).cast("string")).alias("key_value"), *compare_columns)
        .count()
        .groupBy("key_value")
        .agg(F.sum("count").alias("row_count"), count("*").alias("version_count"))
        .filter(col("row_count") > 1)
        .withColumn("is_conflict", col("version_count") > 1)
    )


def _count_values_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's value counts per column and delivery month. The month must be the first column."""
    for batch in batches:
        for name, values in zip(batch.schema.names[1:], batch.columns[1:], strict=True):
            pairs = pa.table({"delivery_month": batch[0], "value": values})
            counts = pairs.group_by(pairs.column_names, use_threads=False).aggregate(
                [([], "count_all")]
            )
            columns = (
                counts["delivery_month"],
                pa.repeat(name, len(counts)),
                counts["value"],
                counts["count_all"],
            )
            yield from pa.table(
                list(columns), names=["delivery_month", "column_name", "value", "count"]
            ).to_batches()
