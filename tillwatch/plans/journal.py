"""Build the journal: all transactions in chronological order with gapless sequence numbers."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from tillwatch.functions.times import year_month
from tillwatch.functions.transactions import HISTORY_ORDER, has_time
from tillwatch.operators.literals import create_literal_table
from tillwatch.schemas import INT, LONG, STRING, schema
from tillwatch.session import checkpoint, get_shuffle_partitions

# Spark pads part-file numbers to five digits, so file names sort in task order up to this many tasks.
MAX_JOURNAL_TASKS = 99_999

_OFFSETS_SCHEMA = schema(
    _part=INT, year_month=STRING, _book_offset=LONG, _month_offset=LONG
)


def number_chronologically(transactions_df: DataFrame) -> DataFrame:
    """Assign 1-based global and per-month sequence numbers. Output partitions and rows are in sequence order.

    A global window would run as a single task. Instead, the data is range-partitioned and sorted, each task
    numbers its own partition, and offsets are derived from the partition row counts. The offsets table has one
    row per partition and month, regardless of input size.
    """
    spark = transactions_df.sparkSession
    # Range boundaries are sampled, so checkpoint to ensure both later passes see the same partitioning.
    sorted_df = checkpoint(
        transactions_df.filter(has_time())
        .select("transaction_id", "txn_time")
        .repartitionByRange(
            min(get_shuffle_partitions(spark), MAX_JOURNAL_TASKS), *HISTORY_ORDER
        )
        .sortWithinPartitions(*HISTORY_ORDER)
        .withColumn("year_month", year_month("txn_time"))
        .withColumns(
            {"_part": spark_partition_id(), "_position": monotonically_increasing_id()}
        )
    )
    partition_stats = (
        sorted_df.groupBy("_part", "year_month")
        .agg(F.min("_position").alias("start"), count("*"))
        .collect()
    )

    offsets, month_counts = [], Counter()
    for partition_id, month, start, row_count in sorted(
        partition_stats, key=lambda row: row.start
    ):
        offsets.append(
            (
                partition_id,
                month,
                month_counts.total() + 1 - start,
                month_counts[month] + 1 - start,
            )
        )
        month_counts[month] += row_count

    return sorted_df.join(
        broadcast(create_literal_table(spark, offsets, _OFFSETS_SCHEMA)),
        ["_part", "year_month"],
    ).select(
        "transaction_id",
        "txn_time",
        "year_month",
        (col("_position") + col("_book_offset")).alias("sequence_no"),
        (col("_position") + col("_month_offset")).alias("month_sequence_no"),
    )


def write_journal(transactions_df: DataFrame, path: str) -> DataFrame:
    """Write the journal as Parquet to a new folder and read it back. File names sort in sequence order."""
    journal_df = number_chronologically(transactions_df)
    journal_df.write.parquet(path)
    return transactions_df.sparkSession.read.schema(journal_df.schema).parquet(path)
