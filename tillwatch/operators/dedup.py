"""Deduplicate rows by key using an explicit sort order, and retrieve the dropped duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from tillwatch.functions.columns import ColumnOrName


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``.

    Spark also applies the ``row_number`` limit before the shuffle, so each task shuffles at most one row
    per key, however skewed the key is.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def get_duplicates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the duplicate rows that :func:`keep_first` drops.

    Rows are first ranked with the key salted by source partition ID, and only the first row of each salted
    group is then ranked globally. This spreads a skewed key across tasks, even if its rows are exact duplicates.
    """
    is_duplicate = (
        F.row_number().over(Window.partitionBy(*keys, "_heat").orderBy(*order_by)) > 1
    )
    salted = df.withColumn("_heat", spark_partition_id()).repartition(*keys, "_heat")
    regrouped = salted.withColumn(
        "_heat", when(is_duplicate, col("_heat"))
    ).repartition(*keys, "_heat")
    return (
        regrouped.withColumn("_lost", col("_heat").isNotNull() | is_duplicate)
        .filter("_lost")
        .drop("_heat", "_lost")
    )
