"""Sessionization: group each key's rows into sessions separated by an inactivity gap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    collect_set,
    count_if,
    flatten,
    sort_array,
)

from tillwatch.functions.columns import ColumnOrName
from tillwatch.functions.times import period_number, seconds_between


def merge_into_sessions(
    intervals: DataFrame,
    keys: Sequence[str],
    gap_seconds: int,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Merge each key's intervals that are at most ``gap_seconds`` apart into sessions.

    An interval runs from ``first_time`` to ``last_time``; it may be a single event or an existing session.
    ``aggregates`` must support re-aggregation of their own output, such as ``sum(n) AS n``.

    Intervals that start in the same time bucket of ``gap_seconds`` always share a session, so they are pre-aggregated
    before the shuffle. This leaves at most one row per key and time bucket, even for a hot key.
    """
    agg_exprs = [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        *aggregates,
    ]
    periods = intervals.groupBy(
        *keys, period_number("first_time", gap_seconds).alias("_period")
    ).agg(*agg_exprs)

    window = Window.partitionBy(*keys).orderBy("_period")
    previous_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_id = count_if("_after_gap").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        periods.withColumn(
            "_after_gap", seconds_between(previous_end, "first_time") > gap_seconds
        )
        .withColumn("_session", session_id)
        .groupBy(*keys, "_session")
        .agg(*agg_exprs)
        .drop("_session")
    )


def union_of_sets(values: ColumnOrName) -> Column:
    """Aggregate arrays of low-cardinality values, such as rule names, into their sorted union."""
    return sort_array(array_distinct(flatten(collect_set(values))))
