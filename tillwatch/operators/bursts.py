"""Burst detection: find rows in any sliding time window that contains enough rows with the same key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, pmod, when, zeroifnull

from tillwatch.functions.columns import one_if
from tillwatch.functions.times import MICROS_PER_SECOND, epoch_micros
from tillwatch.operators.slices import Cuts, RunningAggregate, with_running_aggregates


def find_burst_rows(
    df: DataFrame,
    keys: Sequence[str],
    window_seconds: int | Column,
    min_rows: int | Column,
) -> DataFrame:
    """Return rows in a window with at least ``min_rows`` rows of their key, with the maximum count as ``peak_count``.

    A window can slide forward until it starts on a row without losing any rows. It is therefore enough to count
    the window starting at each row, then give each row the maximum count among the windows that contain it.

    With time split into window-length blocks, a window covers one block from some offset onwards and the next
    block up to that offset (van Herk, 1992). Sorting the rows of two adjacent blocks by offset turns both steps
    into running aggregates. These take linear time, and a skewed block pair can be split at any point.
    """
    window_micros = lit(window_seconds).cast("long") * MICROS_PER_SECOND
    is_earlier = col("_is_earlier")

    def explode_block_pairs(block_rows: DataFrame) -> DataFrame:
        exploded = block_rows.withColumn("_is_earlier", explode(lit([False, True])))
        return exploded.withColumn(
            "_pair", col("_block") + one_if(is_earlier) * window_micros
        )

    micros = col("_block")
    bucketed = df.withColumn("_block", epoch_micros("txn_time"))
    bucketed = bucketed.withColumns(
        {
            "_offset": pmod(micros, window_micros),
            "_block": micros - pmod(micros, window_micros),
        }
    )
    boundaries = Cuts.measure(
        explode_block_pairs(bucketed),
        [*keys, "_pair"],
        "_offset",
        is_earlier,
        "transaction_id",
    )

    count_aggs = {
        "_own": RunningAggregate(F.sum, one_if(is_earlier), after=True),
        "_next": RunningAggregate(F.sum, one_if(~is_earlier)),
    }
    count = (1 + zeroifnull("_own") + zeroifnull("_next")).alias("_count")
    window_counts = (
        with_running_aggregates(explode_block_pairs(bucketed), boundaries, count_aggs)
        .filter(is_earlier)
        .select(*bucketed.columns, count)
    )

    max_aggs = {
        "_own": RunningAggregate(F.max, when(~is_earlier, col("_count"))),
        "_before": RunningAggregate(F.max, when(is_earlier, col("_count")), after=True),
    }
    running_maxima = with_running_aggregates(
        explode_block_pairs(window_counts), boundaries, max_aggs
    ).filter(~is_earlier)
    peak_counts = running_maxima.select(
        *df.columns, greatest("_count", "_own", "_before").alias("peak_count")
    )
    return peak_counts.filter(col("peak_count") >= min_rows)
