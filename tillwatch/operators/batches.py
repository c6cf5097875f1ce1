"""Helpers for running Python kernels over Arrow batches, for logic that window functions cannot express."""

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import row_number

from tillwatch.functions.columns import ColumnOrName

Kernel = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def register_pickle_by_value() -> None:
    """Pickle this library's functions by value, so that executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules["tillwatch"])


def map_batches(df: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    """Stream each partition through ``kernel`` as Arrow batches."""
    register_pickle_by_value()
    return df.mapInArrow(kernel, schema)


def iter_row_values(batch: pa.RecordBatch, *columns: str) -> Iterator[tuple]:
    """Iterate over a batch's rows as Python tuples inside a kernel. ``columns`` must not contain nulls."""
    return zip(
        *[batch[name].to_numpy(zero_copy_only=False).tolist() for name in columns],
        strict=True
    )


def rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch the output of :func:`sort_into_groups` inside a kernel, so that batches end on group boundaries."""
    buffered = []
    for batch in batches:
        group_starts = np.flatnonzero(
            batch["starts_group"].to_numpy(zero_copy_only=False)
        )
        if len(group_starts) and (buffered or group_starts[-1]):
            yield pa.concat_batches([*buffered, batch.slice(0, group_starts[-1])])
            buffered = []
            batch = batch.slice(group_starts[-1])
        buffered.append(batch)
    if buffered:
        yield pa.concat_batches(buffered)


def sort_into_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Sort rows into contiguous groups ordered by ``order_by``, flagging each first row with ``starts_group``.

    A kernel can then stream groups of any size one batch at a time, without holding a whole group in memory.
    """
    starts_group = row_number().over(Window.partitionBy(*keys).orderBy(*order_by)) == 1
    return df.withColumn("starts_group", starts_group).sortWithinPartitions(
        *keys, *order_by
    )
