"""Helpers for running NumPy kernels on size-limited Arrow data: per row, per batch or per group."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    pmod,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillwatch.operators.batches import Kernel, map_batches, register_pickle_by_value
from tillwatch.session import set_defaults, get_shuffle_partitions

# A kernel needs about 20 times its batch size in working memory.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 1024 * 1024)}

GroupKernel = Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]


def sanitise_text(name: str = "text") -> Column:
    """Prepare a text column for kernels, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(name), lit("")).alias(name)


def map_small_batches(df: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    """Stream each partition through ``kernel`` in batches of a few megabytes."""
    set_defaults(df.sparkSession, BATCH_SETTINGS)
    return map_batches(df, kernel, schema)


def with_kernel_columns(
    df: DataFrame, kernel: Kernel, result_schema: pa.Schema, *inputs: Column
) -> DataFrame:
    """Add the columns in ``result_schema``, which ``kernel`` computes row-wise from ``inputs``.

    Only ``inputs`` are sent from the JVM to Python. Existing columns with the same name as a result are replaced.
    """

    def apply_kernel(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            batch.to_struct_array()
            for batch in kernel(map(pa.RecordBatch.from_struct_array, arrays))
        )

    set_defaults(df.sparkSession, BATCH_SETTINGS)
    register_pickle_by_value()
    result_struct = arrow_udf(apply_kernel, from_arrow_schema(result_schema))(
        struct(*inputs)
    )
    passthrough_columns = [
        quoted_col(name)
        for name in df.columns
        if name.lower() not in result_schema.names
    ]
    # Unpack the struct with a generator so that filter pushdown cannot evaluate the UDF a second time.
    return df.select(*passthrough_columns, inline(array(result_struct)))


def quoted_col(name: str) -> Column:
    """Return the column named ``name``, quoted so that dots and backticks are treated literally."""
    return col("`" + name.replace("`", "``") + "`")


def map_groups(
    df: DataFrame, keys: Sequence[str], kernel: GroupKernel, schema: str
) -> DataFrame:
    """Group by the integer ``keys`` and pass each group to ``kernel`` as one batch. Callers must keep groups small.

    Groups that differ only in the last key are assigned to partitions round-robin, which causes less skew than hashing.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _iter_groups(batches, keys):
            yield from kernel(group)

    n_partitions = get_shuffle_partitions(df.sparkSession)
    partition_id = pmod(
        F.hash(lit(0), *keys[:-1]).cast("long") + col(keys[-1]), lit(n_partitions)
    ).cast("int")
    return map_small_batches(
        df.repartitionById(n_partitions, partition_id).sortWithinPartitions(*keys),
        apply,
        schema,
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return np.flatnonzero(starts)


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the start offset of each list in ``lists.flatten()``, followed by the end offset of the last list."""
    offsets = lists.offsets.to_numpy()
    return offsets - offsets[0]


def as_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _iter_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    slices, current_key = [], None
    for batch in batches:
        key_columns = [batch[key].to_numpy() for key in keys]
        for start, end in pairwise([*find_run_starts(*key_columns), len(batch)]):
            key = [column[start] for column in key_columns]
            if slices and key != current_key:
                yield pa.concat_batches(slices)
                slices = []
            slices.append(batch.slice(start, end - start))
            current_key = key
    if slices:
        yield pa.concat_batches(slices)
