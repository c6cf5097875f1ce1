"""Compare rows that share a join key in tiles of bounded size, without materialising the pairs as rows."""

from collections.abc import Callable, Iterable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillwatch.llm.common.kernels import map_groups
from tillwatch.operators.joins import lookup_join

TileKernel = Callable[[pa.RecordBatch, pa.RecordBatch], Iterable[pa.RecordBatch]]


def map_tiles(
    stored: DataFrame,
    probes: DataFrame,
    row_weight: Column,
    kernel: TileKernel,
    schema: str,
) -> DataFrame:
    """Apply ``kernel(stored, probes)`` per tile, covering each stored/probe pair with the same ``key`` exactly once.

    Both sides have integer ``key`` and ``id`` columns. ``row_weight`` is the fraction of a block that a row occupies.
    Each side of a key is split into blocks by total weight, and every pair of blocks is a tile that can run in its
    own task. A skewed key of any size is therefore distributed across the cluster and never held in memory whole.
    """

    def count_blocks(side_filter: Column) -> Column:
        return greatest(ceil(F.sum(when(side_filter, row_weight))), lit(1))

    def run_tile(tile: pa.RecordBatch) -> Iterable[pa.RecordBatch]:
        sides = tile.filter(tile["is_stored"]), tile.filter(
            pc.invert(tile["is_stored"])
        )
        return kernel(*sides) if all(map(len, sides)) else ()

    is_stored = col("is_stored")
    combined = stored.withColumn("is_stored", lit(True)).unionByName(
        probes.withColumn("is_stored", lit(False)), allowMissingColumns=True
    )
    grid_sizes = combined.groupBy("key").agg(
        count_blocks(is_stored).alias("height"), count_blocks(~is_stored).alias("width")
    )
    with_grid = lookup_join(
        combined, grid_sizes.filter("height * width > 1"), ["key"]
    ).fillna(1, ["height", "width"])

    height, width = col("height"), col("width")
    row_start = pmod(xxhash64("id"), height) * width
    column_start = pmod(xxhash64("id"), width)
    grid_row = sequence(row_start, row_start + width - 1)
    grid_column = sequence(column_start, height * width - 1, width)
    tiled = with_grid.withColumn(
        "tile", explode(when(is_stored, grid_row).otherwise(grid_column))
    )
    return map_groups(tiled.drop("height", "width"), ["key", "tile"], run_tile, schema)
