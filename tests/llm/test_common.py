"""Tests for tiled joins, bounded sampling and deduplication by ID."""

import pyarrow as pa
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tests.llm.support import LARGE_SCALE_CONF, configured, table
from tillwatch.llm.common.rows import bounded_sample, deduplicate_by_id
from tillwatch.llm.common.tiles import map_tiles


def test_map_tiles_processes_each_pair_once_and_splits_hot_key(spark):
    def summarise_tile(build_side, probe_side):
        id_sums = [sum(side["id"].to_pylist()) for side in (build_side, probe_side)]
        yield pa.record_batch(
            {
                "rows": [len(build_side) + len(probe_side)],
                "checksum": [id_sums[0] * id_sums[1]],
            }
        )

    df = spark.range(1, 3001).withColumn(
        "key", when(col("id") <= 1000, 0).otherwise(col("id") % 100 + 1)
    )
    with configured(spark, LARGE_SCALE_CONF):
        tiles = map_tiles(
            df, df, lit(1 / 100), summarise_tile, "rows long, checksum long"
        )
        tiles = tiles.withColumn("task", spark_partition_id()).collect()

    assert sum(tile.checksum for tile in tiles) == sum(
        total**2 for _, total in df.groupBy("key").sum("id").collect()
    )
    assert max(tile.rows for tile in tiles) < 300
    assert len({tile.task for tile in tiles if tile.rows > 100}) == 8


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        bounded_sample(
            spark.range(0, 5000, 1, num_partitions), 100, 5000, "id"
        ).collect()
        for num_partitions in (1, 7)
    ]
    assert samples[0] == samples[1]
    assert len(samples[0]) == 100


def test_deduplication_keeps_one_row_per_id(spark):
    df = table(
        spark,
        [(1, "b"), (1, "a"), (1, "a"), (2, None), (None, "c")],
        "doc_id long, id string",
    )
    assert sorted(deduplicate_by_id(df, "doc_id").collect()) == [(1, "a"), (2, None)]
