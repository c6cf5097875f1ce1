"""Helpers for reading corpus tables, deduplicating by id and sampling deterministically."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, shiftrightunsigned, struct, to_json, xxhash64

from tillwatch.functions.columns import ColumnOrName
from tillwatch.operators.dedup import keep_first
from tillwatch.operators.joins import plan_lookup


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, repartitioning it if it has too few input splits to use every core."""
    df = spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")
    parallelism = spark.sparkContext.defaultParallelism
    needs_repartition = (
        len(df.inputFiles()) < parallelism and df.rdd.getNumPartitions() < parallelism
    )
    return df.repartition(parallelism) if needs_repartition else df


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Drop rows with a null id and keep one row per id, choosing the one whose JSON representation sorts first.

    Only the id column and the rows with duplicate ids are shuffled.
    """
    df = df.filter(col(id_column).isNotNull())
    duplicate_ids = (
        df.groupBy(col(id_column).alias("id")).count().filter("count > 1").select("id")
    )
    if duplicate_ids.isEmpty():
        return df
    packed = df.select(col(id_column).alias("id"), struct("*").alias("row"))
    plan = plan_lookup(packed, duplicate_ids, ["id"])
    deduplicated = keep_first(
        plan.join(packed, duplicate_ids, "left_semi"), ["id"], [to_json("row")]
    )
    return (
        plan.join(packed, duplicate_ids, "left_anti")
        .unionByName(deduplicated)
        .select("row.*")
    )


def deterministic_uniform(*seeds: ColumnOrName) -> Column:
    """Return a pseudorandom value in [0, 1) that depends only on ``seeds``, so it is stable across task retries."""
    return shiftrightunsigned(xxhash64(*seeds), 11) / 2.0**53


def bounded_sample(
    df: DataFrame, sample_size: int, total_rows: int, *seeds: ColumnOrName
) -> DataFrame:
    """Sample up to ``sample_size`` of the ``total_rows`` rows, taking those with the lowest hash of ``seeds``.

    A pre-filter limits the sort to about twice ``sample_size`` rows.
    """
    sample_key = deterministic_uniform(*seeds)
    return (
        df.filter(sample_key * total_rows < 2 * sample_size)
        .orderBy(sample_key)
        .limit(sample_size)
    )
