"""Mix sources to target weights using Poisson resampling.

Each document is replicated a random number of times, with a mean equal to its source's repetition rate. This handles
both downsampling large sources and upsampling small ones, and lets tasks process each document independently.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    map_from_arrays,
    sequence,
    sqrt,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tillwatch.llm.common.kernels import quoted_col
from tillwatch.llm.common.rows import deterministic_uniform
from tillwatch.operators.joins import lookup_join
from tillwatch.session import checkpoint, get_shuffle_partitions

# Maximum number of copies of one document that a single task is expected to generate.
COPIES_PER_CHUNK = 256

_ADDED_COLUMNS = ("target_share", "repetition_rate", "copy_number", "shuffle_key")


def weights_by_source(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up weights by source name. Unlisted and null sources get ``default``."""
    if not all(
        math.isfinite(weight) and weight >= 0 for weight in (*weights.values(), default)
    ):
        raise ValueError("Weights must be finite and not negative.")
    weight_map = map_from_arrays(
        lit(list(weights)).cast("array<string>"), lit([*map(float, weights.values())])
    )
    return coalesce(try_element_at(weight_map, col("source")), lit(float(default)))


def temperature_weights(temperature: float) -> Column:
    """Return weights that are proportional to source size at ``temperature`` 1 and approach uniform as it grows."""
    if temperature <= 0:
        raise ValueError(f"The temperature must be positive, not {temperature}.")
    return F.pow("size", 1 / temperature)


def mix_sources(
    docs: DataFrame,
    weight: Column,
    size: Column | None = None,
    total: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """Resample documents so that the expected share of each ``source`` is proportional to ``weight``.

    ``weight`` may reference the source's name as ``source`` and its total size as ``size``. The total is the sum of
    the per-document ``size`` expression (e.g. a token count), which defaults to 1. ``total`` is the target size of
    the mix and defaults to the size of ``docs``.

    Returns one row per copy, globally ordered by a random ``shuffle_key``. Each row has all columns of ``docs``, its
    source's ``target_share`` and ``repetition_rate``, and a 1-based ``copy_number``. Existing columns with those names
    are overwritten. Sampling and ordering depend only on ``seed``, ``doc_id`` and ``text``, never on partitioning.

    A null source is treated as a regular source. Null or negative sizes and weights count as zero, and sources with
    zero size or weight are dropped. Rows with null ids or texts are sampled normally, duplicate rows each get the same
    number of copies, and empty input produces empty output.
    """
    # Wrap the source in a struct to make the join key null-safe.
    doc_sizes = docs.select(
        struct("source").alias("key"), (lit(1) if size is None else size).alias("size")
    )
    rates, max_rate = _compute_repetition_rates(doc_sizes, weight, total)
    packed = docs.select(
        struct("source").alias("key"),
        xxhash64(lit(seed), "doc_id", "text").alias("seed"),
        struct(
            *[
                quoted_col(name)
                for name in docs.columns
                if name.lower() not in _ADDED_COLUMNS
            ]
        ).alias("row"),
    )
    joined = lookup_join(packed, rates, ["key"], "inner")
    joined = joined.withColumn(
        "copies",
        poisson_quantile(col("repetition_rate"), deterministic_uniform("seed")),
    )
    if max_rate <= COPIES_PER_CHUNK:
        copies = _explode_copies(joined, lit(1), col("copies"))
    else:
        is_high_rate = col("repetition_rate") > COPIES_PER_CHUNK
        low_rate_copies = _explode_copies(
            joined.filter(~is_high_rate), lit(1), col("copies")
        )
        copies = low_rate_copies.unionByName(
            _explode_copies_in_chunks(joined.filter(is_high_rate))
        )

    keyed = copies.withColumn(
        "shuffle_key", deterministic_uniform("seed", "copy_number")
    ).select("row.*", *_ADDED_COLUMNS)
    # The keys are uniform, so the partition bounds are known up front. This avoids a global sort's sampling pass.
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    return keyed.repartitionById(
        num_partitions, (col("shuffle_key") * num_partitions).cast("int")
    ).sortWithinPartitions("shuffle_key")


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``probability``.

    The PMF is computed in log space because P(X = 0) underflows for means above 745.
    """

    def make_state(count: Column, log_mass: Column, prev_cdf: Column) -> Column:
        return struct(
            count.alias("count"),
            log_mass.alias("log_mass"),
            (prev_cdf + exp(log_mass)).alias("total"),
        )

    def update_state(acc: Column, count: Column) -> Column:
        next_state = make_state(
            count, acc["log_mass"] + log(mean / count), acc["total"]
        )
        return when(acc["total"] > probability, acc).otherwise(next_state)

    # The tail probability beyond this count is below double-precision machine epsilon.
    max_count = ceil(mean + 9 * sqrt(mean) + 12)
    initial_state = make_state(lit(0).cast("long"), -mean, lit(0.0))
    return aggregate(
        sequence(lit(1), max_count),
        initial_state,
        update_state,
        lambda acc: acc["count"],
    )


def _compute_repetition_rates(
    doc_sizes: DataFrame, weight: Column, total: float | None
) -> tuple[DataFrame, float]:
    """Return the target share and repetition rate of each source in the mix, along with the maximum rate."""
    sources = doc_sizes.groupBy("key").agg(
        F.sum(greatest(col("size").cast("double"), lit(0.0))).alias("size")
    )
    sources = checkpoint(
        sources.filter("size > 0").withColumn("source", col("key.source"))
    )
    sources = sources.withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
    weight_sum, size_sum, max_ratio = sources.agg(
        F.sum("weight"), F.sum("size"), expr("max(weight / size)")
    ).first()
    scale = (size_sum if total is None else total) / weight_sum if weight_sum else 0.0
    rates = sources.filter(col("weight") * scale > 0).select(
        "key",
        (col("weight") / (weight_sum or 1.0)).alias("target_share"),
        (col("weight") * scale / col("size")).alias("repetition_rate"),
    )
    return rates, (max_ratio or 0.0) * scale


def _explode_copies(df: DataFrame, first: Column, last: Column) -> DataFrame:
    return df.withColumn(
        "copy_number", explode(when(first <= last, sequence(first, last)))
    )


def _explode_copies_in_chunks(df: DataFrame) -> DataFrame:
    """Split each document's copy range into chunks and repartition them before exploding, to avoid skew."""
    chunks = df.filter("copies > 0").withColumn(
        "run", explode(sequence(lit(1), "copies", lit(COPIES_PER_CHUNK)))
    )
    chunks = chunks.repartition(get_shuffle_partitions(df.sparkSession), "seed", "run")
    return _explode_copies(
        chunks, col("run"), least("copies", col("run") + COPIES_PER_CHUNK - 1)
    ).drop("run")
