"""Join strategies that adapt to dimension table size and key skew."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegralType,
    TimestampNTZType,
)

from tillwatch.session import get_shuffle_partitions
from tillwatch.settings import BROADCAST_BYTES, SALTED_KEY_ROWS

# Per-row and per-field overhead in a broadcast hash table, excluding variable-length values.
ROW_OVERHEAD_BYTES = 48
FIELD_BYTES = 8
FIXED_WIDTH_TYPES = (BooleanType, DateType, DoubleType, IntegralType, TimestampNTZType)

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
MAX_SALTED_KEYS = 1000
SAMPLED_ROWS_PER_SALTED_KEY = 100


def fits_broadcast_limit(df: DataFrame) -> bool:
    """Scan ``df`` and return whether its estimated size is within the broadcast limit."""
    variable_width_columns = [
        field.name
        for field in df.schema
        if not isinstance(field.dataType, FIXED_WIDTH_TYPES)
    ]
    lengths = [
        zeroifnull(octet_length(col(name).cast("string")))
        for name in variable_width_columns
    ]
    row_bytes = sum(lengths, lit(ROW_OVERHEAD_BYTES + FIELD_BYTES * len(df.columns)))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES.get(
        df.sparkSession
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` fits the broadcast limit. Intended for joins without key skew."""
    return broadcast(df) if fits_broadcast_limit(df) else df


@dataclass(frozen=True)
class BroadcastLookup:
    """Join strategy that broadcasts a small dimension table to avoid shuffling the fact table."""

    keys: Sequence[str]

    def arrange(self, facts: DataFrame) -> DataFrame:
        """Return ``facts`` unchanged, since repeated broadcast joins need no pre-partitioning."""
        return facts

    def join(self, facts: DataFrame, dimension: DataFrame, how: str) -> DataFrame:
        """Join ``facts`` to the broadcast ``dimension``."""
        return facts.join(broadcast(dimension), list(self.keys), how)


@dataclass(frozen=True)
class SaltedLookup:
    """Shuffle join strategy that salts hot keys by input partition to preserve their parallelism."""

    keys: Sequence[str]
    frequent_hashes: Sequence[int]

    def arrange(self, facts: DataFrame) -> DataFrame:
        """Salt and repartition ``facts``. Persist the result to join it repeatedly without another shuffle."""
        return self._salted(facts).repartition(
            get_shuffle_partitions(facts.sparkSession), *self.keys, self._salt
        )

    def join(self, facts: DataFrame, dimension: DataFrame, how: str) -> DataFrame:
        """Join ``facts`` to ``dimension``, replicating hot-key dimension rows for every salt value."""
        replicated = dimension.withColumn(
            self._salt, explode(sequence(lit(0), self._salts(facts) - 1))
        )
        return (
            self._salted(facts)
            .join(replicated, [*self.keys, self._salt], how)
            .drop(self._salt)
        )

    @property
    def _salt(self) -> str:
        return "_".join(["_salt", *self.keys])

    def _salts(self, facts: DataFrame) -> Column:
        is_hot_key = xxhash64(*self.keys).isin(list(self.frequent_hashes))
        return when(is_hot_key, get_shuffle_partitions(facts.sparkSession)).otherwise(1)

    def _salted(self, facts: DataFrame) -> DataFrame:
        if self._salt in facts.columns:
            return facts
        return facts.withColumn(self._salt, spark_partition_id() % self._salts(facts))


def plan_lookup(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str]
) -> BroadcastLookup | SaltedLookup:
    """Choose a join strategy from dimension size and key skew. It can be reused for tables of similar size and skew.

    Hot keys are detected by sampling, which affects only partitioning and never the result.
    """
    if fits_broadcast_limit(dimension):
        return BroadcastLookup(keys)
    salt_threshold = SALTED_KEY_ROWS.get(facts.sparkSession)
    fraction = min(1.0, SAMPLED_ROWS_PER_SALTED_KEY / salt_threshold)
    key_counts = (
        facts.sample(fraction, seed=0).groupBy(xxhash64(*keys).alias("key")).count()
    )
    hot_keys = (
        key_counts.filter(col("count") >= salt_threshold * fraction)
        .orderBy(desc("count"), "key")
        .take(MAX_SALTED_KEYS)
    )
    return SaltedLookup(keys, [row.key for row in hot_keys])


def lookup_join(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed ``facts`` to a ``dimension`` of any size that has few rows per key.

    Size estimation evaluates the dimension, so checkpoint it first if it is expensive to compute.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup keeps or filters facts; it cannot be a {how} join.")
    return plan_lookup(facts, dimension, keys).join(facts, dimension, how)
