"""Library-specific Spark settings. They control how work is distributed and never affect results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntegerSetting:
    """An integer Spark config entry with a default and a minimum value."""

    key: str
    default: int
    at_least: int

    def get(self, spark: SparkSession) -> int:
        """Return the session's value, or the default if unset. Raise ``ValueError`` if it is below the minimum."""
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < self.at_least:
            raise ValueError(
                f"{self.key} must be at least {self.at_least}, not {value}."
            )
        return value


# Maximum measured size at which a table is broadcast instead of shuffled.
BROADCAST_BYTES = IntegerSetting(
    "spark.tillwatch.broadcastBytes", default=64 * 1024 * 1024, at_least=0
)

# Minimum row count at which a join key is salted in a shuffle join.
SALTED_KEY_ROWS = IntegerSetting(
    "spark.tillwatch.saltedKeyRows", default=10_000, at_least=1
)

# Approximate maximum number of rows per window partition. Keys with more rows are split into slices.
SLICE_ROWS = IntegerSetting("spark.tillwatch.sliceRows", default=250_000, at_least=1)
