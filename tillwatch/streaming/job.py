"""Shared building blocks for streaming jobs: file sources, checkpointing and query startup."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillwatch.schemas import STRING, schema
from tillwatch.session import (
    SHUFFLE_PARTITIONS_SETTING,
    set_defaults,
    get_shuffle_partitions,
)
from tillwatch.sources.warehouse import TableSpec, Warehouse

# Keep state that grows with the dataset on disk, and upload only its changelog after each micro-batch.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class LandingDirectory:
    """A landing directory for Parquet files with a fixed schema. A backlog is read in bounded micro-batches."""

    folder: str
    schema: StructType
    files_per_batch: int = 10_000

    def deliver(self, df: DataFrame) -> None:
        """Append ``df`` to the directory as new Parquet files."""
        df.selectExpr(*self.schema.names).write.mode("append").parquet(self.folder)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the directory as a streaming DataFrame."""
        # By default Spark ignores files over a week older than the newest one, which can skip late-arriving files.
        reader = spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d"
        )
        return reader.schema(self.schema).parquet(self.folder)


class StreamJob(ABC):
    """Base class for jobs that stream from one or more landing directories into a warehouse.

    On restart, a job resumes from its checkpoint in the warehouse. ``reads`` declares the required columns of
    each source. The files may contain additional columns.
    """

    name: ClassVar[str]
    reads: ClassVar[Sequence[StructType]]
    output_mode: ClassVar[str] = "append"
    settings: ClassVar[Mapping[str, str]] = {}

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the transformations that Spark runs incrementally. By default, pass a single stream through."""
        (stream,) = streams
        return stream

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, because Spark can replay the last batch after a restart."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's currently stored output."""

    def start(
        self, *sources: LandingDirectory, every: str | None = None
    ) -> StreamingQuery:
        """Start the query with the trigger interval ``every``, such as "1 minute".

        Without an interval, the query processes all available files and then stops.
        """
        spark = self.warehouse.spark
        writer = (
            self.transform(*[source.stream(spark) for source in sources])
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.warehouse.path("checkpoints", self.name))
            .foreachBatch(self.write_batch)
        )
        with _temporary_conf_defaults(
            spark,
            {
                SHUFFLE_PARTITIONS_SETTING: str(get_shuffle_partitions(spark)),
                **self.settings,
            },
        ):
            return (
                writer.trigger(processingTime=every)
                if every
                else writer.trigger(availableNow=True)
            ).start()

    def catch_up(self, *sources: LandingDirectory) -> None:
        """Process all files that have arrived since the last run, blocking until done."""
        self.start(*sources).awaitTermination()


class AppendJob(StreamJob):
    """An append-only job. Each micro-batch overwrites its own table partition, so replays are idempotent."""

    columns: ClassVar[StructType]

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.table = warehouse.table(build_batch_table_spec(self.name, self.columns))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the micro-batch to its own partition."""
        self.table.write_partitions(add_batch_id(batch_df, batch_id))

    def read(self) -> DataFrame:
        """Return all rows written so far."""
        return self.table.read().drop("batch_id")


def build_batch_table_spec(name: str, data_schema: StructType) -> TableSpec:
    """Build the spec for a table partitioned by ``batch_id``."""
    return TableSpec(
        name, schema(data_schema, batch_id=STRING), partition_by="batch_id"
    )


def add_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    """Add the ``batch_id`` partition column defined by :func:`build_batch_table_spec`."""
    return df.withColumn("batch_id", lit(str(batch_id)))


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set on the session, so a query can copy them at startup."""
    applied_keys = set_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
