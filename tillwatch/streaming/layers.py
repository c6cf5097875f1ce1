"""Streaming jobs that incrementally update the medallion layers. The layer tables are their only state.

Layers created by these jobs are partitioned by day, so a micro-batch rewrites only the affected days.
"""

from pyspark.sql import DataFrame

from tillwatch import schemas
from tillwatch.cleansing.standardise import bad_time_rows
from tillwatch.functions.transactions import has_time
from tillwatch.operators.joins import broadcast_if_small
from tillwatch.plans.layers import Layers
from tillwatch.plans.reload import plan_delivery, apply_delivery
from tillwatch.plans.series import AffectedSeries
from tillwatch.plans.stages import QUARANTINE, land_delivery
from tillwatch.rules.rulebook import DEFAULT_THRESHOLDS, Thresholds
from tillwatch.session import checkpoint, run_concurrently
from tillwatch.streaming.job import StreamJob, build_batch_table_spec, add_batch_id


class CleansingStream(StreamJob):
    """Cleanses raw rows into the silver layer. A redelivered ID replaces the stored row only if its version is newer."""

    name = "cleansing"
    reads = (schemas.RAW_FEED,)

    def __init__(self, layers: Layers):
        super().__init__(layers.warehouse)
        self.silver = layers.by_day().silver
        self.quarantine = layers.warehouse.table(
            build_batch_table_spec("stream_quarantine", QUARANTINE.schema)
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Quarantine rows without a valid timestamp and upsert the rest into the silver layer."""
        run_concurrently(
            self.warehouse.spark,
            lambda: self.silver.apply(plan_delivery(self.silver, batch_df)),
            lambda: self.quarantine.write_partitions(
                add_batch_id(bad_time_rows(batch_df), batch_id)
            ),
        )

    def read(self) -> DataFrame:
        """Return the silver layer."""
        return self.silver.read()


class LabellingStream(StreamJob):
    """Labels cleansed rows into the gold layer and recomputes any existing labels they affect."""

    name = "labelling"
    reads = (schemas.TRANSACTION,)

    def __init__(self, layers: Layers, thresholds: Thresholds = DEFAULT_THRESHOLDS):
        super().__init__(layers.warehouse)
        self.gold = layers.by_day().gold
        self.thresholds = thresholds

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Recompute labels for each account's affected days, using both stored and incoming rows."""
        incoming_df = batch_df.filter(has_time()).selectExpr(*schemas.TRANSACTION.names)
        affected_series = AffectedSeries(
            self.gold, incoming_df, self.thresholds, may_widen=True
        )
        stored_df = affected_series.around(self.gold.read()).selectExpr(
            *schemas.TRANSACTION.names
        )
        # Only a replayed batch contains IDs that are already stored, so shuffle just the IDs to find duplicates.
        duplicate_ids_df = checkpoint(
            stored_df.select("transaction_id").join(
                incoming_df.hint("merge"), "transaction_id", "semi"
            )
        )
        history_df = stored_df.join(
            broadcast_if_small(duplicate_ids_df), "transaction_id", "left_anti"
        )
        affected_series.replace_with(
            affected_series.labelled(history_df.unionByName(incoming_df))
        )

    def read(self) -> DataFrame:
        """Return the gold layer."""
        return self.gold.read()


class EndToEndStream(StreamJob):
    """Runs raw rows through the full pipeline, keeping all three layers in sync with the feed."""

    name = "deliveries"
    reads = (schemas.RAW_FEED,)

    def __init__(self, layers: Layers, thresholds: Thresholds = DEFAULT_THRESHOLDS):
        super().__init__(layers.warehouse)
        self.layers = layers.by_day()
        self.thresholds = thresholds

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Land, cleanse and label the micro-batch as an incremental delivery."""
        delivery_id = f"{self.name}/{batch_id}"
        land_delivery(self.layers, batch_df, delivery_id)
        apply_delivery(self.layers, batch_df, self.thresholds, delivery_id)

    def read(self) -> DataFrame:
        """Return the gold layer."""
        return self.layers.gold.read()
