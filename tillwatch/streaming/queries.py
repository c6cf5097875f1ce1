"""Entry points that run the streaming jobs on the input tables in a data directory.

Each query replays its input in several deliveries, stopping and restarting the job between them. It runs in a
new warehouse under the cluster's shared directory and returns the job's final output table.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.plans.layers import Layers
from tillwatch.rules.labels import LABEL_SUMMARY_COLUMNS
from tillwatch.sources.inputs import ACCOUNTS, POSTED, RAW, REVIEWS
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming.backfill import BackfillSource, backfill
from tillwatch.streaming.feeds import (
    DeduplicationStream,
    StatelessAlertStream,
    ReviewJoinStream,
)
from tillwatch.streaming.layers import CleansingStream, LabellingStream
from tillwatch.streaming.sessions import ForeignSessionStream
from tillwatch.streaming.totals import (
    DeclineWindowStream,
    LateRowRoutingStream,
    LatestBalanceStream,
)


def stream_silver_cleanse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse raw transactions as they arrive and keep the silver layer up to date."""
    job = CleansingStream(Layers(Warehouse.scratch(spark, "stream")))
    return backfill(job, BackfillSource(RAW.read(spark, data_dir)))


def stream_gold_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label transactions as they arrive, updating existing labels affected by late or subsequent rows."""
    job = LabellingStream(Layers(Warehouse.scratch(spark, "stream")))
    return backfill(job, BackfillSource(POSTED.read(spark, data_dir))).select(
        *LABEL_SUMMARY_COLUMNS
    )


def stream_instant_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit stateless alerts as transactions arrive, enriched with account master data."""
    job = StatelessAlertStream(
        Warehouse.scratch(spark, "stream"), ACCOUNTS.read(spark, data_dir)
    )
    return backfill(job, BackfillSource(POSTED.read(spark, data_dir)))


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw transactions, regardless of how often or how late they are redelivered."""
    return backfill(
        DeduplicationStream(Warehouse.scratch(spark, "stream")),
        BackfillSource(RAW.read(spark, data_dir)),
    )


def stream_decline_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute decline rates per channel over one-hour sliding windows to detect attacks and outages."""
    return backfill(
        DeclineWindowStream(Warehouse.scratch(spark, "stream")),
        BackfillSource(POSTED.read(spark, data_dir)),
    )


def stream_review_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the review stream to the transaction stream, regardless of which side arrives first."""
    job = ReviewJoinStream(Warehouse.scratch(spark, "stream"))
    return backfill(
        job,
        BackfillSource(POSTED.read(spark, data_dir)),
        BackfillSource(REVIEWS.read(spark, data_dir), "opened_on"),
    )


def stream_foreign_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each account's foreign transactions, extending and merging sessions as rows arrive."""
    return backfill(
        ForeignSessionStream(Warehouse.scratch(spark, "stream")),
        BackfillSource(POSTED.read(spark, data_dir)),
    )


def stream_latest_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest balance per account from transactions that arrive out of order."""
    return backfill(
        LatestBalanceStream(Warehouse.scratch(spark, "stream")),
        BackfillSource(POSTED.read(spark, data_dir)),
    )


def stream_late_row_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily totals of on-time and late rows, and stage late rows for the next reload of their month."""
    return backfill(
        LateRowRoutingStream(Warehouse.scratch(spark, "stream")),
        BackfillSource(POSTED.read(spark, data_dir)),
    )
