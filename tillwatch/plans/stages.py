"""The three batch jobs that populate the layers: raw ingestion, cleansing and labelling.

Each takes its input as a DataFrame, so it can run on either the stored upstream layer or that layer's
monthly CSV folders (see :func:`tillwatch.plans.layers.get_csv_folders`).
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from tillwatch import schemas
from tillwatch.cleansing.standardise import bad_time_rows, cleanse, find_rejected_rows
from tillwatch.functions.money import sum_or_zero
from tillwatch.functions.times import month_key, year_month
from tillwatch.plans.layers import Layers
from tillwatch.rules.labels import curate
from tillwatch.rules.rulebook import DEFAULT_THRESHOLDS, Thresholds
from tillwatch.schemas import STRING, TIMESTAMP_NTZ, schema
from tillwatch.session import run_concurrently
from tillwatch.sources.csv_lines import get_malformed_lines, parse_lines
from tillwatch.sources.merge import append_idempotently, compute_delivery_fingerprint
from tillwatch.sources.warehouse import TableSpec, Warehouse, distinct_values

log = logging.getLogger(__name__)

QUARANTINE = TableSpec(
    "silver_quarantine", schema(schemas.RAW_FEED, reason=STRING), knows_deliveries=True
)
REJECTS = TableSpec(
    "silver_rejects", schema(schemas.RAW_FEED, reason=STRING), partition_by="reason"
)
LINE_QUARANTINE = TableSpec(
    "csv_quarantine", schema(file_path=STRING, line_text=STRING)
)


@dataclass(frozen=True)
class CleansingReport:
    """The months written by cleansing and the number of rows quarantined for an invalid timestamp."""

    months: list[str]
    quarantined_rows: int


def with_delivery_month(feed: DataFrame) -> DataFrame:
    """Add ``delivery_month`` from the arrival time, which every raw row has, unlike the transaction time."""
    return feed.withColumn("delivery_month", year_month("landed_at"))


def ingest_csv(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Quarantine a CSV delivery's malformed lines with their file path, and parse the rest into raw rows."""
    quarantine = warehouse.table(LINE_QUARANTINE)
    quarantine.overwrite(get_malformed_lines(lines))
    if quarantined_count := quarantine.read().count():
        log.warning(
            "%d lines or files could not be read, and are listed in %s.",
            quarantined_count,
            quarantine.name,
        )
    return parse_lines(lines)


def land_raw(layers: Layers, feed: DataFrame) -> list[str]:
    """Write the feed unchanged to the raw layer, overwriting its delivery months, and return those months."""
    months = layers.raw.replace_months(with_delivery_month(feed))
    log.info("Landed the delivery months %s.", months)
    return months


def land_delivery(
    layers: Layers, delivery: DataFrame, delivery_id: str | None = None
) -> list[str]:
    """Idempotently append an incremental delivery to the raw layer and return the months it covers.

    The idempotency key is ``delivery_id``, by default :func:`compute_delivery_fingerprint`. Deliveries may overlap.
    """
    raw = layers.raw
    delivery_df = with_delivery_month(delivery)
    months = distinct_values(delivery_df, "delivery_month")
    append_idempotently(
        raw.table,
        delivery_df,
        delivery_id or compute_delivery_fingerprint(delivery),
        months,
    )
    raw.publish(months)
    return months


def summarise_deliveries(raw: DataFrame) -> DataFrame:
    """Return the row count, distinct id count, unrounded amount total and arrival time range per delivery month."""
    return raw.groupBy("delivery_month").agg(
        count("*").alias("row_count"),
        count_distinct("transaction_id").alias("distinct_ids"),
        sum_or_zero("amount").alias("amount_sum"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )


def build_silver(layers: Layers, raw: DataFrame) -> CleansingReport:
    """Rebuild the silver layer from all raw rows, and quarantine those without a valid timestamp."""
    quarantine = layers.warehouse.table(QUARANTINE)

    def write_silver() -> list[str]:
        return layers.silver.overwrite(cleanse(raw))

    def write_quarantine() -> int:
        quarantine.overwrite(bad_time_rows(_with_arrival_time(raw)))
        return quarantine.read().count()

    report = CleansingReport(
        *run_concurrently(layers.spark, write_silver, write_quarantine)
    )
    log.info(
        "Cleansed the months %s and quarantined %d rows.",
        report.months,
        report.quarantined_rows,
    )
    return report


def add_to_quarantine(
    warehouse: Warehouse, delivery: DataFrame, delivery_id: str | None = None
) -> None:
    """Quarantine an incremental delivery's rows that lack a valid timestamp. Idempotent per delivery."""
    invalid_rows = bad_time_rows(_with_arrival_time(delivery))
    append_idempotently(
        warehouse.table(QUARANTINE),
        invalid_rows,
        delivery_id or compute_delivery_fingerprint(delivery),
    )


def store_rejects(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Write every raw row rejected by cleansing, with all its columns and a reason, and return the stored rows."""
    rejects = warehouse.table(REJECTS)
    rejects.overwrite(find_rejected_rows(_with_arrival_time(raw)))
    return rejects.read()


def build_gold(
    layers: Layers, cleansed: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> list[str]:
    """Rebuild the gold layer from all cleansed rows and return the months written."""
    months = layers.gold.overwrite(curate(cleansed, thresholds))
    log.info("Labelled the months %s.", months)
    return months


def relabel_months(
    layers: Layers, months: Sequence[str], thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> None:
    """Recompute labels for the given months. Rules never cross month boundaries, so no other month is read."""
    months = [month_key(month) for month in months]
    layers.gold.replace_months(curate(layers.silver.read(months), thresholds), months)
    log.info("Labelled the months %s again.", months)


def _with_arrival_time(raw: DataFrame) -> DataFrame:
    """Add a null ``landed_at`` column if it is missing, since CSV folders do not record arrival times."""
    return (
        raw
        if "landed_at" in raw.columns
        else raw.withColumn("landed_at", lit(None).cast(TIMESTAMP_NTZ))
    )
