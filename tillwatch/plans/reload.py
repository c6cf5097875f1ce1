"""Load a new delivery incrementally without rebuilding the layers.

A delivery may contain rows for any month, including updates that move an existing ID to another month. The result
matches a full rebuild over all rows, but only changed months are rewritten. Within those months only the affected
accounts are relabelled, unless there are so many that relabelling all accounts is cheaper.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, struct

from tillwatch.cleansing.standardise import DEDUP_ORDER_COLUMNS, cleanse
from tillwatch.plans.layers import Layer, Layers
from tillwatch.plans.series import AffectedSeries, get_changed_row_keys
from tillwatch.plans.stages import add_to_quarantine
from tillwatch.rules.rulebook import DEFAULT_THRESHOLDS, Thresholds
from tillwatch.session import run_concurrently
from tillwatch.sources.merge import MergePlan, plan_merge

log = logging.getLogger(__name__)


def plan_delivery(silver: Layer, delivery_df: DataFrame) -> MergePlan:
    """Cleanse raw rows and plan their upsert into the cleansed layer: insert new IDs and apply newer versions."""
    is_newer = struct(*DEDUP_ORDER_COLUMNS) > struct(
        *[f"stored.{name}" for name in DEDUP_ORDER_COLUMNS]
    )
    return plan_merge(silver.table, cleanse(delivery_df), "transaction_id", is_newer)


def apply_delivery(
    layers: Layers,
    delivery_df: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    delivery_id: str | None = None,
) -> list[str]:
    """Apply a raw delivery to the cleansed and curated layers and return the months that changed.

    The cleansed layer is written last, so retrying an interrupted call completes it, and repeating a
    successful call rewrites no months.
    """
    silver = layers.silver
    merge_plan, _ = run_concurrently(
        layers.spark,
        lambda: plan_delivery(silver, delivery_df),
        lambda: add_to_quarantine(layers.warehouse, delivery_df, delivery_id),
    )
    if merge_plan.partitions:
        affected = AffectedSeries(
            layers.gold, get_changed_row_keys(merge_plan), thresholds, may_widen=True
        )
        affected.replace_with(
            affected.labelled(affected.around(merge_plan.whole_table))
        )
        silver.apply(merge_plan)
    changed_months = silver.months_of(merge_plan.partitions)
    log.info("The delivery changed the months %s.", changed_months)
    return changed_months


def compute_monthly_totals(curated_df: DataFrame) -> DataFrame:
    """Return the total (``rows``) and fraudulent (``fraud``) row counts per month."""
    return curated_df.groupBy("year_month").agg(
        count("*").alias("rows"), count_if("is_fraud").alias("fraud")
    )


def build_reload_report(
    before_df: DataFrame, after_df: DataFrame, changed_months: list[str]
) -> DataFrame:
    """Join the :func:`compute_monthly_totals` results from before and after a delivery, flagging changed months."""
    before_df = before_df.toDF("year_month", "rows_before", "fraud_before")
    after_df = after_df.toDF("year_month", "rows_after", "fraud_after")
    is_changed = col("year_month").isin(changed_months)
    return (
        before_df.join(after_df, "year_month", "full")
        .fillna(0)
        .withColumn("changed", is_changed)
    )
