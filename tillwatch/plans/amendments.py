"""Apply corrections, late inserts and voids to the stored table of cleansed transactions.

Each row stores the ID of the last amendment applied to it, and voided transactions are kept as tombstones in a
dedicated partition. Merges are therefore idempotent and independent of amendment order and batching.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, desc, lit, when

from tillwatch import schemas
from tillwatch.functions.columns import holds
from tillwatch.functions.times import UNKNOWN_MONTH, year_month
from tillwatch.operators.dedup import keep_first
from tillwatch.plans.layers import Layer
from tillwatch.plans.series import AffectedSeries, get_changed_row_keys
from tillwatch.rules.rulebook import DEFAULT_THRESHOLDS, Thresholds
from tillwatch.schemas import LONG, STRING, schema
from tillwatch.session import checkpoint
from tillwatch.sources.merge import MergePlan, plan_merge
from tillwatch.sources.warehouse import TableSpec, Warehouse
from tillwatch.sources.write_ahead import WriteAheadLog

VOID_PARTITION = "void"
POSTED_TABLE = TableSpec(
    "posted",
    schema(schemas.TRANSACTION, origin=STRING, amendment_id=LONG, year_month=STRING),
    "year_month",
)


class PostedBook:
    """Cleansed transactions partitioned by month, each with an ``origin`` of posted, updated or inserted."""

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table(POSTED_TABLE)

    def load(self, posted_df: DataFrame) -> None:
        """Overwrite the table with the original posted transactions."""
        initial_columns = {
            "origin": lit("posted"),
            "amendment_id": lit(None).cast(LONG),
            "year_month": _month_partition(),
        }
        WriteAheadLog(self.table).finish()
        self.table.overwrite(posted_df.withColumns(initial_columns))

    def read(self) -> DataFrame:
        """Return the current transactions, excluding voided ones."""
        return self.table.read().filter(_is_not_void()).drop("year_month")

    def amend(self, amendments_df: DataFrame) -> list[str]:
        """Upsert the latest amendment for each transaction and return the rewritten partitions."""
        merge_plan = self._plan(amendments_df)
        merge_plan.write()
        return merge_plan.partitions

    def amend_and_relabel(
        self,
        amendments_df: DataFrame,
        gold: Layer,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ) -> DataFrame:
        """Apply amendments, update the curated layer, and return the label changes.

        Only series that an amendment adds rows to or removes rows from are relabelled. The posted table is
        written last, so an interrupted call can be completed by retrying it.
        """
        merge_plan = self._plan(amendments_df)
        is_labelled = ~col("year_month").isin(VOID_PARTITION, UNKNOWN_MONTH)
        affected = AffectedSeries(
            gold, get_changed_row_keys(merge_plan).filter(is_labelled), thresholds
        )

        relabelled_df = checkpoint(
            affected.labelled(affected.around(merge_plan.whole_table))
        )
        label_changes_df = checkpoint(
            find_label_changes(affected.stored(), relabelled_df, amendments_df)
        )
        affected.replace_with(relabelled_df)
        merge_plan.write()
        return label_changes_df

    def _plan(self, amendments_df: DataFrame) -> MergePlan:
        latest_df = keep_first(
            amendments_df, ["transaction_id"], [desc("amendment_id")]
        )
        source_df = latest_df.withColumn(
            "year_month",
            when(col("is_void"), VOID_PARTITION).otherwise(_month_partition()),
        )
        is_newer = ~holds(col("amendment_id") <= col("stored.amendment_id"))
        origin = when(
            col("stored.origin").isin("posted", "updated"), "updated"
        ).otherwise("inserted")
        return plan_merge(
            self.table, source_df, "transaction_id", is_newer, {"origin": origin}
        )


def find_label_changes(
    old_df: DataFrame, new_df: DataFrame, amendments_df: DataFrame
) -> DataFrame:
    """Return transactions whose labels differ between two curated snapshots. Labels are null on a missing side."""
    label_columns = ("fraud_type", "monitor_type")
    old_columns = [f"old_{name}" for name in label_columns]
    new_columns = [f"new_{name}" for name in label_columns]
    old_df = old_df.select("transaction_id", *label_columns).toDF(
        "transaction_id", *old_columns
    )
    new_df = new_df.select("transaction_id", *label_columns).toDF(
        "transaction_id", *new_columns
    )
    amended_ids_df = amendments_df.select(
        "transaction_id", lit(True).alias("was_amended")
    ).distinct()
    return (
        old_df.join(new_df, "transaction_id", "full")
        .filter(array(*old_columns) != array(*new_columns))
        .join(amended_ids_df, "transaction_id", "left")
        .select(
            "transaction_id",
            "old_fraud_type",
            "new_fraud_type",
            "old_monitor_type",
            "new_monitor_type",
            holds(col("was_amended")).alias("was_amended"),
        )
    )


def _month_partition() -> Column:
    return coalesce(year_month("txn_time"), lit(UNKNOWN_MONTH))


def _is_not_void() -> Column:
    return col("year_month") != VOID_PARTITION
