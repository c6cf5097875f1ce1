"""Streaming aggregations: decline rates, latest balances, and daily totals of on-time and late rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, upper, window, year

from tillwatch import schemas
from tillwatch.functions.money import money_sum
from tillwatch.functions.text import upper_or_missing
from tillwatch.functions.times import HOUR, date_of, seconds_between, year_month
from tillwatch.functions.transactions import (
    HISTORY_ORDER,
    has_account_and_time,
    has_time,
    is_declined,
)
from tillwatch.schemas import (
    DATE,
    DOUBLE,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    schema,
    select_fields,
)
from tillwatch.session import checkpoint
from tillwatch.sources.merge import upsert
from tillwatch.sources.warehouse import TableSpec, Warehouse, distinct_values
from tillwatch.sources.write_ahead import WriteAheadLog
from tillwatch.streaming.job import (
    ROCKSDB_STATE_SETTINGS,
    StreamJob,
    build_batch_table_spec,
    add_batch_id,
)

DECLINE_WINDOWS = TableSpec(
    "decline_windows",
    schema(
        period_start=TIMESTAMP_NTZ,
        channel=STRING,
        txn_count=LONG,
        declined_count=LONG,
        decline_rate=DOUBLE,
        year_month=STRING,
    ),
    partition_by="year_month",
)
BALANCE_SCHEMA = schema(
    account_number=LONG,
    last_id=STRING,
    last_time=TIMESTAMP_NTZ,
    balance=DOUBLE,
    last_country=STRING,
    txn_count=LONG,
)
BALANCE_CHANGES = build_batch_table_spec("balance_changes", BALANCE_SCHEMA)
DAILY_TOTALS = TableSpec(
    "daily_totals",
    schema(
        txn_date=DATE,
        on_time_rows=LONG,
        on_time_amount=DOUBLE,
        late_rows=LONG,
        late_amount=DOUBLE,
        year=STRING,
    ),
    partition_by="year",
)
LATE_ROWS = TableSpec(
    "late_rows", schema(schemas.POSTED, year_month=STRING), partition_by="year_month"
)


class DeclineWindowStream(StreamJob):
    """Counts declines per channel over sliding windows. State grows with the time range, not the row count."""

    name = "decline_windows"
    reads = (select_fields(schemas.POSTED, "txn_time", "status", "channel"),)
    output_mode = "update"

    def __init__(
        self,
        warehouse: Warehouse,
        length: str = "60 minutes",
        every: str = "30 minutes",
    ):
        super().__init__(warehouse)
        self.table = warehouse.table(DECLINE_WINDOWS)
        self.period = window("txn_time", length, every)

    def transform(self, transactions_df: DataFrame) -> DataFrame:
        """Compute running counts and decline rates for the windows updated by each micro-batch."""
        return (
            transactions_df.filter(has_time())
            .groupBy(self.period, upper_or_missing("channel").alias("channel"))
            .agg(
                count("*").alias("txn_count"),
                count_if(is_declined()).alias("declined_count"),
            )
            .withColumns(
                {
                    "period_start": col("window.start"),
                    "decline_rate": col("declined_count") / col("txn_count"),
                    "year_month": year_month("window.start"),
                }
            )
            .drop("window")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the updated rows, keyed by window start and channel."""
        upsert(self.table, batch_df, ["period_start", "channel"])

    def read(self) -> DataFrame:
        """Return one row for each window and channel that has transactions."""
        return self.table.read().drop("year_month")


class LatestBalanceStream(StreamJob):
    """Maintains the latest balance per account. A late row with an older event time only increments the count.

    Each micro-batch writes only the changed accounts, and the ``latest_balances`` view selects the latest row per
    account. Once the table has ``compact_every`` partitions, they are compacted into one.
    """

    name = "latest_balances"
    reads = (
        select_fields(
            schemas.POSTED,
            "transaction_id",
            "account_number",
            "txn_time",
            "closing_balance",
            "country",
        ),
    )
    output_mode = "update"
    settings = ROCKSDB_STATE_SETTINGS

    def __init__(self, warehouse: Warehouse, compact_every: int = 100):
        super().__init__(warehouse)
        self.table = warehouse.table(BALANCE_CHANGES)
        self.writer = WriteAheadLog(self.table)
        self.compact_every = compact_every
        # Every update increases an account's txn_count, so the row with the highest count is the latest.
        warehouse.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {warehouse.qualified(self.name)} AS SELECT {', '.join(BALANCE_SCHEMA.names)} FROM "
            "(SELECT *, row_number() OVER (PARTITION BY account_number ORDER BY txn_count DESC) AS age "
            f"FROM {self.table.name}) WHERE age = 1"
        )

    def transform(self, transactions_df: DataFrame) -> DataFrame:
        """Compute the current state of the accounts updated by each micro-batch."""
        latest_txn = F.max(struct(*HISTORY_ORDER, "closing_balance", "country"))
        return (
            transactions_df.filter(
                has_account_and_time() & col("closing_balance").isNotNull()
            )
            .groupBy("account_number")
            .agg(latest_txn.alias("last"), count("*").alias("txn_count"))
            .select(
                "account_number",
                col("last.transaction_id").alias("last_id"),
                col("last.txn_time").alias("last_time"),
                col("last.closing_balance").alias("balance"),
                upper("last.country").alias("last_country"),
                "txn_count",
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the updated account rows, which supersede earlier ones, and compact the table if needed."""
        self.writer.finish()
        self.table.write_partitions(add_batch_id(batch_df, batch_id))
        partitions = self.table.partitions()
        if len(partitions) >= self.compact_every:
            self.writer.replace_partitions(
                self.read().withColumn("batch_id", lit("merged")),
                {*partitions, "merged"},
            )

    def read(self) -> DataFrame:
        """Return the latest row for each account."""
        return self.warehouse.spark.table(self.warehouse.qualified(self.name))


class LateRowRoutingStream(StreamJob):
    """Maintains daily totals of on-time and late rows, and stages late rows for the next reload of their month."""

    name = "late_row_split"
    reads = (schemas.POSTED,)

    def __init__(self, warehouse: Warehouse, grace_seconds: int = 48 * HOUR):
        super().__init__(warehouse)
        self.totals = warehouse.table(DAILY_TOTALS)
        self.writer = WriteAheadLog(self.totals)
        self.late_rows = warehouse.table(LATE_ROWS)
        self.grace_seconds = grace_seconds

    def transform(self, transactions_df: DataFrame) -> DataFrame:
        """Flag rows whose delay from event time to landing time exceeds the grace period."""
        is_late = seconds_between("txn_time", "landed_at") > self.grace_seconds
        return transactions_df.filter(has_time()).withColumns(
            {"is_late": is_late, "year_month": year_month("txn_time")}
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append late rows that are not already stored, and add the micro-batch to the daily totals."""
        if self.writer.has_made(str(batch_id)):
            return
        is_late = col("is_late")
        batch_totals_df = checkpoint(
            batch_df.groupBy(date_of("txn_time").alias("txn_date")).agg(
                count_if(~is_late).alias("on_time_rows"),
                money_sum("amount", ~is_late).alias("on_time_amount"),
                count_if(is_late).alias("late_rows"),
                money_sum("amount", is_late).alias("late_amount"),
            )
        )
        late_months = distinct_values(
            batch_totals_df.filter(col("late_rows") > 0), year_month("txn_date")
        )
        if late_months:
            stored_df = self.late_rows.read(late_months)
            self.late_rows.append(
                batch_df.filter(is_late).join(stored_df, "transaction_id", "left_anti")
            )
        years = distinct_values(batch_totals_df, year("txn_date"))
        self.writer.replace_partitions(
            self._totals_with(batch_totals_df, years), years, str(batch_id)
        )

    def read(self) -> DataFrame:
        """Return one row for each date that has transactions."""
        return self.totals.read().drop("year")

    def _totals_with(self, batch_totals_df: DataFrame, years: list[str]) -> DataFrame:
        return (
            self.totals.read(years)
            .drop("year")
            .unionByName(batch_totals_df)
            .groupBy("txn_date")
            .agg(
                *[
                    F.sum(col_name).alias(col_name)
                    for col_name in ("on_time_rows", "late_rows")
                ],
                *[
                    money_sum(col_name).alias(col_name)
                    for col_name in ("on_time_amount", "late_amount")
                ],
            )
            .withColumn("year", year("txn_date").cast("string"))
        )
