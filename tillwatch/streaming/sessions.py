"""Incremental sessionisation of foreign transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, make_dt_interval, size, upper
from pyspark.sql.types import ArrayType

from tillwatch.functions.columns import holds
from tillwatch.functions.money import money_sum
from tillwatch.functions.times import MINUTE, date_of
from tillwatch.functions.transactions import (
    has_account_and_time,
    is_declined,
    is_foreign,
)
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.sessions import merge_into_sessions, union_of_sets
from tillwatch.schemas import (
    DATE,
    DOUBLE,
    LONG,
    POSTED,
    STRING,
    TIMESTAMP_NTZ,
    schema,
    select_fields,
)
from tillwatch.session import checkpoint
from tillwatch.sources.warehouse import (
    TableSpec,
    Warehouse,
    distinct_values,
    is_in_partitions,
)
from tillwatch.sources.write_ahead import WriteAheadLog
from tillwatch.streaming.job import StreamJob

FOREIGN_SESSIONS = TableSpec(
    "foreign_sessions",
    schema(
        account_number=LONG,
        first_time=TIMESTAMP_NTZ,
        last_time=TIMESTAMP_NTZ,
        txn_count=LONG,
        declined_count=LONG,
        countries=ArrayType(STRING),
        amount_sum=DOUBLE,
        end_date=DATE,
    ),
    partition_by="end_date",
)


class ForeignSessionStream(StreamJob):
    """Groups foreign transactions into sessions per account. A late row can merge two existing sessions.

    Spark's built-in session windows need a watermark to emit results and would drop late data, so this job uses
    the output table as its state. Only sessions that overlap an account's time range in the micro-batch, padded
    by the session gap, are merged again, and only the affected ``end_date`` partitions are rewritten.
    """

    name = "foreign_sessions"
    reads = (
        select_fields(
            POSTED, "account_number", "txn_time", "amount", "status", "country"
        ),
    )

    def __init__(self, warehouse: Warehouse, gap_seconds: int = 45 * MINUTE):
        super().__init__(warehouse)
        self.table = warehouse.table(FOREIGN_SESSIONS)
        self.writer = WriteAheadLog(self.table)
        self.gap_seconds = gap_seconds

    def transform(self, transactions_df: DataFrame) -> DataFrame:
        """Convert each foreign transaction to a single-transaction session."""
        return transactions_df.filter(is_foreign() & has_account_and_time()).select(
            "account_number",
            col("txn_time").alias("first_time"),
            col("txn_time").alias("last_time"),
            lit(1).alias("txn_count"),
            holds(is_declined()).cast("int").alias("declined_count"),
            array(upper("country")).alias("countries"),
            col("amount").alias("amount_sum"),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge the micro-batch with stored sessions that fall within the session gap."""
        if self.writer.has_made(str(batch_id)):
            return
        gap = make_dt_interval(secs=lit(self.gap_seconds))
        bound_exprs = (F.min("first_time") - gap).alias("earliest"), (
            F.max("last_time") + gap
        ).alias("latest")
        account_bounds_df = checkpoint(
            batch_df.groupBy("account_number").agg(*bound_exprs)
        )
        min_end_date = account_bounds_df.agg(
            date_of(F.min("earliest")).cast("string")
        ).first()[0]
        if min_end_date is None:
            return
        stored_df = self.table.read().filter(col("end_date") >= min_end_date)
        stored_df = lookup_join(stored_df, account_bounds_df, ["account_number"])
        is_affected = holds(
            (col("last_time") >= col("earliest")) & (col("first_time") <= col("latest"))
        )

        agg_exprs = [
            F.sum("txn_count").alias("txn_count"),
            F.sum("declined_count").alias("declined_count"),
            union_of_sets("countries").alias("countries"),
            money_sum("amount_sum").alias("amount_sum"),
        ]
        intervals_df = (
            stored_df.filter(is_affected)
            .select(*batch_df.columns)
            .unionByName(batch_df)
        )
        sessions_df = merge_into_sessions(
            intervals_df, ["account_number"], self.gap_seconds, agg_exprs
        )
        sessions_df = checkpoint(
            sessions_df.withColumn("end_date", date_of("last_time"))
        )
        old_end_dates_df = stored_df.filter(is_affected).select("end_date")
        affected_dates = distinct_values(
            sessions_df.select("end_date").union(old_end_dates_df), "end_date"
        )
        unchanged_df = stored_df.filter(
            is_in_partitions("end_date", affected_dates) & ~is_affected
        ).select(*sessions_df.columns)
        self.writer.replace_partitions(
            sessions_df.union(unchanged_df), affected_dates, str(batch_id)
        )

    def read(self) -> DataFrame:
        """Return one row per session, including open sessions."""
        return self.table.read().select(
            "account_number",
            "first_time",
            "last_time",
            "txn_count",
            "declined_count",
            size("countries").cast("long").alias("country_count"),
            "amount_sum",
        )
