"""Append-only streams: stateless alerts, deduplicated raw rows, and transactions joined to their reviews."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, explode, sha2, struct, to_json, unhex

from tillwatch import schemas
from tillwatch.accounts.enrichment import with_account_attributes
from tillwatch.functions.columns import all_matches
from tillwatch.functions.times import date_of
from tillwatch.functions.transactions import has_time
from tillwatch.operators.batches import map_batches
from tillwatch.rules.rulebook import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    build_stateless_rules,
    add_rule_flags,
)
from tillwatch.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    schema,
    select_fields,
)
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming.job import ROCKSDB_STATE_SETTINGS, AppendJob


class StatelessAlertStream(AppendJob):
    """Emits alerts for stateless rules in the micro-batch in which the transaction arrives."""

    name = "instant_alerts"
    reads = (
        select_fields(
            schemas.POSTED,
            "transaction_id",
            "account_number",
            "txn_time",
            "amount",
            "status",
            "country",
        ),
    )
    columns = schema(
        transaction_id=STRING,
        rule_name=STRING,
        account_number=LONG,
        txn_time=TIMESTAMP_NTZ,
        amount=DOUBLE,
        is_known=BOOLEAN,
        home_city=STRING,
    )

    def __init__(
        self,
        warehouse: Warehouse,
        accounts: DataFrame,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ):
        super().__init__(warehouse)
        self.accounts = accounts
        self.thresholds = thresholds

    def transform(self, transactions_df: DataFrame) -> DataFrame:
        """Return one row per transaction and matching stateless rule."""
        matched_rules = all_matches(
            {
                name: rule.matches
                for name, rule in build_stateless_rules(self.thresholds).items()
            }
        )
        return add_rule_flags(
            transactions_df.filter(has_time()), self.thresholds
        ).select(
            "transaction_id",
            explode(matched_rules).alias("rule_name"),
            "account_number",
            "txn_time",
            "amount",
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Enrich the alerts with account master data and append them."""
        super().write_batch(
            with_account_attributes(batch_df, self.accounts, ("home_city",)), batch_id
        )


class DeduplicationStream(AppendJob):
    """Emits each distinct raw row once, regardless of how often or how late duplicates arrive."""

    name = "first_deliveries"
    reads = (schemas.RAW,)
    columns = schemas.RAW
    settings = ROCKSDB_STATE_SETTINGS

    def transform(self, raw_df: DataFrame) -> DataFrame:
        """Deduplicate the stream, storing only a 256-bit digest of each row in state.

        All duplicates of a row are shuffled to the same task, so they are reduced map-side first.
        """
        # Adding zero normalizes -0.0, which equals 0.0 but serializes differently.
        normalized_columns = [
            (raw_df[name] + 0.0).alias(name) if dtype == "double" else name
            for name, dtype in raw_df.dtypes
        ]
        digest = unhex(sha2(to_json(struct(*schemas.RAW.names)), 256)).alias("digest")
        hashed_df = raw_df.select(*normalized_columns).select(
            *schemas.RAW.names, digest
        )
        return map_batches(
            hashed_df, _deduplicate_by_digest, hashed_df.schema.toDDL()
        ).dropDuplicates(["digest"])


class ReviewJoinStream(AppendJob):
    """Joins transactions to reviews opened up to ``max_days`` later, regardless of which side arrives first."""

    name = "review_matches"
    reads = (
        select_fields(
            schemas.POSTED, "transaction_id", "account_number", "txn_time", "amount"
        ),
        schemas.REVIEW,
    )
    columns = schema(
        transaction_id=STRING,
        account_number=LONG,
        txn_time=TIMESTAMP_NTZ,
        amount=DOUBLE,
        opened_on=DATE,
        confirmed_fraud=BOOLEAN,
        days_to_review=INT,
    )
    # State format version 3 keeps both sides of the join in one state store per partition instead of four.
    settings = {
        **ROCKSDB_STATE_SETTINGS,
        "spark.sql.streaming.join.stateFormatVersion": "3",
    }

    def __init__(self, warehouse: Warehouse, max_days: int = 30):
        super().__init__(warehouse)
        self.max_days = max_days

    def transform(self, transactions_df: DataFrame, reviews_df: DataFrame) -> DataFrame:
        """Join the two streams. Only the four transaction columns needed in the output are kept in state."""
        return (
            transactions_df.filter(has_time())
            .select("transaction_id", "account_number", "txn_time", "amount")
            .join(reviews_df, "transaction_id")
            .withColumn("days_to_review", datediff("opened_on", date_of("txn_time")))
            .filter(col("days_to_review").between(0, self.max_days))
        )


def _deduplicate_by_digest(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(pc.index_in(batch["digest"].unique(), batch["digest"]))
