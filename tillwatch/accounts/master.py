"""Build, validate and upsert the account master from candidate accounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    struct,
    when,
)

from tillwatch import schemas
from tillwatch.functions.columns import all_matches, any_true
from tillwatch.functions.transactions import account_bucket
from tillwatch.operators.dedup import keep_first
from tillwatch.schemas import STRING, schema
from tillwatch.session import checkpoint
from tillwatch.sources.warehouse import TableSpec, Warehouse, distinct_values
from tillwatch.sources.write_ahead import WriteAheadLog

# Valid ranges for opening balances and for the usage weights of light and heavy accounts.
MIN_BALANCE, MAX_BALANCE = 200.0, 5000.0
LIGHT_USAGE_WEIGHT_RANGE = (1.0, 3.0)
HEAVY_USAGE_WEIGHT_RANGE = (5.0, 10.0)
DEFAULT_WEIGHT = 1.0

REQUIRED_COLUMNS = ("account_number", "current_balance", "usage_weight")
ATTRIBUTE_COLUMNS = ("current_balance", "usage_weight", "home_city")

MASTER_TABLE = TableSpec(
    "account_pool_master",
    schema(schemas.ACCOUNT, account_bucket=STRING),
    "account_bucket",
)


class InvalidMasterError(ValueError):
    """Raised when account master data fails validation."""


def usage_weight(accounts: DataFrame) -> Column:
    """Return the ``usage_weight`` column, or a constant default weight if the column is absent."""
    return (
        col("usage_weight")
        if "usage_weight" in accounts.columns
        else lit(DEFAULT_WEIGHT)
    )


def find_range_violations(intake: DataFrame) -> DataFrame:
    """Return one row per candidate account and violated constraint."""
    balance = col("current_balance")
    weight = col("usage_weight")
    violations = all_matches(
        {
            "missing_account": col("account_number").isNull(),
            "missing_balance": balance.isNull(),
            "balance_low": balance < MIN_BALANCE,
            "balance_high": balance > MAX_BALANCE,
            "weight_out_of_band": ~(
                weight.between(*LIGHT_USAGE_WEIGHT_RANGE)
                | weight.between(*HEAVY_USAGE_WEIGHT_RANGE)
            ),
        }
    )
    return intake.select(
        "intake_id", explode(violations).alias("violation"), *REQUIRED_COLUMNS
    ).distinct()


def build_master(intake: DataFrame) -> DataFrame:
    """Build the master from the first valid candidate for each account number."""
    deduplicated = keep_first(
        _filter_valid_candidates(intake), ["account_number"], ["intake_id"]
    )
    return deduplicated.fillna({"usage_weight": DEFAULT_WEIGHT}).select(
        *schemas.ACCOUNT.names
    )


def validate_master(accounts: DataFrame) -> None:
    """Raise :class:`InvalidMasterError` unless account numbers are unique and the required columns are non-null."""
    is_incomplete = any_true(col(name).isNull() for name in REQUIRED_COLUMNS)
    duplicate_count_expr = count("account_number") - count_distinct("account_number")
    incomplete_count, duplicate_count = accounts.agg(
        count_if(is_incomplete), duplicate_count_expr
    ).first()
    if incomplete_count or duplicate_count:
        raise InvalidMasterError(
            f"{incomplete_count} rows lack one of {REQUIRED_COLUMNS}; {duplicate_count} repeat an account number."
        )


def write_master(warehouse: Warehouse, accounts: DataFrame) -> DataFrame:
    """Validate ``accounts``, overwrite the master table with them, and return the stored master."""
    validate_master(accounts)
    table = warehouse.table(MASTER_TABLE)
    WriteAheadLog(table).finish()
    table.overwrite(accounts.withColumn("account_bucket", account_bucket()))
    return read_master(warehouse)


def read_master(warehouse: Warehouse) -> DataFrame:
    """Read the master table without its partition column."""
    return warehouse.table(MASTER_TABLE).read().drop("account_bucket")


def preview_accounts(accounts: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return the ``num_rows`` lowest-numbered accounts as a deterministic preview."""
    return accounts.orderBy("account_number").limit(num_rows)


def merge_accounts(master: DataFrame, intake: DataFrame) -> DataFrame:
    """Merge each account's latest valid candidate into ``master`` and add an ``outcome`` column.

    Nulls in a candidate do not overwrite existing master values.
    """
    latest = keep_first(
        _filter_valid_candidates(intake), ["account_number"], [desc("intake_id")]
    )
    existing = master.select("account_number", struct(*ATTRIBUTE_COLUMNS).alias("old"))
    updates = latest.select("account_number", struct(*ATTRIBUTE_COLUMNS).alias("new"))
    outcome = (
        when(col("old").isNull(), "inserted")
        .when(col("old") == struct(*ATTRIBUTE_COLUMNS), "unchanged")
        .otherwise("updated")
    )
    return (
        existing.join(updates, "account_number", "full")
        .withColumns(
            {name: coalesce(f"new.{name}", f"old.{name}") for name in ATTRIBUTE_COLUMNS}
        )
        .fillna({"usage_weight": DEFAULT_WEIGHT})
        .select(*schemas.ACCOUNT.names, outcome.alias("outcome"))
    )


def upsert_master(warehouse: Warehouse, intake: DataFrame) -> DataFrame:
    """Upsert candidates into the master table and return all its accounts with their ``outcome``."""
    writer = WriteAheadLog(warehouse.table(MASTER_TABLE))
    writer.finish()
    merged = checkpoint(merge_accounts(read_master(warehouse), intake))
    bucketed = merged.withColumn("account_bucket", account_bucket())
    changed_buckets = distinct_values(
        bucketed.filter(col("outcome") != "unchanged"), "account_bucket"
    )
    writer.replace_partitions(
        bucketed.filter(col("account_bucket").isin(changed_buckets)), changed_buckets
    )
    return merged


def _filter_valid_candidates(intake: DataFrame) -> DataFrame:
    has_account_number = col("account_number").isNotNull()
    return intake.filter(
        has_account_number & col("current_balance").between(MIN_BALANCE, MAX_BALANCE)
    )
