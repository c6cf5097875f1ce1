"""Enrich transactions with account attributes and backfill missing home cities."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    try_mod,
    xxhash64,
)

from tillwatch.accounts.master import ATTRIBUTE_COLUMNS
from tillwatch.functions.columns import holds
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.line_up import assign_offsets


def with_account_attributes(
    transactions: DataFrame,
    accounts: DataFrame,
    attributes: tuple[str, ...] = ATTRIBUTE_COLUMNS,
) -> DataFrame:
    """Add ``is_known`` and the master's ``attributes``, which are null for accounts missing from the master."""
    account_lookup = accounts.select(
        "account_number", lit(True).alias("is_known"), *attributes
    )
    enriched = lookup_join(transactions, account_lookup, ["account_number"])
    return enriched.select(
        *transactions.columns, holds(col("is_known")).alias("is_known"), *attributes
    )


def backfill_home_cities(
    accounts: DataFrame, transactions: DataFrame, cities: DataFrame
) -> DataFrame:
    """Return every account in the master or the transactions, filling missing home cities from ``cities``.

    The fallback city is chosen by hashing the account number, so it is deterministic across runs.
    """
    indexed_cities, city_count = assign_offsets(cities, "city", lit(1))
    city_index = try_mod(
        shiftrightunsigned(xxhash64("account_number"), 1), lit(city_count)
    )

    master_accounts = accounts.select(
        "account_number", col("home_city").alias("known_city")
    )
    txn_accounts = transactions.select("account_number").dropna().distinct()
    all_accounts = master_accounts.join(
        txn_accounts, "account_number", "full"
    ).withColumn("city_no", city_index)
    return lookup_join(
        all_accounts,
        indexed_cities.select(col("start").alias("city_no"), "city"),
        ["city_no"],
    ).select(
        "account_number",
        "known_city",
        col("known_city").isNull().alias("is_backfilled"),
        coalesce("known_city", "city").alias("home_city"),
    )
