"""Deterministic surrogate IDs for raw transactions with a missing transaction ID."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    sha2,
    struct,
    substring,
    to_json,
    trim,
    upper,
    when,
)

from tillwatch.functions.text import MISSING_MARKER, trim_or_missing
from tillwatch.operators.joins import lookup_join

# Natural key that identifies a transaction when its ID is missing.
IDENTITY_COLUMNS = ("account_number", "txn_time", "amount", "merchant_name")
ID_DIGITS = 12


def is_id_missing() -> Column:
    """Check whether the transaction ID is null, blank or N/A."""
    return trim_or_missing("transaction_id").isin("", MISSING_MARKER)


def surrogate_id() -> Column:
    """Hash the natural key into an ID of 12 uppercase hexadecimal digits."""
    # JSON distinguishes null from an empty string, and adding zero normalises -0.0 to 0.0.
    natural_key = struct(*IDENTITY_COLUMNS).withField("amount", col("amount") + 0.0)
    return upper(
        substring(
            sha2(to_json(natural_key, {"ignoreNullFields": "false"}), 256), 1, ID_DIGITS
        )
    )


def with_surrogate_ids(raw_df: DataFrame) -> DataFrame:
    """Fill missing IDs with surrogate IDs so that cleansing does not treat distinct transactions as duplicates."""
    return raw_df.withColumn(
        "transaction_id",
        when(is_id_missing(), surrogate_id()).otherwise(col("transaction_id")),
    )


def assign_surrogate_ids(raw_df: DataFrame) -> DataFrame:
    """Return the surrogate ID, natural key and row count for each distinct transaction with a missing ID."""
    key_counts_df = (
        raw_df.filter(is_id_missing())
        .groupBy(*IDENTITY_COLUMNS)
        .agg(count("*").alias("row_count"))
    )
    return key_counts_df.select(surrogate_id().alias("surrogate_id"), "*")


def id_collisions(assigned_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Return surrogate IDs that are assigned to multiple transactions or already exist in the feed.

    IDs have only 48 bits, so collisions are inevitable in a large enough dataset.
    """
    surrogates_df = assigned_df.select("surrogate_id")
    source_ids_df = raw_df.select(trim("transaction_id").alias("surrogate_id"))
    matched_df = lookup_join(
        source_ids_df, surrogates_df, ["surrogate_id"], "left_semi"
    )
    ids_df = surrogates_df.withColumn("is_new", lit(True)).unionByName(
        matched_df.withColumn("is_new", lit(False))
    )
    return (
        ids_df.groupBy("surrogate_id")
        .agg(
            count_if("is_new").alias("assigned_count"),
            count_if(~col("is_new")).alias("delivered_rows"),
        )
        .filter(col("assigned_count") + col("delivered_rows") > 1)
    )
