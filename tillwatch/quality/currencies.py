"""Derive and validate a transaction's currency from its country."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, trim, upper

from tillwatch.functions.text import match_key
from tillwatch.operators.joins import lookup_join

# Fallback for countries missing from the currency lookup table.
DEFAULT_CURRENCY = "EUR"


def with_derived_currency(transactions: DataFrame, currencies: DataFrame) -> DataFrame:
    """Add ``derived_currency`` and an ``is_listed`` flag for whether the country is in the lookup table."""
    currency_lookup = currencies.groupBy(match_key("country").alias("_country")).agg(
        F.min(upper(trim("currency"))).alias("_listed")
    )
    derived_columns = {
        "derived_currency": coalesce("_listed", lit(DEFAULT_CURRENCY)),
        "is_listed": col("_listed").isNotNull(),
    }
    keyed_df = transactions.withColumn("_country", match_key("country"))
    return (
        lookup_join(keyed_df, currency_lookup, ["_country"])
        .withColumns(derived_columns)
        .drop("_country", "_listed")
    )


def find_currency_mismatches(
    transactions: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Return transactions whose stated currency is missing or differs from the derived currency."""
    return (
        with_derived_currency(transactions, currencies)
        .filter(~upper(trim("currency")).eqNullSafe(col("derived_currency")))
        .withColumnRenamed("currency", "stated_currency")
        .select(
            "transaction_id",
            "country",
            "stated_currency",
            "derived_currency",
            "is_listed",
        )
    )
