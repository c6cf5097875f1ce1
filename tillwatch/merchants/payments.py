"""Payment conformance checks and spend summaries based on merchant rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, explode

from tillwatch.functions.columns import all_matches
from tillwatch.functions.money import money_sum
from tillwatch.functions.text import MISSING_MARKER, match_key
from tillwatch.functions.transactions import (
    LARGE_AMOUNT,
    PAYMENT,
    SMALL_AMOUNT_RANGE,
    is_declined,
    is_online,
    is_type,
    merchant_key,
)
from tillwatch.merchants.pools import GLOBAL_POOLS, merge_pools, with_rule


def find_conformance_violations(transactions: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per payment and merchant rule violation, including payments with no matching rule."""
    violations = all_matches(
        {
            "unknown_merchant": col("rule").isNull(),
            "amount_low": col("amount") < col("rule.min_amount"),
            "amount_high": col("amount") > col("rule.max_amount"),
            "category_mismatch": _contradicts_rule("category"),
            "channel_mismatch": _contradicts_rule("channel"),
        }
    )
    return with_rule(transactions.filter(is_type(PAYMENT)), rules).select(
        "transaction_id",
        explode(violations).alias("violation"),
        "rule.rule_id",
        "merchant_name",
        "amount",
    )


def summarise_large_spend(
    transactions: DataFrame, rules: DataFrame, threshold: float = LARGE_AMOUNT
) -> DataFrame:
    """Aggregate large payments for each global merchant whose maximum amount is at least ``threshold``."""
    merchants = merge_pools(rules, GLOBAL_POOLS).filter(col("max_amount") >= threshold)
    is_large = col("amount") >= threshold
    return _aggregate_merchant_spend(
        merchants.select("merchant_key", "max_amount"), transactions, "large", is_large
    )


def summarise_small_online_spend(
    transactions: DataFrame,
    rules: DataFrame,
    amount_range: tuple[float, float] = SMALL_AMOUNT_RANGE,
) -> DataFrame:
    """Aggregate small payments for each global online merchant whose rule allows small amounts."""
    merchants = merge_pools(rules, GLOBAL_POOLS).filter(
        is_online() & (col("min_amount") <= amount_range[1])
    )
    is_small = col("amount").between(*amount_range)
    return _aggregate_merchant_spend(
        merchants.select("merchant_key", "min_amount"), transactions, "small", is_small
    )


def _aggregate_merchant_spend(
    merchants: DataFrame, transactions: DataFrame, prefix: str, condition: Column
) -> DataFrame:
    spend = (
        transactions.filter(is_type(PAYMENT))
        .groupBy(merchant_key().alias("merchant_key"))
        .agg(
            count("*").alias("payment_count"),
            count_if(condition).alias(f"{prefix}_count"),
            money_sum("amount", condition).alias(f"{prefix}_amount"),
            count_if(condition & is_declined()).alias(f"{prefix}_declined"),
        )
    )
    return merchants.join(spend, "merchant_key", "left").fillna(0)


def _contradicts_rule(column: str) -> Column:
    actual = match_key(column)
    return (actual != MISSING_MARKER.lower()) & (actual != match_key(f"rule.{column}"))
