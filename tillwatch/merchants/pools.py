"""Merchant rule pools. A merchant can appear in several pools, and more than once in each."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, count, lit, max_by, struct, trim

from tillwatch.functions.columns import holds
from tillwatch.functions.text import match_key
from tillwatch.functions.transactions import HOME_COUNTRY, merchant_key
from tillwatch.operators.joins import lookup_join

# The pools that apply to a payment, from the least to the most specific.
GLOBAL_POOLS = ("global",)
HOME_POOLS = ("global", "uk")
ABROAD_POOLS = ("global", "intl")

RULE_COLUMNS = (
    "rule_id",
    "merchant_pool",
    "min_amount",
    "max_amount",
    "category",
    "channel",
    "transaction_mode",
)


def merge_pools(rules: DataFrame, pools: Sequence[str]) -> DataFrame:
    """Return one rule per ``merchant_key``, preferring later entries in ``pools``, then the highest ``rule_id``."""
    precedence = struct(
        array_position(lit(list(pools)), col("merchant_pool")), "rule_id"
    )
    return (
        rules.filter(col("merchant_pool").isin(*pools))
        .withColumn("category", trim("category"))
        .groupBy(merchant_key().alias("merchant_key"))
        .agg(
            max_by(struct(*RULE_COLUMNS), precedence).alias("rule"),
            (count("*") - 1).alias("overridden_rows"),
        )
        .select("merchant_key", "rule.*", "overridden_rows")
    )


def with_rule(transactions: DataFrame, rules: DataFrame) -> DataFrame:
    """Add each transaction's domestic or international merchant rule as a ``rule`` struct, or null if unmatched."""
    rule_lookup = merge_pools(rules, HOME_POOLS).withColumn("at_home", lit(True))
    rule_lookup = rule_lookup.union(
        merge_pools(rules, ABROAD_POOLS).withColumn("at_home", lit(False))
    )
    join_keys = {
        "merchant_key": merchant_key(),
        "at_home": holds(match_key("country") == HOME_COUNTRY.lower()),
    }
    rule = struct(*RULE_COLUMNS).alias("rule")
    return lookup_join(
        transactions.withColumns(join_keys),
        rule_lookup.select(*join_keys, rule),
        list(join_keys),
    )
