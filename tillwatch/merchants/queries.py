"""Merchant queries over the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.merchants import attributes, payments, pools
from tillwatch.sources.inputs import MERCHANT_RULES, POSTED


def merchant_pool_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merchant rules for foreign payments: the global pool, overridden by the international pool."""
    return pools.merge_pools(MERCHANT_RULES.read(spark, data_dir), pools.ABROAD_POOLS)


def merchant_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that have an unknown merchant or violate its amount range, category or channel."""
    return payments.find_conformance_violations(
        POSTED.read(spark, data_dir), MERCHANT_RULES.read(spark, data_dir)
    )


def type_attribute_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions whose category, channel, mode or city is inconsistent with their type, merchant or country."""
    return attributes.find_attribute_mismatches(
        POSTED.read(spark, data_dir), MERCHANT_RULES.read(spark, data_dir)
    )


def eligible_merchant_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise large payments for each global merchant that accepts large amounts."""
    return payments.summarise_large_spend(
        POSTED.read(spark, data_dir), MERCHANT_RULES.read(spark, data_dir)
    )


def digital_merchant_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise small payments for global online merchants that accept them, a common target for card testing."""
    return payments.summarise_small_online_spend(
        POSTED.read(spark, data_dir), MERCHANT_RULES.read(spark, data_dir)
    )
