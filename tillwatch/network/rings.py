"""Detect fraud rings from co-occurring foreign card declines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, upper

from tillwatch.functions.text import is_valid_name
from tillwatch.functions.times import HOUR, period_number
from tillwatch.functions.transactions import (
    has_account_and_time,
    is_declined,
    is_foreign,
    merchant_key,
)
from tillwatch.operators.components import connected_components
from tillwatch.operators.joins import lookup_join
from tillwatch.session import checkpoint

_LINK_KEYS = ["merchant_key", "country", "hour"]


def find_fraud_rings(transactions: DataFrame) -> DataFrame:
    """Find connected components of accounts linked by foreign declines with the same merchant, country and hour.

    Each account is linked to its group's minimum account number rather than to every other member, which gives
    the same components with one edge per member.
    """
    foreign_declines = transactions.filter(
        is_foreign()
        & is_declined()
        & has_account_and_time()
        & is_valid_name(merchant_key())
    ).select(
        merchant_key().alias("merchant_key"),
        upper("country").alias("country"),
        period_number("txn_time", HOUR).alias("hour"),
        col("account_number").alias("a"),
    )
    multi_account_groups = checkpoint(
        foreign_declines.groupBy(*_LINK_KEYS)
        .agg(F.min("a").alias("b"), F.max("a").alias("greatest"))
        .filter(col("b") < col("greatest"))
        .drop("greatest")
    )
    edges = (
        lookup_join(foreign_declines, multi_account_groups, _LINK_KEYS, "inner")
        .filter(col("a") != col("b"))
        .select("a", "b")
    )
    return connected_components(edges).toDF("account_number", "ring_id", "ring_size")
