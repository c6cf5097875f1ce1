"""Common point of purchase analysis: find likely compromised merchants from victims' payments before fraud."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if

from tillwatch.functions.text import is_valid_name
from tillwatch.functions.times import DAY, seconds_between
from tillwatch.functions.transactions import (
    PAYMENT,
    has_account_and_time,
    is_completed,
    is_type,
    merchant_key,
)
from tillwatch.operators.joins import lookup_join
from tillwatch.session import checkpoint


def find_common_points_of_purchase(
    transactions: DataFrame, reviews: DataFrame, lookback_seconds: int = 30 * DAY
) -> DataFrame:
    """Return each merchant's count and share of customers who paid it shortly before their first confirmed fraud."""
    valid_transactions = transactions.filter(has_account_and_time())
    victims = checkpoint(
        valid_transactions.join(
            reviews.filter("confirmed_fraud"), "transaction_id", "left_semi"
        )
        .groupBy("account_number")
        .agg(F.min("txn_time").alias("fraud_time"))
    )
    purchases = valid_transactions.filter(
        is_type(PAYMENT) & is_completed() & is_valid_name(merchant_key())
    ).select("account_number", merchant_key().alias("merchant_key"), "txn_time")
    lead_time = seconds_between("txn_time", "fraud_time")
    return (
        lookup_join(purchases, victims, ["account_number"])
        .groupBy("merchant_key", "account_number")
        .agg(
            bool_or((lead_time > 0) & (lead_time <= lookback_seconds)).alias(
                "bought_before_fraud"
            )
        )
        .groupBy("merchant_key")
        .agg(
            count_if("bought_before_fraud").alias("victim_accounts"),
            count("*").alias("customer_accounts"),
        )
        .filter(col("victim_accounts") > 0)
        .withColumn("victim_share", col("victim_accounts") / col("customer_accounts"))
    )
