"""Monthly account statements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, struct

from tillwatch.functions.columns import holds
from tillwatch.functions.money import cents, from_cents, money_sum
from tillwatch.functions.times import year_month
from tillwatch.functions.transactions import (
    DEPOSIT,
    HISTORY_ORDER,
    has_account_and_time,
    is_completed,
    is_declined,
    is_type,
)


def monthly_statements(transactions: DataFrame) -> DataFrame:
    """Compute opening and closing balances, completed cash flows and the unreconciled amount per account and month.

    Balances use aggregates rather than window functions, so skewed accounts are pre-aggregated before the shuffle.
    """
    is_deposit = holds(is_type(DEPOSIT))
    unexplained = (
        cents("closing_balance")
        - cents("opening_balance")
        - cents("money_in")
        + cents("money_out")
    )
    return (
        transactions.filter(has_account_and_time())
        .groupBy("account_number", year_month("txn_time").alias("year_month"))
        .agg(
            F.min(struct(*HISTORY_ORDER, "opening_balance"))["opening_balance"].alias(
                "opening_balance"
            ),
            F.max(struct(*HISTORY_ORDER, "closing_balance"))["closing_balance"].alias(
                "closing_balance"
            ),
            money_sum("amount", is_completed() & is_deposit).alias("money_in"),
            money_sum("amount", is_completed() & ~is_deposit).alias("money_out"),
            count("*").alias("txn_count"),
            count_if(is_declined()).alias("declined_count"),
        )
        .withColumn("unexplained", from_cents(unexplained))
    )
