"""Transaction arrival latency, which determines when a month can be closed and how often it is reloaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, datediff, greatest, last_day, lit

from tillwatch.functions.times import DAY, HOUR, date_of, seconds_between, year_month
from tillwatch.functions.transactions import has_time

DELAY_THRESHOLDS = {"within_hour": HOUR, "within_day": DAY, "within_week": 7 * DAY}


def arrival_delays(transactions: DataFrame) -> DataFrame:
    """Count the rows that landed within each delay threshold, and after month end, per transaction month."""
    delay = seconds_between("txn_time", "landed_at")
    days_after_month_end = datediff(date_of("landed_at"), last_day(date_of("txn_time")))
    return (
        transactions.filter(has_time())
        .groupBy(year_month("txn_time").alias("year_month"))
        .agg(
            count("*").alias("row_count"),
            *[
                count_if(delay <= seconds).alias(name)
                for name, seconds in DELAY_THRESHOLDS.items()
            ],
            count_if(days_after_month_end > 0).alias("after_month_end"),
            greatest(F.max(days_after_month_end), lit(0)).alias("days_to_complete"),
        )
    )
