"""Month and day coverage of the transaction data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    bit_or,
    col,
    count,
    day,
    explode,
    expr,
    last_day,
    sequence,
    trunc,
)

from tillwatch.functions.times import month_start, year_month
from tillwatch.functions.transactions import has_time
from tillwatch.session import checkpoint


def compute_month_coverage(transactions: DataFrame) -> DataFrame:
    """Count rows, active days and empty days for every month of the years that the data spans."""
    monthly_counts = checkpoint(
        transactions.filter(has_time())
        .groupBy(month_start("txn_time").alias("first_date"))
        .agg(
            count("*").alias("row_count"),
            # Count distinct days with a day-of-month bitmask to avoid a second shuffle.
            bit_count(bit_or(expr("shiftleft(1L, day(txn_time))"))).alias(
                "active_days"
            ),
        )
    )
    first_month = trunc(F.min("first_date"), "year")
    last_month = add_months(trunc(F.max("first_date"), "year"), 11)
    calendar = monthly_counts.agg(
        sequence(first_month, last_month, expr("INTERVAL 1 MONTH")).alias("months")
    )
    day_count = day(last_day("first_date"))
    return (
        calendar.select(explode("months").alias("first_date"))
        .join(monthly_counts, "first_date", "left")
        .fillna(0)
        .select(
            year_month("first_date").alias("year_month"),
            "first_date",
            last_day("first_date").alias("last_date"),
            day_count.alias("day_count"),
            "row_count",
            "active_days",
            (day_count - col("active_days")).alias("empty_days"),
        )
    )
