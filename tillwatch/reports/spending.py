"""Monthly spending breakdowns by location and time of day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, hour

from tillwatch.accounts.enrichment import with_account_attributes
from tillwatch.functions.columns import first_match
from tillwatch.functions.money import money_sum
from tillwatch.functions.text import match_key, is_valid_name
from tillwatch.functions.times import year_month
from tillwatch.functions.transactions import (
    DAY_HOURS,
    HOME_COUNTRY,
    NIGHT_HOURS,
    has_time,
    is_declined,
)

# Hours outside these bands are classified as OFF.
TIME_BANDS = {"NIGHT": NIGHT_HOURS, "DAY": DAY_HOURS}


def location_breakdown(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Break down monthly transactions by location: the account's home city, other domestic, foreign and unknown."""
    country = match_key("country")
    city = match_key("txn_location")
    home_city = match_key("home_city")
    in_known_city = (
        (country == HOME_COUNTRY.lower())
        & is_valid_name(city)
        & is_valid_name(home_city)
    )
    class_conditions = {
        "FOREIGN": country != HOME_COUNTRY.lower(),
        "HOME": in_known_city & (city == home_city),
        "OTHER_UK": in_known_city,
    }
    spend_class = first_match(class_conditions, default="UNKNOWN").alias("spend_class")
    return _monthly_breakdown(
        with_account_attributes(transactions, accounts, ("home_city",)), spend_class
    )


def time_band_mix(transactions: DataFrame) -> DataFrame:
    """Break down monthly transactions by time band: night, day and the remaining hours."""
    band = first_match(
        {name: hour("txn_time").between(*hours) for name, hours in TIME_BANDS.items()},
        default="OFF",
    )
    return _monthly_breakdown(
        transactions,
        band.alias("time_band"),
        count_if(is_declined()).alias("declined_count"),
    )


def _monthly_breakdown(
    transactions: DataFrame, dimension: Column, *measures: Column
) -> DataFrame:
    return (
        transactions.filter(has_time())
        .groupBy(year_month("txn_time").alias("year_month"), dimension)
        .agg(
            count("*").alias("txn_count"),
            *measures,
            money_sum("amount").alias("amount_sum")
        )
        .withColumn(
            "txn_share",
            col("txn_count")
            / F.sum("txn_count").over(Window.partitionBy("year_month")),
        )
    )
