"""Forecast daily transaction counts per channel, as a baseline for detecting incomplete or missing deliveries.

Each channel's count is modelled as a weekday factor times a linear trend, with recent dates weighted most.
Outlier dates, such as those with a missing or duplicated delivery, are excluded from training.
After one scan of the transactions, all processing uses one row per channel and date.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    explode,
    greatest,
    lit,
    percentile,
    sequence,
    sqrt,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from tillwatch.functions.text import upper_or_missing
from tillwatch.functions.times import date_of
from tillwatch.functions.transactions import has_time
from tillwatch.session import checkpoint

HALF_LIFE_DAYS = 120

# A count is an inlier within this factor of its weekday's recent median, plus a few Poisson standard deviations.
TYPICAL_FACTOR = 1.8
TYPICAL_DEVIATIONS = 4
NORM_WEEKS = 5

# Prior strength: at this row count, a channel's weekday factor and the pooled factor have equal weight.
WEEKDAY_PRIOR_ROWS = 500

# Ridge penalty, in days squared, that shrinks the slope when only a few weeks of history are available.
TREND_DAMPING = 100


def backtest_volumes(transactions: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Forecast the last ``horizon_days`` of the data from earlier dates, returning actual and forecast counts."""
    daily_counts = checkpoint(
        transactions.filter(has_time())
        .groupBy(
            date_of("txn_time").alias("txn_date"),
            upper_or_missing("channel").alias("channel"),
        )
        .agg(F.count("*").alias("actual_count"))
    )
    bounds = daily_counts.agg(F.min("txn_date"), F.max("txn_date")).first()
    first_date, last_date = (lit(bound).cast("date") for bound in bounds)
    # Day 0 is the last training date.
    day = datediff("txn_date", last_date) + horizon_days
    calendar = (
        daily_counts.filter(day <= 0)
        .select("channel")
        .distinct()
        .withColumn("txn_date", explode(sequence(first_date, last_date)))
        .join(daily_counts, ["channel", "txn_date"], "left")
        .fillna(0)
        .withColumns({"day": day, "weekday": weekday("txn_date")})
    )
    fitted = _with_trend(_with_weekday_factor(_mark_training_examples(calendar)))
    forecast = greatest(col("factor") * col("trend"), lit(0.0)).alias("forecast_count")
    return fitted.filter(col("day") > 0).select(
        "txn_date", "channel", "actual_count", forecast
    )


def _mark_training_examples(calendar: DataFrame) -> DataFrame:
    """Flag the training dates, excluding outliers and the held-out period."""
    day, count = col("day"), col("actual_count")
    recent_count = when(day.between(1 - 7 * NORM_WEEKS, 0), count)
    recent_median = percentile(recent_count, 0.5).over(
        Window.partitionBy("channel", "weekday")
    )
    tolerance = TYPICAL_DEVIATIONS * sqrt(col("norm") + 1)
    is_inlier = count.between(
        col("norm") / TYPICAL_FACTOR - tolerance,
        col("norm") * TYPICAL_FACTOR + tolerance,
    )
    return calendar.withColumn("norm", recent_median).withColumn(
        "is_example", (day <= 0) & is_inlier
    )


def _training_value(value: Column) -> Column:
    return when(col("is_example"), value)


def _with_weekday_factor(calendar: DataFrame) -> DataFrame:
    """Add each weekday's ratio of observed to non-seasonal expected counts, shrunk towards the all-channel ratio."""
    channel_window = Window.partitionBy("weekday", "channel")
    pooled_window = Window.partitionBy("weekday")
    observed = F.sum(_training_value(col("actual_count")))
    expected = F.sum(_training_value(col("daily_mean")))
    pooled_factor = coalesce(
        try_divide(observed.over(pooled_window), expected.over(pooled_window)), lit(1.0)
    )
    factor = (
        zeroifnull(observed.over(channel_window)) + WEEKDAY_PRIOR_ROWS * pooled_factor
    ) / (zeroifnull(expected.over(channel_window)) + WEEKDAY_PRIOR_ROWS)
    daily_mean = avg(_training_value(col("actual_count"))).over(
        Window.partitionBy("channel")
    )
    return calendar.withColumn("daily_mean", daily_mean).withColumn("factor", factor)


def _with_trend(calendar: DataFrame) -> DataFrame:
    """Add a weighted least-squares linear trend fitted to each channel's deseasonalised counts."""
    day = col("day").cast("double")
    channel_window = Window.partitionBy("channel")
    weight = _training_value(F.pow(0.5, -day / HALF_LIFE_DAYS) * col("factor"))
    level = try_divide("actual_count", "factor")

    def weighted_mean(value: Column) -> Column:
        return try_divide(
            F.sum(weight * value).over(channel_window),
            F.sum(weight).over(channel_window),
        )

    moments = calendar.withColumns(
        {
            "mid_day": weighted_mean(day),
            "mid_level": weighted_mean(level),
            "day_level": weighted_mean(day * level),
            "day_day": weighted_mean(day * day),
        }
    )
    mean_day = col("mid_day")
    mean_level = col("mid_level")
    slope = (col("day_level") - mean_day * mean_level) / (
        col("day_day") - mean_day * mean_day + TREND_DAMPING
    )
    return moments.withColumn("trend", mean_level + slope * (day - mean_day))
