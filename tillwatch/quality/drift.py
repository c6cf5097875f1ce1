"""Monthly drift in transaction feature distributions, against a baseline of all earlier months.

Fixed thresholds and trained models assume stable distributions. The population stability index (PSI) measures
the drift; as a rule of thumb, a value above 0.25 warrants investigation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    explode,
    greatest,
    hour,
    lead,
    lit,
    log,
    trim,
    upper,
    when,
)

from tillwatch.functions.times import month_start, year_month
from tillwatch.functions.transactions import has_time
from tillwatch.session import checkpoint
from tillwatch.sources.warehouse import distinct_values

TEXT_FEATURES = (
    "txn_type",
    "status",
    "transaction_mode",
    "category",
    "channel",
    "merchant_name",
    "country",
)
# Bucket boundaries for amounts; each is the inclusive lower bound of a band.
AMOUNT_LIMITS = (15, 200, 500, 1000, 2000)
# Additive smoothing for the monthly and baseline counts, so PSI stays finite when a value is missing from either.
SMOOTHING_ROWS = 0.5


def compute_monthly_drift(transactions: DataFrame) -> DataFrame:
    """Compute each feature's ``stability_index`` for every month after the first, against all earlier months.

    Null is a separate category. ``value_count`` counts values in the month or baseline, ``new_values`` those only in
    the month. The input is scanned once, and all later steps work on one count per value and month.
    """
    features = create_map(
        *[expr for name, value in _features().items() for expr in (lit(name), value)]
    )
    feature_values = transactions.filter(has_time()).select(
        month_start("txn_time").alias("seen_in"),
        explode(features).alias("feature", "value"),
    )
    counts = checkpoint(feature_values.groupBy("feature", "value", "seen_in").count())
    months = lit(distinct_values(counts, "seen_in")).cast("array<date>")

    # Forward-fill each running total from its own month until the value next appears.
    window = Window.partitionBy("feature", "value").orderBy("seen_in")
    running_totals = counts.withColumns(
        {"total": F.sum("count").over(window), "again": lead("seen_in").over(window)}
    )
    next_seen = col("again")
    fill_months = F.filter(
        months,
        lambda month: (month >= col("seen_in"))
        & (next_seen.isNull() | (month < next_seen)),
    )
    month_count = when(col("month") == col("seen_in"), col("count")).otherwise(0)
    baseline_count = col("total") - month_count

    # In the sum of (p - q) * ln(p / q), the two sample sizes cancel out of the logarithm.
    actual = month_count + SMOOTHING_ROWS
    expected = baseline_count + SMOOTHING_ROWS
    psi = F.sum(actual * log(actual / expected)) / F.sum(actual) - F.sum(
        expected * log(actual / expected)
    ) / F.sum(expected)
    return (
        running_totals.withColumn("month", explode(fill_months))
        .groupBy(year_month("month").alias("year_month"), "feature")
        .agg(
            F.sum(month_count).alias("month_rows"),
            F.sum(baseline_count).alias("baseline_rows"),
            count("*").alias("value_count"),
            count_if(baseline_count == 0).alias("new_values"),
            greatest(psi, lit(0.0)).alias("stability_index"),
        )
        .filter(col("baseline_rows") > 0)
    )


def _features() -> dict[str, Column]:
    return {
        **{name: upper(trim(name)) for name in TEXT_FEATURES},
        "hour": hour("txn_time").cast("string"),
        "amount_band": sum(
            (col("amount") >= limit).cast("int") for limit in AMOUNT_LIMITS
        ).cast("string"),
    }
