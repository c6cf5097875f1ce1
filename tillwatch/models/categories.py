"""Spending category classifier, trained on labelled transactions to impute those marked Other or N/A.

Each transaction has several features, from its exact merchant down to a constant fallback. Training computes each
feature's most frequent category and its confidence; prediction uses the category of the highest-confidence
feature (a decision list; Yarowsky, 1994). Unseen merchants fall back to business type or channel, and
multi-category merchants are classified by payment method, location and amount.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    floor,
    lit,
    log,
    struct,
    substring_index,
    when,
)

from tillwatch.cleansing.standardise import OTHER_CATEGORY
from tillwatch.functions.columns import holds
from tillwatch.functions.text import MISSING_MARKER, match_key
from tillwatch.functions.transactions import has_time, is_foreign
from tillwatch.models.signals import DEFAULT_CUTOFF, start_of_day
from tillwatch.operators.joins import lookup_join
from tillwatch.session import checkpoint

DESCRIPTION_COLUMNS = ("merchant_name", "txn_type", "channel", "transaction_mode")

# Amounts are bucketed on a log scale with this base.
SIZE_STEP = 2.0

# Smoothing pseudo-count per feature, so that a feature seen once or twice does not outrank a well-supported one.
DOUBT = 2


def predict_categories(
    transactions: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on labelled rows before ``cutoff`` and predict a category for all other rows with a timestamp.

    Both steps run on distinct descriptions, of which there are far fewer than transactions.
    """
    amount_bucket = floor(log(SIZE_STEP, "amount")).cast("string").alias("size")
    foreign_flag = is_foreign().cast("string").alias("abroad")
    prepared = transactions.filter(has_time()).select(
        "transaction_id",
        "category",
        struct(
            *[match_key(name).alias(name) for name in DESCRIPTION_COLUMNS],
            amount_bucket,
            foreign_flag
        ).alias("description"),
        ((col("txn_time") < start_of_day(cutoff)) & _is_known("category")).alias(
            "is_example"
        ),
    )
    training_label = when(col("is_example"), col("category")).alias("category")
    feature_counts = checkpoint(
        prepared.groupBy("description", training_label).count()
    ).withColumn("clue", _explode_features())

    decision_list = checkpoint(
        feature_counts.dropna(subset=["category"])
        .groupBy("clue", "category")
        .agg(F.sum("count").alias("examples"))
        .groupBy("clue")
        .agg(
            (F.max("examples") / (F.sum("examples") + DOUBT)).alias("reliability"),
            F.max(struct("examples", "category"))["category"].alias(
                "predicted_category"
            ),
        )
    )
    best_match = F.max(struct("reliability", "predicted_category"))
    predictions = checkpoint(
        lookup_join(
            feature_counts.filter(col("category").isNull()),
            decision_list,
            ["clue"],
            "inner",
        )
        .groupBy("description")
        .agg(best_match["predicted_category"].alias("predicted_category"))
    )
    return lookup_join(
        prepared.filter(~col("is_example")), predictions, ["description"]
    ).select(
        "transaction_id", col("category").alias("stated_category"), "predicted_category"
    )


def held_out_accuracy(predictions: DataFrame) -> float | None:
    """Return the accuracy on rows with a known category, or None if there are none."""
    is_correct = col("predicted_category").eqNullSafe(col("stated_category"))
    return (
        predictions.filter(_is_known("stated_category"))
        .agg(avg(is_correct.cast("double")))
        .first()[0]
    )


def _is_known(category_column: str) -> Column:
    return holds(~col(category_column).isin(MISSING_MARKER, OTHER_CATEGORY))


def _explode_features() -> Column:
    fields = (*DESCRIPTION_COLUMNS, "size", "abroad")
    merchant, txn_type, channel, mode, amount_bucket, foreign_flag = (
        col("description")[name] for name in fields
    )
    business_type = substring_index(merchant, " ", -1)
    features = {
        "purchase": (merchant, txn_type, channel, mode, amount_bucket, foreign_flag),
        "merchant and type": (merchant, txn_type),
        "merchant": (merchant,),
        "trade": (business_type,),
        "way of paying and size": (txn_type, channel, mode, amount_bucket),
        "way of paying": (txn_type, channel, mode),
        "type": (txn_type,),
        "none": (),
    }
    return explode(
        array(
            *[
                array(lit(feature_name), *values)
                for feature_name, values in features.items()
            ]
        )
    )
