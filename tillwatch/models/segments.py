"""Behavioural account segmentation, for finer-grained monitoring than a heavy/light split."""

from dataclasses import astuple, dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    expr,
    hour,
    lit,
    stddev_pop,
)
from pyspark.sql.types import ArrayType

from tillwatch.functions.transactions import (
    has_account_and_time,
    is_declined,
    is_foreign,
)
from tillwatch.operators.literals import create_literal_table
from tillwatch.rules.rulebook import DEFAULT_THRESHOLDS
from tillwatch.schemas import DOUBLE, STRING, schema
from tillwatch.sources.warehouse import TableSpec, Warehouse

FEATURES = ("ln(txn_count)", "decline_share", "foreign_share", "night_share")

# A standard deviation this small is floating-point noise, so the feature is treated as constant.
MIN_STDDEV = 1e-12

SEGMENT_MODEL = TableSpec(
    "segment_model",
    schema(feature=STRING, mean=DOUBLE, spread=DOUBLE, centres=ArrayType(DOUBLE)),
)


@dataclass(frozen=True)
class SegmentFeature:
    """Scaling parameters and standardised centroid coordinates for one segmentation feature."""

    feature: str
    mean: float
    spread: float
    centres: tuple[float, ...] = ()

    def scaled(self) -> Column:
        """Return the feature standardised to zero mean and unit variance, or 0 if it is constant."""
        return (
            (expr(self.feature) - self.mean) / self.spread
            if self.spread > MIN_STDDEV
            else lit(0.0)
        )


def build_behaviour_profiles(transactions: DataFrame, min_rows: int = 5) -> DataFrame:
    """Compute the transaction count and declined, foreign and night shares for accounts with at least ``min_rows``."""
    txn_count = count("*")
    return (
        transactions.filter(has_account_and_time())
        .groupBy("account_number")
        .agg(
            txn_count.alias("txn_count"),
            (count_if(is_declined()) / txn_count).alias("decline_share"),
            (count_if(is_foreign()) / txn_count).alias("foreign_share"),
            (
                count_if(hour("txn_time") <= DEFAULT_THRESHOLDS.night_last_hour)
                / txn_count
            ).alias("night_share"),
        )
        .filter(col("txn_count") >= min_rows)
    )


def fit_segments(
    profiles: DataFrame, num_segments: int = 5, seed: int = 42
) -> list[SegmentFeature]:
    """Standardise the profiles and cluster them with k-means. ``profiles`` is evaluated more than once."""
    account_count, means, stddevs = profiles.agg(
        count("*"),
        array(*[avg(expr(feature)) for feature in FEATURES]),
        array(*[stddev_pop(expr(feature)) for feature in FEATURES]),
    ).first()
    if account_count == 0:
        return [SegmentFeature(feature, 0.0, 0.0, (0.0,)) for feature in FEATURES]
    features = [
        SegmentFeature(*scaling)
        for scaling in zip(FEATURES, means, stddevs, strict=True)
    ]
    vectors = profiles.select(
        array_to_vector(array(*[feature.scaled() for feature in features])).alias(
            "features"
        )
    )
    # The row solver also handles fewer distinct points than clusters.
    centroids = (
        KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.01, solver="row")
        .fit(vectors)
        .clusterCenters()
    )
    return [
        replace(
            feature, centres=tuple(float(centroid[index]) for centroid in centroids)
        )
        for index, feature in enumerate(features)
    ]


def with_segment(profiles: DataFrame, features: list[SegmentFeature]) -> DataFrame:
    """Add a ``segment`` column with the index of the nearest centroid."""
    distances = array(
        *[
            sum(
                (feature.scaled() - feature.centres[segment]) ** 2
                for feature in features
            )
            for segment in range(len(features[0].centres))
        ]
    )
    return profiles.withColumn(
        "segment", (array_position(distances, array_min(distances)) - 1).cast("int")
    )


def store_segments(warehouse: Warehouse, features: list[SegmentFeature]) -> None:
    """Store the scaling parameters and centroids, so that new accounts can be assigned to the same segments."""
    warehouse.table(SEGMENT_MODEL).overwrite(
        create_literal_table(
            warehouse.spark, map(astuple, features), SEGMENT_MODEL.schema
        )
    )


def load_segments(warehouse: Warehouse) -> list[SegmentFeature]:
    """Load the segmentation model, stored as one row per feature."""
    rows = warehouse.table(SEGMENT_MODEL).read().collect()
    return [
        SegmentFeature(row.feature, row.mean, row.spread, tuple(row.centres))
        for row in rows
    ]
