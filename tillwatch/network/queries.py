"""Account graph queries over the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.network.compromise import find_common_points_of_purchase
from tillwatch.network.rings import find_fraud_rings
from tillwatch.network.risk import propagate_risk
from tillwatch.sources.inputs import POSTED, REVIEWS


def fraud_ring_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into fraud rings connected by foreign declines with the same merchant, country and hour."""
    return find_fraud_rings(POSTED.read(spark, data_dir))


def account_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every paying account by propagating risk from confirmed fraud through shared merchants."""
    return propagate_risk(POSTED.read(spark, data_dir), REVIEWS.read(spark, data_dir))


def common_point_of_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants that victims paid in the 30 days before their first confirmed fraud."""
    return find_common_points_of_purchase(
        POSTED.read(spark, data_dir), REVIEWS.read(spark, data_dir)
    )
