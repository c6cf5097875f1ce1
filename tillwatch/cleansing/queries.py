"""Feed format queries over the input tables in a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillwatch.cleansing.feed_format import render_as_feed
from tillwatch.cleansing.surrogates import assign_surrogate_ids, id_collisions
from tillwatch.session import checkpoint
from tillwatch.sources.inputs import POSTED, RAW
from tillwatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def raw_feed_render(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the posted transactions in the raw feed format."""
    return render_as_feed(POSTED.read(spark, data_dir))


def surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic surrogate ids to raw transactions without an id.

    Collisions are saved to a table and reported in a warning.
    """
    raw = RAW.read(spark, data_dir)
    assigned = checkpoint(assign_surrogate_ids(raw))
    warehouse = Warehouse.scratch(spark, "surrogates")
    if collision_count := warehouse.save(
        "id_collisions", id_collisions(assigned, raw)
    ).count():
        log.warning(
            "%d surrogate ids collide; see %s.",
            collision_count,
            warehouse.qualified("id_collisions"),
        )
    return assigned
