"""Spark session setup and helpers for the shared directory that stores intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
MAX_CONCURRENT_ACTIONS = 8

STARTUP_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Auto-broadcast based on AQE runtime statistics only, never on size estimates.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    # Let a task write a few month partitions concurrently instead of sorting its rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session tuned for these jobs. Job results do not depend on this tuning."""
    builder = SparkSession.builder.appName("tillwatch").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_defaults(spark, SQL_DEFAULTS)
    return spark


def set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply ``defaults`` for the keys not already set by the cluster or the caller, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that AQE cannot resize at runtime.

    Uses the session setting. If it is unset in local mode, falls back to the default parallelism, since there is no
    benefit in having more partitions than cores.
    """
    if (
        _is_local_mode(spark)
        and spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None) is None
    ):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and set it as the checkpoint directory if none is set.

    It must be configured on a cluster. Local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors can read and write."
            )
        shared_dir = tempfile.mkdtemp(prefix="tillwatch-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    # For a relative path, use Spark's checkpoint subdirectory, which is already resolved to an absolute path.
    return (
        sc.getCheckpointDir()
        if is_relative_path(shared_dir)
        else shared_dir.rstrip("/")
    )


def is_relative_path(path: str) -> bool:
    """Return whether ``path`` is neither an absolute path nor a URI."""
    return not (path.startswith("/") or urlsplit(path).scheme)


def generate_unique_name(purpose: str) -> str:
    """Generate a directory or catalog namespace name that is unique across runs."""
    return f"tillwatch_{purpose}_{uuid.uuid4().hex[:16]}"


def generate_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{generate_unique_name(purpose)}"


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently to make use of idle cores.

    Returns the results in input order. Exceptions are raised only after all actions have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
