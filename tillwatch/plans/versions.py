"""Transaction version history with validity periods (SCD Type 2), for point-in-time queries.

At any time, the effective version is the one with the highest amendment id among those that have landed; the posted
row ranks lowest. A version that lands with or after a higher one therefore never takes effect and is not stored.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct, zeroifnull

from tillwatch import schemas
from tillwatch.functions.columns import holds
from tillwatch.functions.times import epoch_micros, year_month
from tillwatch.operators.dedup import keep_first
from tillwatch.operators.joins import plan_lookup
from tillwatch.operators.slices import Cuts, RunningAggregate, with_running_aggregates
from tillwatch.schemas import BOOLEAN, INT, LONG, STRING, TIMESTAMP_NTZ, schema
from tillwatch.session import checkpoint
from tillwatch.sources.warehouse import TableSpec, Warehouse, distinct_values
from tillwatch.sources.write_ahead import WriteAheadLog

VERSION_SCHEMA = schema(
    schemas.TRANSACTION,
    version_no=INT,
    amendment_id=LONG,
    is_void=BOOLEAN,
    valid_from=TIMESTAMP_NTZ,
    valid_to=TIMESTAMP_NTZ,
)
VERSIONS_TABLE = TableSpec(
    "transaction_versions",
    schema(VERSION_SCHEMA, from_month=STRING),
    "from_month",
    rebalance=False,
)

_KEY_COLUMNS = ["transaction_id"]
_VALIDITY_COLUMNS = [
    *_KEY_COLUMNS,
    "version_no",
    "amendment_id",
    "valid_from",
    "valid_to",
]


class VersionHistory:
    """Transaction versions, partitioned by the month of ``valid_from``."""

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table(VERSIONS_TABLE)
        self._writer = WriteAheadLog(self.table)

    def load(self, posted: DataFrame) -> None:
        """Overwrite the history with an initial version of each posted transaction, valid from its arrival time."""
        initial_version_columns = {
            "version_no": lit(1),
            "amendment_id": lit(None).cast(LONG),
            "is_void": lit(False),
            "valid_from": col("landed_at"),
            "valid_to": lit(None).cast(TIMESTAMP_NTZ),
            "from_month": year_month("landed_at"),
        }
        self._writer.finish()
        self.table.overwrite(posted.withColumns(initial_version_columns))

    def read(self) -> DataFrame:
        """Return all versions, including voids. ``valid_to`` is exclusive, and null for the current version."""
        return self.table.read().drop("from_month")

    def as_known_at(self, as_of: datetime) -> DataFrame:
        """Return the non-void transactions effective at ``as_of``. Later month partitions are pruned."""
        as_of_ts = lit(as_of.isoformat()).cast(TIMESTAMP_NTZ)
        has_started = (col("from_month") <= year_month(as_of_ts)) & (
            col("valid_from") <= as_of_ts
        )
        effective_versions = self.table.read().filter(
            has_started & ~holds(col("valid_to") <= as_of_ts)
        )
        return effective_versions.filter(~col("is_void")).select(
            *schemas.TRANSACTION.names
        )

    def amend(self, amendments: DataFrame) -> list[str]:
        """Merge amendments into the history, close superseded versions and return the rewritten months.

        Amendments may arrive in any order and in any number of batches. Reapplying an amendment is a no-op.
        """
        self._writer.finish()
        history = self.table.read()
        amended_ids = checkpoint(amendments.select(*_KEY_COLUMNS).distinct())
        lookup_plan = plan_lookup(history, amended_ids, _KEY_COLUMNS)
        existing = checkpoint(lookup_plan.join(history, amended_ids, "left_semi"))
        incoming = amendments.withColumnRenamed("landed_at", "valid_from")
        merged = checkpoint(
            _get_effective_versions(existing.select(*incoming.columns).union(incoming))
        )

        periods = (
            existing.select(*_VALIDITY_COLUMNS)
            .union(merged.select(*_VALIDITY_COLUMNS))
            .groupBy(*_VALIDITY_COLUMNS)
            .count()
        )
        changed_months = distinct_values(
            periods.filter("count = 1"), year_month("valid_from")
        )
        updated_history = lookup_plan.join(
            history, amended_ids, "left_anti"
        ).unionByName(merged)
        self._writer.replace_partitions(
            updated_history.filter(col("from_month").isin(changed_months)),
            changed_months,
        )
        return changed_months


def _get_effective_versions(versions: DataFrame) -> DataFrame:
    """Keep versions that outrank all earlier or simultaneous arrivals, and assign ``version_no`` and ``valid_to``."""
    candidates = checkpoint(
        keep_first(versions, [*_KEY_COLUMNS, "valid_from"], [desc("amendment_id")])
    )
    slice_boundaries = Cuts.measure(
        candidates, _KEY_COLUMNS, epoch_micros("valid_from")
    )
    # Wrap in a struct so that a posted row's null amendment id compares lower than any other.
    rank = struct("amendment_id")
    ranked = with_running_aggregates(
        candidates, slice_boundaries, {"highest_before": RunningAggregate(F.max, rank)}
    )
    effective_versions = ranked.filter(~holds(rank <= col("highest_before"))).drop(
        "highest_before"
    )
    validity_aggs = {
        "version_no": RunningAggregate(F.sum, lit(1)),
        "valid_to": RunningAggregate(F.min, col("valid_from"), after=True),
    }
    version_columns = {
        "version_no": zeroifnull("version_no").cast(INT) + 1,
        "from_month": year_month("valid_from"),
    }
    return with_running_aggregates(
        effective_versions, slice_boundaries, validity_aggs
    ).withColumns(version_columns)
