"""Row-level merges, upserts and idempotent appends that write only to the affected partitions."""

import hashlib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, struct, to_json, xxhash64

from tillwatch.operators.joins import broadcast_if_small, fits_broadcast_limit
from tillwatch.session import checkpoint
from tillwatch.sources.warehouse import CatalogTable, distinct_values, is_in_partitions
from tillwatch.sources.write_ahead import WriteAheadLog


@dataclass(frozen=True)
class MergePlan:
    """A merge that has been planned but not yet written.

    ``applied`` contains the source rows to insert or update, each with the target row it replaces (null for inserts)
    in the ``stored`` struct. ``partitions`` lists all affected partitions, and ``rewritten`` those containing the old
    or new version of an updated row. ``kept`` contains all unchanged rows and is valid only until the table is written.
    """

    table: CatalogTable
    applied: DataFrame
    partitions: list[str]
    rewritten: list[str]
    kept: DataFrame

    @property
    def whole_table(self) -> DataFrame:
        """The full table contents after the merge."""
        return self.kept.unionByName(self.applied.drop("stored"))

    @property
    def rows(self) -> DataFrame:
        """The full contents of the affected partitions after the merge."""
        return self.whole_table.filter(
            is_in_partitions(self.table.spec.partition_by, self.partitions)
        )

    def write(self) -> None:
        """Rewrite the partitions with updates and append to those with only inserts."""
        is_rewritten = is_in_partitions(self.table.spec.partition_by, self.rewritten)
        WriteAheadLog(self.table).replace_partitions(
            self.whole_table.filter(is_rewritten), self.rewritten
        )
        if self.partitions != self.rewritten:
            self.table.append(self.applied.filter(~is_rewritten))


def plan_merge(
    table: CatalogTable,
    source_df: DataFrame,
    key: str,
    update_condition: Column,
    updates: Mapping[str, Column] | None = None,
) -> MergePlan:
    """Plan a merge of ``source_df``, which must have one row per ``key``. Updates may move rows between partitions.

    New keys are inserted. An existing row is replaced if ``update_condition`` is true. The condition and the column
    expressions in ``updates`` can reference the source columns and, through the ``stored`` struct, the existing row.
    """
    partition_column = table.spec.partition_by
    columns = table.spec.schema.names
    WriteAheadLog(table).finish()
    source_df = checkpoint(source_df)
    can_broadcast = fits_broadcast_limit(source_df.select(key))

    def join_on_key(target_df: DataFrame, other_df: DataFrame, how: str) -> DataFrame:
        keys_df = other_df.select(key)
        return target_df.join(
            broadcast(keys_df) if can_broadcast else keys_df, key, how
        )

    # Scan only the key column across the table, then read full rows from the partitions with a match.
    matched_partitions = distinct_values(
        join_on_key(table.read(), source_df, "left_semi"), partition_column
    )
    matched_df = join_on_key(
        table.read(matched_partitions), source_df, "left_semi"
    ).select(key, struct(*columns).alias("stored"))
    changes_df = source_df.join(matched_df, key, "left").filter(
        col("stored").isNull() | update_condition
    )
    changes_df = changes_df.withColumns(dict(updates or {})).selectExpr(
        *columns, "stored"
    )
    if not matched_partitions:
        return MergePlan(
            table,
            changes_df,
            distinct_values(changes_df, partition_column),
            [],
            table.read(),
        )

    changes_df = checkpoint(changes_df)
    updated_df = changes_df.filter(col("stored").isNotNull())
    rewritten_partitions = distinct_values(
        updated_df, partition_column, f"stored.{partition_column}"
    )
    partitions = sorted(
        {*rewritten_partitions, *distinct_values(changes_df, partition_column)}
    )
    # Even a large batch usually updates few rows. Broadcasting their keys avoids shuffling the unchanged rows.
    updated_keys_df = (
        broadcast(updated_df.select(key))
        if can_broadcast
        else broadcast_if_small(updated_df.select(key))
    )
    return MergePlan(
        table,
        changes_df,
        partitions,
        rewritten_partitions,
        table.read().join(updated_keys_df, key, "left_anti"),
    )


def compute_delivery_fingerprint(delivery_df: DataFrame) -> str:
    """Hash a delivery's file names and rows to derive an ID when none is provided."""
    count_and_checksum = delivery_df.agg(
        count("*"), F.sum(xxhash64(to_json(struct("*"))).cast("decimal(38)"))
    ).first()
    return hashlib.sha256(
        repr([*sorted(delivery_df.inputFiles()), *count_and_checksum]).encode()
    ).hexdigest()


def append_idempotently(
    table: CatalogTable,
    df: DataFrame,
    delivery_id: str,
    partitions: Iterable[str] | None = None,
) -> None:
    """Append the rows of ``df`` not yet written under ``delivery_id``. The table must track delivery IDs.

    Rows are not deduplicated across deliveries. Retrying an interrupted append writes the missing rows.
    If ``partitions`` is given, only those are checked for existing rows.
    """
    existing_df = table.read(partitions, delivery_id)
    table.append(
        (
            df
            if existing_df.isEmpty()
            else df.select(*existing_df.columns).exceptAll(existing_df)
        ),
        delivery_id,
    )


def upsert(table: CatalogTable, source_df: DataFrame, keys: Sequence[str]) -> None:
    """Idempotently insert or replace rows by ``keys``, which must determine each row's partition."""
    wal = WriteAheadLog(table)
    wal.finish()
    source_df = checkpoint(source_df)
    partitions = distinct_values(source_df, table.spec.partition_by)
    unchanged_df = table.read(partitions).join(
        broadcast_if_small(source_df.select(*keys)), list(keys), "left_anti"
    )
    wal.replace_partitions(unchanged_df.unionByName(source_df), partitions)
