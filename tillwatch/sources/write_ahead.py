"""Crash-safe overwrites of partitions whose new contents are derived from their existing rows.

Spark commits a partition by deleting the old directory and renaming the new one. A crash between those steps would
lose the rows needed to recompute the output, so the new rows are written to a staging directory first.
"""

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame

from tillwatch.operators.literals import create_literal_table
from tillwatch.sources.folders import Directory
from tillwatch.sources.warehouse import CatalogTable


class WriteAheadLog:
    """Stages new partitions in a hidden directory of the table, marks staging as complete, then copies them in.

    A job that modifies the table must call :meth:`finish` before reading it.
    """

    def __init__(self, table: CatalogTable):
        self._table = table
        self._notes = Directory(table.spark, f"{table.location}/_pending")
        self._rows = f"{table.location}/_pending/rows"

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable[str], change_id: str = ""
    ) -> None:
        """Overwrite ``partitions`` with ``df``. Every row must belong to one of those partitions."""
        if partitions := sorted(partitions):
            self._set_aside(df)
            self._notes.write_note("plan", json.dumps([partitions, change_id]))
            self.finish()

    def finish(self) -> None:
        """Complete any pending or interrupted overwrite, regardless of the state it left the table in."""
        try:
            partitions, change_id = json.loads(self._notes.read_note("plan"))
        except json.JSONDecodeError:
            # A missing or incomplete plan means no partition has been modified.
            return
        table = self._table
        table.copy_partitions(
            table.spark.read.schema(table.spec.schema).parquet(self._rows), partitions
        )
        if change_id:
            self._notes.write_note("last_change", change_id)
        self._notes.write_note("plan", "")
        self._set_aside(create_literal_table(table.spark, [], table.spec.schema))

    def has_made(self, change_id: str) -> bool:
        """Complete any pending overwrite and return whether ``change_id`` is the last recorded change.

        Use this to avoid applying a non-idempotent change twice.
        """
        self.finish()
        return self._notes.read_note("last_change") == change_id

    def _set_aside(self, df: DataFrame) -> None:
        typed_columns = [
            df[field.name].cast(field.dataType) for field in self._table.spec.schema
        ]
        df.select(*typed_columns).write.mode("overwrite").parquet(self._rows)
