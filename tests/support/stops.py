"""Fault injection that simulates a crash during a partition overwrite."""

from contextlib import contextmanager

import pytest
from pyspark.sql.functions import col

from tillwatch.sources.warehouse import CatalogTable


@contextmanager
def stopping_midway(table_name):
    """Fail the table's next rewrite with its first partition overwritten, its second deleted and the rest unchanged."""
    original_copy_partitions = CatalogTable.copy_partitions

    def fail_after_partial_copy(table, df, partitions):
        if table.spec.name != table_name:
            return original_copy_partitions(table, df, partitions)
        first, second, *_ = sorted(set(partitions).intersection(table.partitions()))
        original_copy_partitions(
            table, df.filter(col(table.spec.partition_by) == first), [second]
        )
        raise OSError("stopped on purpose")

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        monkeypatch.setattr(CatalogTable, "copy_partitions", fail_after_partial_copy)
        yield
