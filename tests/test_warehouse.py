"""Tests for warehouse tables, merges and namespace resets."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, raise_error, when

from tests.support.results import list_data_files, local_path, rewritten, collect_sorted
from tests.support.rows import table
from tests.support.stops import stopping_midway
from tillwatch.plans.reset import reset_with_report
from tillwatch.schemas import LONG, STRING, schema
from tillwatch.session import generate_unique_name
from tillwatch.sources.merge import append_idempotently, plan_merge, upsert
from tillwatch.sources.warehouse import TableSpec, Warehouse
from tillwatch.sources.write_ahead import WriteAheadLog

ITEMS = TableSpec(
    "items", schema(key=STRING, part=STRING, version=LONG), partition_by="part"
)
INITIAL_ROWS = [("a", "p1", 1), ("b", "p2", 1), ("c", "p3", 1)]


def items(spark, *rows):
    return table(spark, ITEMS.schema, rows)


@pytest.fixture
def stored(spark, warehouse):
    items_table = warehouse.table(ITEMS)
    items_table.overwrite(items(spark, *INITIAL_ROWS))
    return items_table


def test_replace_partitions_overwrites_or_clears_only_listed_partitions(
    spark, warehouse, stored
):
    files_before = list_data_files(warehouse.root)
    assert stored.replace_partitions(items(spark, ("z", "p1", 2)), ["p1", "p2"]) == [
        "p1"
    ]
    assert collect_sorted(stored.read()) == [("c", "p3", 1), ("z", "p1", 2)]
    assert stored.partitions() == ["p1", "p3"]
    assert rewritten(files_before, list_data_files(warehouse.root)) == ["p1", "p2"]


def test_failed_write_leaves_table_unchanged(stored):
    failing_df = stored.read().withColumn(
        "version", when(col("key") == "c", raise_error("lost")).otherwise(2)
    )
    with pytest.raises(SparkRuntimeException):
        stored.overwrite(failing_df)
    assert collect_sorted(stored.read()) == INITIAL_ROWS


def test_merge_moves_rows_and_skips_unchanged_partitions(spark, stored):
    updates_df = items(spark, ("a", "p4", 2), ("b", "p5", 0), ("new", "p4", 0))
    is_newer = col("version") > col("stored.version")
    merge_plan = plan_merge(stored, updates_df, "key", is_newer)
    assert merge_plan.partitions == ["p1", "p4"]

    stored.replace_partitions(merge_plan.rows, merge_plan.partitions)
    assert collect_sorted(stored.read()) == [
        ("a", "p4", 2),
        ("b", "p2", 1),
        ("c", "p3", 1),
        ("new", "p4", 0),
    ]
    assert plan_merge(stored, updates_df, "key", is_newer).partitions == []


def test_retry_completes_merge_interrupted_before_clearing_partition(spark, stored):
    updates_df = items(spark, ("a", "p2", 2))
    is_newer = col("version") > col("stored.version")
    stored.replace_partitions(plan_merge(stored, updates_df, "key", is_newer).rows)
    merge_plan = plan_merge(stored, updates_df, "key", is_newer)
    stored.replace_partitions(merge_plan.rows, merge_plan.partitions)
    assert collect_sorted(stored.read()) == [
        ("a", "p2", 2),
        ("b", "p2", 1),
        ("c", "p3", 1),
    ]


def test_upsert_is_idempotent(spark, stored):
    for _ in range(2):
        upsert(stored, items(spark, ("a", "p1", 5), ("d", "p2", 5)), ["key"])
        assert collect_sorted(stored.read()) == [
            ("a", "p1", 5),
            ("b", "p2", 1),
            ("c", "p3", 1),
            ("d", "p2", 5),
        ]


def test_append_is_idempotent_per_delivery_and_completes_partial_write(
    spark, warehouse
):
    arrivals_table = warehouse.table(
        TableSpec("arrivals", ITEMS.schema, knows_deliveries=True)
    )
    row_a, row_b, null_row = *INITIAL_ROWS[:2], (None, None, None)
    append_idempotently(arrivals_table, items(spark, row_a), "first")
    [first_file] = list_data_files(warehouse.root)["arrivals"]
    arrivals_table.append(items(spark, row_b, null_row), "second")
    for _ in range(2):
        append_idempotently(
            arrivals_table, items(spark, row_a, row_b, row_b, null_row), "second"
        )
    assert (
        collect_sorted(arrivals_table.read()) == [null_row, row_a, row_a, row_b, row_b]
        and first_file.exists()
    )


def test_write_ahead_log_recovers_lost_partition_after_restart_and_reports_rewrite_applied(
    spark, warehouse, stored
):
    with stopping_midway("items"):
        WriteAheadLog(stored).replace_partitions(
            stored.read().replace(1, 2), ["p1", "p2", "p3"], "raise"
        )
    assert stored.partitions() == ["p1", "p3"]

    reopened_table = Warehouse(
        spark, generate_unique_name("test"), warehouse.root
    ).table(ITEMS)
    assert WriteAheadLog(reopened_table).has_made("raise") and not WriteAheadLog(
        reopened_table
    ).has_made("another")
    assert collect_sorted(reopened_table.read()) == [
        ("a", "p1", 2),
        ("b", "p2", 2),
        ("c", "p3", 2),
    ]


def test_table_missing_from_catalog_is_recovered_from_existing_files(
    spark, warehouse, stored
):
    reopened_table = Warehouse(
        spark, generate_unique_name("test"), warehouse.root
    ).table(ITEMS)
    assert collect_sorted(reopened_table.read()) == INITIAL_ROWS
    reopened_table.overwrite(items(spark, ("z", "p1", 2)))
    assert collect_sorted(
        Warehouse(spark, generate_unique_name("test"), warehouse.root)
        .table(ITEMS)
        .read()
    ) == [("z", "p1", 2)]


def test_file_format_is_configurable(spark, tmp_path):
    orc_table = Warehouse(
        spark, generate_unique_name("test"), str(tmp_path / "it's here"), "orc"
    ).table(ITEMS)
    orc_table.overwrite(items(spark, *INITIAL_ROWS))
    assert collect_sorted(orc_table.read()) == INITIAL_ROWS
    assert list_data_files(tmp_path)["p1"][0].suffix == ".orc"


def test_reset_drops_only_managed_tables_in_its_namespace(spark, warehouse, stored):
    external_table = warehouse.table(TableSpec("kept", ITEMS.schema, external=True))
    external_table.overwrite(items(spark, INITIAL_ROWS[0]))
    spark.sql(f"CREATE VIEW {warehouse.qualified('a_view')} AS SELECT 1 AS one")
    spark.range(1).createOrReplaceTempView("a_temporary_view")
    other_namespace_df = Warehouse.scratch(spark, "test").save(
        "items", items(spark, *INITIAL_ROWS)
    )

    assert collect_sorted(reset_with_report(warehouse)) == [
        ("items", 3, True),
        ("kept", 1, False),
    ]
    assert not local_path(warehouse.path("tables", "items")).exists()
    assert warehouse.list_tables() == {"kept": "EXTERNAL", "a_view": "VIEW"}
    assert (
        external_table.read().count(),
        other_namespace_df.count(),
        spark.table("a_temporary_view").count(),
    ) == (1, 3, 1)
    assert warehouse.reset() == []


def test_rejects_relative_root_path(spark):
    with pytest.raises(ValueError, match="relative path"):
        Warehouse(spark, generate_unique_name("test"), "bank/tables")


def test_rejects_default_namespace(spark, tmp_path):
    with pytest.raises(ValueError, match="namespace of their own"):
        Warehouse(spark, "default", str(tmp_path))
