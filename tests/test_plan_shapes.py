"""Tests for physical plan cost at scale: shuffle counts, column pruning and predicate pushdown."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.support.results import assert_matches_sql, physical_plan
from tests.support.rows import settings
from tillwatch.catalogue import discover_queries, load_query_sql
from tillwatch.quality.profile import profile_text_columns
from tillwatch.sources.inputs import RAW

# Disable automatic broadcast joins and avoid truncating the printed plans.
PLAN_INSPECTION_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "5000",
}


@pytest.fixture
def plan_of(spark, small_book, capsys):
    with settings(spark, PLAN_INSPECTION_CONF):
        yield lambda name: physical_plan(
            discover_queries()[name](spark, small_book), capsys
        )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("raw_feed_render", 0),
        ("ledger_row_check", 0),
        ("account_enrichment", 0),
        ("trailing_counts", 1),
        ("rule_hits", 1),
        ("impossible_travel_legs", 1),
        ("decline_retry_pairs", 1),
        ("double_charges", 1),
        ("ledger_replay", 1),
        ("account_monthly_statement", 1),
        ("neighbour_gaps", 1),
        ("balance_chain_breaks", 1),
        ("decline_streaks", 1),
        ("card_testing_bursts", 2),
    ],
)
def test_shuffle_count(plan_of, name, shuffles):
    assert len(re.findall(r"\bExchange ", plan_of(name))) == shuffles


@pytest.mark.parametrize(
    ("name", "table"), [("silver_cleanse", "`silver`"), ("gold_curate", "`curated`")]
)
def test_layer_write_uses_single_shuffle(
    spark, small_book, capsys, monkeypatch, name, table
):
    original_insert_into = DataFrameWriter.insertInto
    plans = []

    def capture_plan_and_insert(writer, table_name, overwrite):
        if table_name.endswith(table):
            plans.append(physical_plan(writer._df, capsys))
        original_insert_into(writer, table_name, overwrite)

    monkeypatch.setattr(DataFrameWriter, "insertInto", capture_plan_and_insert)
    discover_queries()[name](spark, small_book)
    assert [plan.count("Exchange ") for plan in plans] == [1]


def test_pattern_coverage_does_not_rescan_source_after_labelling(plan_of):
    assert "FileScan" not in plan_of("pattern_coverage")


def test_column_profile_has_no_map_side_aggregation(plan_of):
    assert "Aggregate" not in plan_of("raw_column_profile").rpartition("Exchange ")[2]


def test_column_profile_partition_count_scales_with_input_size(
    spark, crowded_book, capsys
):
    raw_df = RAW.read(spark, crowded_book)
    num_tasks = 3 * spark.sparkContext.defaultParallelism
    values_per_task = raw_df.count() * 11 // num_tasks
    base_profile_df, doubled_profile_df = (
        profile_text_columns(df, values_per_task)
        for df in (raw_df, raw_df.union(raw_df))
    )
    for profile_df, min_partitions in (
        (base_profile_df, num_tasks),
        (doubled_profile_df, 2 * num_tasks),
    ):
        assert (
            int(
                re.search(
                    r"(\d+)\), REPARTITION_BY_NUM", physical_plan(profile_df, capsys)
                )[1]
            )
            >= min_partitions
        )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        assert_matches_sql(
            profile_text_columns(raw_df, values_per_task),
            crowded_book,
            load_query_sql("raw_column_profile"),
        )


def test_stratified_sample_applies_group_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of("review_sample_stratified"))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("time_band_mix", {"txn_time", "amount", "status"}),
        (
            "trailing_counts",
            {"transaction_id", "account_number", "txn_time", "status", "country"},
        ),
        (
            "balance_chain_breaks",
            {
                "transaction_id",
                "account_number",
                "txn_time",
                "opening_balance",
                "closing_balance",
            },
        ),
    ],
)
def test_unused_columns_are_pruned(plan_of, name, columns):
    [read_schema] = re.findall(r"ReadSchema: struct<(.*)>", plan_of(name))
    assert set(re.findall(r"(\w+):", read_schema)) == columns


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("atm_denomination_check", "EqualTo(txn_type,Withdrawal)"),
        ("merchant_conformance", "EqualTo(txn_type,Payment)"),
        ("card_testing_bursts", "LessThanOrEqual(amount,15.0)"),
    ],
)
def test_filters_are_pushed_down(plan_of, name, pushed):
    assert pushed in plan_of(name)
