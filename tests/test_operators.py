"""Tests for the generic operators: results are exact and hot keys are distributed across tasks."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    rand,
    repeat,
    spark_partition_id,
    xxhash64,
)

from tests.support.results import collect_by_key, physical_plan, collect_sorted
from tests.support.rows import LARGE_SCALE_CONF, settings, table
from tillwatch.operators.components import connected_components
from tillwatch.operators.dedup import get_duplicates, keep_first
from tillwatch.operators.joins import fits_broadcast_limit, lookup_join
from tillwatch.operators.line_up import assign_offsets
from tillwatch.operators.slices import (
    SLICE_COLUMN,
    Cuts,
    RunningAggregate,
    with_running_aggregates,
)
from tillwatch.operators.time_slices import (
    OverlapSummary,
    WindowRange,
    compute_history_cuts,
    assign_overlapping_slices,
    trailing_total,
    with_range_window_columns,
    with_adjacent_rows,
)
from tillwatch.schemas import LONG, schema
from tillwatch.settings import BROADCAST_BYTES, SLICE_ROWS

NUM_ROWS = 90_000
MANY_TASKS_CONF = {
    BROADCAST_BYTES.key: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    SLICE_ROWS.key: "500",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def skewed(spark):
    """Yield a month of transactions, a third of them on account 0, with AQE off so Spark does not rebalance tasks."""
    with settings(spark, MANY_TASKS_CONF):
        yield spark.range(NUM_ROWS, numPartitions=16).selectExpr(
            "string(id) AS transaction_id",
            "if(id % 3 = 0, 0, id % 5000) AS account_number",
            "TIMESTAMP_NTZ '2024-03-01 00:00:00' + make_dt_interval(0, 0, 0, id * 29) AS txn_time",
        )


def largest_task_share(df):
    partition_stats_df = df.groupBy(spark_partition_id()).agg(
        count("*").alias("rows"), F.max(xxhash64(*df.columns))
    )
    return max(partition.rows for partition in partition_stats_df.collect()) / NUM_ROWS


def with_recent_count(df):
    def build_count_column(window):
        return {"recent": trailing_total("recent", 600, window)}

    window_range = WindowRange(back=600, digest=OverlapSummary(totals=["recent"]))
    return with_range_window_columns(
        df.withColumn("recent", lit(1)),
        ["account_number"],
        window_range,
        build_count_column,
    )


def test_windows_distribute_hot_key_from_single_input_partition(skewed):
    partitioned_df = skewed.repartition("account_number")
    assert largest_task_share(with_recent_count(partitioned_df)) < 0.1
    assert (
        largest_task_share(
            with_adjacent_rows(
                partitioned_df, ["account_number"], previous=["transaction_id"]
            )
        )
        < 0.1
    )


def test_windows_distribute_hot_key_with_all_rows_in_one_window_range(spark, skewed):
    burst_time_expr = "TIMESTAMP_NTZ '2024-03-05 10:00:00' + make_dt_interval(0, 0, 0, int(transaction_id) div 300)"
    burst_df = skewed.withColumn(
        "txn_time", expr(f"if(account_number = 0, {burst_time_expr}, txn_time)")
    )
    with settings(spark, {SLICE_ROWS.key: str(10 * NUM_ROWS)}):
        unsliced_rows = collect_sorted(with_recent_count(burst_df))
    with settings(spark, {SLICE_ROWS.key: "50"}):
        assert largest_task_share(with_recent_count(burst_df)) < 0.1
        assert (
            largest_task_share(
                with_adjacent_rows(
                    burst_df, ["account_number"], previous=["transaction_id"]
                )
            )
            < 0.1
        )
        assert collect_sorted(with_recent_count(burst_df)) == unsliced_rows


def test_row_replication_and_slice_size_stay_bounded_after_burst(spark):
    def make_transactions_df(num_rows, offset_seconds_expr):
        time_expr = f"TIMESTAMP_NTZ '2024-03-01 23:55:00' + make_dt_interval(0, 0, 0, {offset_seconds_expr}) AS txn_time"
        return spark.range(num_rows).selectExpr(
            "string(id) AS transaction_id", "0 AS account_number", time_expr
        )

    df = make_transactions_df(30_000, "id div 100").union(
        make_transactions_df(30_000, "300 + id * 600")
    )
    with settings(spark, {SLICE_ROWS.key: "50"}):
        sliced_df = assign_overlapping_slices(
            df, ["account_number"], WindowRange(back=600, digest=OverlapSummary())
        )
    sizes = [
        size for _, size in collect_sorted(sliced_df.groupBy(SLICE_COLUMN).count())
    ]
    assert sum(sizes) < 2 * 60_000 and max(sizes) < 1000


def test_lookup_join_distributes_hot_key_and_matches_regular_join(spark, skewed):
    dimension_df = spark.range(0, 5000, 2).selectExpr(
        "id AS account_number", "-id AS attribute"
    )
    assert (
        largest_task_share(lookup_join(skewed, dimension_df, ["account_number"])) < 0.1
    )
    for how in ("inner", "left", "left_semi", "left_anti"):
        expected_df = skewed.join(dimension_df, "account_number", how)
        assert collect_sorted(
            lookup_join(skewed, dimension_df, ["account_number"], how)
        ) == collect_sorted(expected_df)


def test_duplicates_are_reduced_before_shuffle_or_distributed_across_tasks(
    skewed, capsys
):
    df = skewed.select("account_number", col("account_number").alias("version"))
    assert "Partial" in physical_plan(
        keep_first(df, ["account_number"], ["version"]), capsys
    )
    duplicates_df = get_duplicates(df, ["account_number"], ["version"])
    assert (
        duplicates_df.count() == NUM_ROWS - 5000
        and largest_task_share(duplicates_df) < 0.1
    )


def test_lookup_join_broadcasts_only_within_size_limit(spark, capsys):
    narrow_df = spark.range(10)
    wide_df = narrow_df.withColumn("text", repeat(lit("x"), 1000))
    with settings(
        spark,
        {BROADCAST_BYTES.key: "5000", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        assert (
            fits_broadcast_limit(narrow_df),
            fits_broadcast_limit(wide_df),
            fits_broadcast_limit(spark.range(1000)),
        ) == (True, False, False)
        assert "BroadcastHashJoin" in physical_plan(
            lookup_join(spark.range(99), narrow_df, ["id"]), capsys
        )
        assert "Broadcast" not in physical_plan(
            lookup_join(spark.range(99), wide_df, ["id"]), capsys
        )
    with pytest.raises(ValueError, match="full"):
        lookup_join(narrow_df, narrow_df, ["id"], "full")


def test_only_hot_keys_are_split_into_slices_near_target_size(spark, skewed):
    sliced_df = (
        compute_history_cuts(skewed, ["account_number"])
        .attach(skewed)
        .filter(col(SLICE_COLUMN).isNotNull())
    )
    accounts, _, sizes = zip(
        *collect_sorted(sliced_df.groupBy("account_number", SLICE_COLUMN).count()),
        strict=True,
    )
    assert (
        set(accounts) == {0}
        and len(sizes) == pytest.approx(NUM_ROWS / 3 / 500, rel=0.1)
        and max(sizes) < 1000
    )

    with settings(spark, {SLICE_ROWS.key: str(SLICE_ROWS.default)}):
        assert not compute_history_cuts(skewed, ["account_number"])
    with settings(spark, {SLICE_ROWS.key: "0"}), pytest.raises(
        ValueError, match="at least 1"
    ):
        compute_history_cuts(skewed, ["account_number"])


def test_running_aggregates_span_slice_boundaries_with_ties_and_negative_sort_keys(
    spark,
):
    columns = (
        "bigint(NULL) AS key",
        "floor(id / 100) AS rank",
        "string(1300 + id) AS tie",
    )
    df = spark.range(-300, 300).selectExpr(*columns)
    value = col("tie").cast("long")
    with settings(spark, LARGE_SCALE_CONF):
        cuts = Cuts.measure(df, ["key"], "rank", "tie")
        result_df = with_running_aggregates(
            df,
            cuts,
            {
                "sum": RunningAggregate(F.sum, value),
                "next": RunningAggregate(F.min, value, after=True),
            },
        )
        assert len(cuts.positions) > 10
        assert collect_sorted(result_df, "tie", "sum", "next") == [
            (str(tie), sum(range(1000, tie)) or None, tie + 1 if tie < 1599 else None)
            for tie in range(1000, 1600)
        ]


def test_assigned_offsets_are_contiguous_and_independent_of_input_order(spark):
    df = spark.range(20_000)
    length = col("id") % 7 + 1
    offsets_df, total_length = assign_offsets(df, "id", length)
    start_offsets, lengths = zip(
        *collect_sorted(offsets_df, "start", "length"), strict=True
    )
    assert [*start_offsets, total_length] == list(accumulate(lengths, initial=0))
    assert collect_sorted(
        assign_offsets(df.orderBy(rand(1)).repartition(5), "id", length)[0]
    ) == collect_sorted(offsets_df)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    path_nodes = rng.sample(range(-500, 500), 1000)
    random_graph_nodes = range(5000, 5400)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *[(2999, leaf) for leaf in range(2000, 2999)],
        *[
            (rng.choice(random_graph_nodes), rng.choice(random_graph_nodes))
            for _ in range(180)
        ],
    ]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))

    with settings(spark, LARGE_SCALE_CONF):
        actual = collect_by_key(
            connected_components(table(spark, schema(a=LONG, b=LONG), edges)),
            "node",
            "component",
            "size",
        )
    assert actual == {
        node: (min(component), len(component))
        for node, component in component_by_node.items()
    }
