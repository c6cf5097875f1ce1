"""Tests for layer job outputs: tables, monthly views, CSV exports, the quarantine table and the run log."""

import gzip

import pyarrow.parquet as pq
import pytest

from tests.support.books import write_tables
from tests.support.results import (
    collect_by_key,
    list_data_files,
    physical_plan,
    rewritten,
    collect_sorted,
)
from tests.support.rows import posted, make_posted_df, raw, make_raw_df, settings
from tillwatch import schemas
from tillwatch.accounts.master import read_master
from tillwatch.cleansing.standardise import cleanse, find_rejected_rows
from tillwatch.plans import stages
from tillwatch.plans.journal import write_journal
from tillwatch.plans.layers import Layers
from tillwatch.plans.medallion import MedallionPipeline, StageFailed
from tillwatch.plans.run_log import read_run_log
from tillwatch.quality.reconciliation import ReconciliationError, reconcile_layers
from tillwatch.rules.labels import curate
from tillwatch.session import generate_unique_name
from tillwatch.sources.inputs import INTAKE, POSTED, RAW
from tillwatch.sources.warehouse import Warehouse

FEED = [
    raw("a", "2024-03-05 10:00:00", amount=2500.0),
    raw("b", "2024-03-01T09:00:00.250Z", country="usa"),
    raw("b", "2024-02-01 09:00:00"),
    raw("c", "2024-04-01 10:00:00"),
    raw("d", "junk"),
]
FEED_LABELS = {"a": ("high_amount", ""), "b": ("", "foreign_activity"), "c": ("", "")}
CANDIDATE = {"intake_id": 1, "account_number": 1, "current_balance": 300.0}


@pytest.fixture
def layers(warehouse):
    return Layers.exported(warehouse)


@pytest.fixture
def feed_folder(tmp_path):
    return write_tables(tmp_path, raw_transactions=FEED, account_intake=[CANDIDATE])


def labels(layers):
    return collect_by_key(
        layers.gold.read(), "transaction_id", "fraud_type", "monitor_type"
    )


def with_fresh_namespace(layers):
    """Return layers backed by the same directories under a new catalog namespace."""
    return Layers.exported(
        Warehouse(
            layers.warehouse.spark, generate_unique_name("test"), layers.warehouse.root
        )
    )


def make_pipeline_failing_after(stage):
    def run_then_fail(self):
        getattr(MedallionPipeline, stage)(self)
        raise OSError("disk gone")

    return type("FailingMedallion", (MedallionPipeline,), {stage: run_then_fail})


def test_land_raw_sorts_files_creates_monthly_views_and_overwrites_reloaded_partition(
    spark, warehouse, small_book
):
    layers = Layers(warehouse)
    raw_df = RAW.read(spark, small_book)
    months = stages.land_raw(layers, raw_df)
    files_before = list_data_files(warehouse.root)
    for file in sum(files_before.values(), []):
        txn_times = pq.ParquetFile(file).read()["txn_time"].drop_null().to_pylist()
        assert txn_times == sorted(txn_times)

    march_df = spark.table(warehouse.qualified("transactions_2024_03"))
    assert stages.land_raw(layers, raw_df.filter("month(landed_at) = 3")) == ["2024_03"]
    assert months == sorted(files_before) and rewritten(
        files_before, list_data_files(warehouse.root)
    ) == ["2024_03"]
    assert (layers.raw.read().count(), march_df.count()) == (
        raw_df.count(),
        raw_df.filter("month(landed_at) = 3").count(),
    )


def test_build_silver_reports_quarantines_exports_and_is_idempotent(spark, layers):
    raw_df = make_raw_df(spark, *FEED)
    for _ in range(2):
        assert stages.build_silver(layers, raw_df) == stages.CleansingReport(
            ["2024_03", "2024_04"], quarantined_rows=1
        )
        assert (
            collect_sorted(layers.silver.export.read(spark))
            == collect_sorted(layers.silver.read())
            == collect_sorted(cleanse(raw_df))
        )
    assert collect_sorted(
        spark.table(layers.warehouse.qualified("silver_2024_04")), "transaction_id"
    ) == [("c",)]
    assert collect_sorted(
        layers.warehouse.table(stages.QUARANTINE).read(), "txn_time", "reason"
    ) == [("junk", "bad_time")]

    stages.build_silver(layers, make_raw_df(spark, FEED[0]))
    assert collect_sorted(layers.silver.read(), "transaction_id") == [("a",)]
    assert collect_sorted(layers.silver.export.read(spark), "transaction_id") == [
        ("a",)
    ]


def test_stages_accept_csv_export_of_upstream_layer(spark, layers):
    stages.land_raw(layers, make_raw_df(spark, *FEED))
    assert (
        stages.build_silver(layers, layers.raw.export.read(spark)).quarantined_rows == 1
    )
    stages.build_gold(layers, layers.silver.export.read(spark))
    assert collect_sorted(layers.gold.read()) == collect_sorted(
        curate(cleanse(make_raw_df(spark, *FEED)))
    )
    assert (
        spark.table(layers.warehouse.qualified("curated_2024_03")).columns
        == schemas.GOLD.names
    )


def test_relabel_months_rewrites_only_requested_partitions(spark, layers, capsys):
    stages.build_silver(layers, make_raw_df(spark, *FEED))
    stages.build_gold(layers, layers.silver.read())
    output_dirs = [layers.warehouse.path("tables", "curated"), layers.gold.export.root]
    files_before = [list_data_files(output_dir) for output_dir in output_dirs]
    stages.relabel_months(layers, ["2024_03"])
    for files, output_dir in zip(files_before, output_dirs, strict=True):
        assert rewritten(files, list_data_files(output_dir)) == ["2024_03"]
    assert "PartitionFilters: [isnotnull(year_month" in physical_plan(
        layers.silver.read(["2024_03"]), capsys
    )

    stages.relabel_months(layers, ["2031_01"])
    assert labels(layers) == FEED_LABELS


@pytest.mark.parametrize("month", ["2024-03", "2024_13", "2024_03/../../elsewhere", ""])
def test_relabel_and_write_empty_reject_invalid_month(spark, layers, month):
    with pytest.raises(ValueError, match="not a month"):
        stages.relabel_months(layers, [month])
    with pytest.raises(ValueError, match="not a month"):
        layers.gold.export.write_empty(spark, [month])


def test_rejected_rows_are_stored_with_all_columns(spark, warehouse):
    rejected_df = stages.store_rejects(warehouse, make_raw_df(spark, *FEED))
    assert collect_sorted(rejected_df.drop("reason")) == collect_sorted(
        make_raw_df(spark, FEED[2], FEED[4])
    )


def test_completed_pipeline_starts_new_run_and_applies_reset_and_rebuild_flags(
    spark, layers, feed_folder
):
    stages.land_raw(
        layers,
        make_raw_df(
            spark,
            {**raw("stale"), "landed_at": FEED[0]["landed_at"].replace(year=2020)},
        ),
    )
    first_run = MedallionPipeline(layers, RAW.path(feed_folder)).run()
    assert list(first_run.outcomes) == [
        "land",
        "cleanse",
        "label",
    ] and "stale" in labels(layers)

    second_run = MedallionPipeline(
        layers,
        RAW.path(feed_folder),
        INTAKE.path(feed_folder),
        reset=True,
        rebuild_accounts=True,
    ).run()
    assert (second_run.run_no, list(second_run.outcomes)) == (
        2,
        ["reset", "accounts", "land", "cleanse", "label"],
    )
    assert labels(layers) == FEED_LABELS
    assert collect_sorted(read_master(layers.warehouse)) == [(1, 300.0, 1.0, None)]
    assert layers.raw.export.read(spark).count() == len(FEED)


def test_monthly_views_are_available_to_new_process(spark, layers):
    stages.land_raw(layers, make_raw_df(spark, *FEED))
    reopened_layer = with_fresh_namespace(layers).raw
    assert spark.table(
        reopened_layer.warehouse.qualified("transactions_2024_04")
    ).count() == len(FEED)


def test_reset_drops_monthly_views_and_keeps_unrelated_views(spark, layers):
    stages.land_raw(layers, make_raw_df(spark, *FEED))
    stages.build_silver(layers, layers.raw.read())
    spark.sql(
        f"CREATE VIEW {layers.warehouse.qualified('targets_2024_04')} AS SELECT 1 AS one"
    )
    layers.reset()
    assert layers.warehouse.list_tables() == {"targets_2024_04": "VIEW"}


def test_reset_clears_layers_written_by_previous_process(spark, layers):
    stages.land_raw(layers, make_raw_df(spark, *FEED))
    with_fresh_namespace(layers).reset()
    assert with_fresh_namespace(layers).raw.read().count() == 0


@pytest.mark.parametrize(
    ("stage", "finished"),
    [("land", []), ("cleanse", ["land"]), ("label", ["land", "cleanse"])],
)
def test_new_process_resumes_failed_pipeline(layers, feed_folder, stage, finished):
    with pytest.raises(StageFailed, match=stage):
        make_pipeline_failing_after(stage)(layers, RAW.path(feed_folder)).run()
    assert collect_by_key(read_run_log(layers.warehouse), "stage", "status") == {
        **dict.fromkeys(finished, "finished"),
        stage: "failed",
    }

    resumed_layers = with_fresh_namespace(layers)
    report = MedallionPipeline(resumed_layers, RAW.path(feed_folder)).run()
    assert (report.run_no, report.skipped) == (1, finished)
    assert labels(resumed_layers) == FEED_LABELS
    assert resumed_layers.gold.export.read(
        resumed_layers.warehouse.spark
    ).count() == len(FEED_LABELS)


def test_gzipped_exports_match_uncompressed_exports_after_resume(
    spark, layers, feed_folder
):
    def list_export_files(layer):
        return sum(list_data_files(layer.export.root).values(), [])

    with pytest.raises(StageFailed):
        make_pipeline_failing_after("label")(layers, RAW.path(feed_folder)).run()
    MedallionPipeline(layers, RAW.path(feed_folder)).run()
    uncompressed_layers = Layers.exported(layers.warehouse, compress=False)
    for layer in (
        uncompressed_layers.raw,
        uncompressed_layers.silver,
        uncompressed_layers.gold,
    ):
        decompressed = sorted(
            gzip.decompress(file.read_bytes()) for file in list_export_files(layer)
        )
        rows = collect_sorted(layer.export.read(spark))
        layer.publish(layer.months())
        assert decompressed == sorted(
            file.read_bytes() for file in list_export_files(layer)
        )
        assert (
            rows == collect_sorted(layer.export.read(spark))
            and len(rows) == layer.read().count()
        )


def test_exports_for_downstream_consumers_are_not_gzipped(warehouse, tmp_path):
    assert Layers.exported(warehouse, curated=str(tmp_path)).compressed == {
        "raw",
        "cleansed",
    }
    assert not Layers.exported(warehouse, single_file=True).compressed
    assert not Layers.exported(warehouse, plain_names=True).compressed


def test_failed_pipeline_is_not_resumed_when_input_changes(warehouse, feed_folder):
    layers = Layers(warehouse)
    with pytest.raises(StageFailed):
        make_pipeline_failing_after("label")(layers, RAW.path(feed_folder)).run()
    write_tables(feed_folder, raw_transactions=[raw("z")])
    assert MedallionPipeline(layers, RAW.path(feed_folder)).run().skipped == []
    assert list(labels(layers)) == ["z"]


def test_rebuild_accounts_requires_intake_path(layers):
    with pytest.raises(ValueError, match="intake"):
        MedallionPipeline(layers, "feed", rebuild_accounts=True)


def test_reconciliation_reports_month_with_missing_row(spark):
    raw_df = make_raw_df(spark, *FEED)
    silver_df = cleanse(raw_df)
    with pytest.raises(
        ReconciliationError,
        match="balance: 2024_04 has 1 raw rows, .* 1 cleansed and 0 curated",
    ):
        reconcile_layers(
            raw_df, silver_df, curate(silver_df).filter("transaction_id != 'c'")
        )


def test_reconciliation_does_not_count_missing_row_as_duplicate(spark):
    raw_df = make_raw_df(spark, *FEED)
    silver_df = cleanse(raw_df).filter("transaction_id != 'a'")
    with pytest.raises(
        ReconciliationError,
        match="balance: 2024_03 has 2 raw rows, .* 0 duplicates, 1 cleansed",
    ):
        reconcile_layers(raw_df, silver_df, curate(silver_df))


def test_reject_counts_inferred_from_ids_match_explicit_rejects(spark, crowded_book):
    raw_df = RAW.read(spark, crowded_book)
    silver_df = cleanse(raw_df)
    inferred_df, explicit_df = (
        reconcile_layers(raw_df, silver_df, silver_df, rejected_df)
        for rejected_df in (None, find_rejected_rows(raw_df))
    )
    assert sorted(inferred_df.collect()) == sorted(explicit_df.collect())
    assert all(
        sum(row[column] for row in explicit_df.collect())
        for column in ("bad_time_rows", "duplicate_rows")
    )


def test_journal_files_sorted_by_name_follow_sequence_order(
    spark, crowded_book, tmp_path
):
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "12",
            "spark.sql.files.maxRecordsPerFile": "50",
        },
    ):
        journal_df = write_journal(
            POSTED.read(spark, crowded_book), str(tmp_path / "journal")
        )
    files = list_data_files(tmp_path)["journal"]
    sequence_numbers = [
        number
        for file in files
        for number in pq.read_table(file)["sequence_no"].to_pylist()
    ]
    assert len(files) > 12 and sequence_numbers == list(
        range(1, journal_df.count() + 1)
    )


def test_rows_with_same_timestamp_are_numbered_across_multiple_tasks(spark, tmp_path):
    df = make_posted_df(
        spark, *[posted(f"{i:03d}", "10:00:00") for i in range(200, 0, -1)]
    )
    journal_df = write_journal(df, str(tmp_path / "journal"))
    assert collect_by_key(journal_df, "transaction_id", "month_sequence_no") == {
        f"{i:03d}": i for i in range(1, 201)
    }
    assert len(list_data_files(tmp_path)["journal"]) > 1
