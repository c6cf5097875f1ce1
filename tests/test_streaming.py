"""Tests for streaming jobs with out-of-order data and injected failures."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import pmod, xxhash64

from tests.support.results import (
    assert_matches_sql,
    collect_by_key,
    list_data_files,
    physical_plan,
    rewritten,
    collect_sorted,
)
from tests.support.rows import at, posted, make_posted_df, raw, make_raw_df, settings
from tests.support.stops import stopping_midway
from tillwatch import schemas
from tillwatch.catalogue import load_query_sql
from tillwatch.plans.layers import Layer, Layers
from tillwatch.plans.series import AffectedSeries
from tillwatch.plans.stages import build_gold
from tillwatch.rules.labels import curate
from tillwatch.rules.rulebook import DEFAULT_THRESHOLDS
from tillwatch.session import generate_unique_name
from tillwatch.settings import BROADCAST_BYTES
from tillwatch.sources.inputs import ACCOUNTS, POSTED, RAW, REVIEWS
from tillwatch.sources.warehouse import CatalogTable, Warehouse
from tillwatch.streaming.backfill import BackfillSource
from tillwatch.streaming.feeds import (
    DeduplicationStream,
    StatelessAlertStream,
    ReviewJoinStream,
)
from tillwatch.streaming.job import LandingDirectory
from tillwatch.streaming.layers import CleansingStream, EndToEndStream, LabellingStream
from tillwatch.streaming.sessions import ForeignSessionStream
from tillwatch.streaming.totals import (
    DeclineWindowStream,
    LateRowRoutingStream,
    LatestBalanceStream,
)

# Maps each job's reference SQL query name to (job factory, input sources).
JOBS = {
    "medallion_full_run": (
        lambda warehouse, _: EndToEndStream(Layers(warehouse)),
        [RAW],
    ),
    "silver_cleanse": (lambda warehouse, _: CleansingStream(Layers(warehouse)), [RAW]),
    "gold_curate": (lambda warehouse, _: LabellingStream(Layers(warehouse)), [POSTED]),
    "stream_instant_alerts": (StatelessAlertStream, [POSTED]),
    "stream_drop_redeliveries": (
        lambda warehouse, _: DeduplicationStream(warehouse),
        [RAW],
    ),
    "stream_decline_windows": (
        lambda warehouse, _: DeclineWindowStream(warehouse),
        [POSTED],
    ),
    "stream_review_join": (
        lambda warehouse, _: ReviewJoinStream(warehouse),
        [POSTED, REVIEWS],
    ),
    "stream_foreign_sessions": (
        lambda warehouse, _: ForeignSessionStream(warehouse),
        [POSTED],
    ),
    "stream_latest_balance": (
        lambda warehouse, _: LatestBalanceStream(warehouse, compact_every=2),
        [POSTED],
    ),
    "stream_late_row_split": (
        lambda warehouse, _: LateRowRoutingStream(warehouse),
        [POSTED],
    ),
}


def stop_before_commit(job, *landing_dirs):
    """Fail the job after it writes its next micro-batch but before Spark commits that batch."""
    write_batch = job.write_batch

    def write_then_fail(batch_df, batch_id):
        write_batch(batch_df, batch_id)
        raise OSError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patcher, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patcher.setattr(job, "write_batch", write_then_fail)
        job.catch_up(*landing_dirs)


@pytest.fixture
def posted_inbox(tmp_path):
    return LandingDirectory(str(tmp_path), schemas.POSTED)


@pytest.mark.parametrize("name", JOBS)
def test_results_match_sql_with_out_of_order_rows_and_batch_replay_after_restart(
    spark, warehouse, crowded_book, tmp_path, name
):
    make_job, inputs = JOBS[name]
    landing_dirs = [
        LandingDirectory(str(tmp_path / source.name), source.schema)
        for source in inputs
    ]

    def make_restarted_job():
        return make_job(
            Warehouse(spark, generate_unique_name("test"), warehouse.root),
            ACCOUNTS.read(spark, crowded_book),
        )

    for bucket in range(3):
        for landing_dir, source in zip(landing_dirs, inputs, strict=True):
            landing_dir.deliver(
                source.read(spark, crowded_book).filter(
                    pmod(xxhash64(*source.schema.names), 3) == bucket
                )
            )
        if bucket == 1:
            stop_before_commit(make_restarted_job(), *landing_dirs)
        else:
            make_restarted_job().catch_up(*landing_dirs)
    assert_matches_sql(make_restarted_job().read(), crowded_book, load_query_sql(name))


def test_new_row_updates_label_of_earlier_row(spark, warehouse, posted_inbox):
    job = LabellingStream(Layers(warehouse))
    posted_inbox.deliver(
        make_posted_df(
            spark,
            posted("decline", "10:00:00", status="DECLINED"),
            posted("other", "2024-01-05 10:00:00"),
        )
    )
    query = job.start(posted_inbox, every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert collect_by_key(job.read(), "transaction_id", "monitor_type") == {
            "decline": "",
            "other": "",
        }
        files_before = list_data_files(warehouse.path("tables"))
        posted_inbox.deliver(make_posted_df(spark, posted("retry", "10:01:00")))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_by_key(job.read(), "transaction_id", "monitor_type") == {
        "decline": "back_to_back",
        "retry": "back_to_back",
        "other": "",
    }
    assert rewritten(files_before, list_data_files(warehouse.path("tables"))) == [
        "2024-03-05"
    ]


def test_late_row_merges_two_sessions_despite_mid_batch_failure(
    spark, warehouse, posted_inbox, monkeypatch
):
    def inject_failure(*_):
        raise OSError("stopped on purpose")

    job = ForeignSessionStream(warehouse)
    posted_inbox.deliver(
        make_posted_df(
            spark,
            posted("a", "2024-03-31 23:30:00", country="usa"),
            posted("c", "2024-04-01 01:00:00", country="USA"),
        )
    )
    job.catch_up(posted_inbox)
    assert job.read().count() == 2

    posted_inbox.deliver(
        make_posted_df(
            spark, posted("b", "2024-04-01 00:15:00", country="N/A", status="declined")
        )
    )
    with monkeypatch.context() as patcher, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patcher.setattr(CatalogTable, "empty_partitions", inject_failure)
        job.catch_up(posted_inbox)
    job.catch_up(posted_inbox)
    assert collect_sorted(job.read()) == [
        (1, at("2024-03-31 23:30:00"), at("2024-04-01 01:00:00"), 3, 1, 2, 30.0)
    ]


def deliver(spark, landing_dir, rows):
    """Write posted rows to the landing directory, converting them if it expects the raw schema."""
    if landing_dir.schema == schemas.RAW_FEED:
        landing_dir.deliver(
            make_raw_df(
                spark, *[{**row, "txn_time": str(row["txn_time"])} for row in rows]
            )
        )
    else:
        landing_dir.deliver(make_posted_df(spark, *rows))


@pytest.mark.parametrize(
    ("name", "table_name"),
    [
        ("medallion_full_run", "silver"),
        ("medallion_full_run", "curated"),
        ("silver_cleanse", "silver"),
        ("gold_curate", "curated"),
        ("stream_decline_windows", "decline_windows"),
        ("stream_foreign_sessions", "foreign_sessions"),
        ("stream_latest_balance", "balance_changes"),
        ("stream_late_row_split", "daily_totals"),
    ],
)
def test_rewritten_tables_recover_from_failure_during_partition_swap(
    spark, tmp_path, name, table_name
):
    make_job, (source,) = JOBS[name]
    landing_dir = LandingDirectory(str(tmp_path), source.schema)
    days = [f"{year}-03-05" for year in (2022, 2023, 2024)]

    def make_batch(time, *id_prefixes):
        return [
            posted(f"{prefix} {day}", f"{day} {time}", country="USA")
            for day in days
            for prefix in id_prefixes
        ]

    job, baseline_job = (
        make_job(Warehouse.scratch(spark, "test"), None) for _ in range(2)
    )
    deliver(spark, landing_dir, make_batch("10:00:00", "stays", "first"))
    job.catch_up(landing_dir)
    deliver(
        spark,
        landing_dir,
        make_batch("10:05:00", "first" if source is RAW else "second"),
    )
    with stopping_midway(table_name):
        job.catch_up(landing_dir)
    job.catch_up(landing_dir)
    baseline_job.catch_up(landing_dir)
    assert collect_sorted(job.read()) == collect_sorted(baseline_job.read())


@pytest.mark.parametrize(
    ("make_job", "source"),
    [
        (lambda warehouse: CleansingStream(Layers(warehouse)), RAW),
        (lambda warehouse: LabellingStream(Layers(warehouse)), POSTED),
        (ForeignSessionStream, POSTED),
        (LatestBalanceStream, POSTED),
    ],
)
def test_small_batch_rewrites_at_most_the_affected_day(
    spark, warehouse, tmp_path, make_job, source
):
    job = make_job(warehouse)
    landing_dir = LandingDirectory(str(tmp_path), source.schema)

    def get_table_files():
        return set(sum(list_data_files(warehouse.path("tables")).values(), []))

    march_rows = [
        posted(
            str(n),
            f"2024-03-{n % 20 + 1:02d} 10:00:00",
            account_number=n,
            country="USA",
        )
        for n in range(200)
    ]
    deliver(spark, landing_dir, march_rows)
    job.catch_up(landing_dir)
    files_before = get_table_files()
    deliver(
        spark,
        landing_dir,
        [
            posted(
                "4" if source is RAW else "new",
                "10:05:00",
                account_number=4,
                country="USA",
            )
        ],
    )
    job.catch_up(landing_dir)
    assert (
        1
        <= sum(
            pq.read_metadata(file).num_rows for file in get_table_files() - files_before
        )
        <= 11
    )


def test_labelling_small_batch_reads_only_affected_and_adjacent_days(spark, warehouse):
    layers = Layers(warehouse).by_day()
    build_gold(
        layers,
        make_posted_df(
            spark,
            *[posted(str(day), f"2024-03-0{day} 10:00:00") for day in range(1, 10)],
        ),
    )
    affected_series = AffectedSeries(
        layers.gold,
        make_posted_df(spark, posted("new", "10:05:00")),
        DEFAULT_THRESHOLDS,
    )
    scanned_partitions = {
        file.split("/")[-2]
        for file in affected_series.around(layers.gold.read()).inputFiles()
    }
    assert scanned_partitions == {f"txn_date=2024-03-0{day}" for day in (4, 5, 6)}


@pytest.mark.parametrize("name", ["gold_curate", "medallion_full_run"])
def test_batch_above_broadcast_threshold_is_labelled_without_account_joins(
    spark, warehouse, tmp_path, capsys, monkeypatch, name
):
    make_job, (source,) = JOBS[name]
    job = make_job(warehouse, None)
    landing_dir = LandingDirectory(str(tmp_path), source.schema)
    first_batch = [
        posted("revised", "2024-03-04 23:58:00", status="DECLINED"),
        posted(
            "looked into", "2024-03-03 23:50:00", account_number=None, country="USA"
        ),
        posted("bystander", "2024-03-04 00:10:00", account_number=None, country="USA"),
        posted("distant", "2024-03-20 10:00:00"),
    ]
    second_batch = [posted("retry", "2024-03-05 00:02:00")]
    original_rewrite, plans = Layer.rewrite, []

    def capture_plan_and_rewrite(layer, df, partitions):
        plans.append(physical_plan(df, capsys))
        original_rewrite(layer, df, partitions)

    monkeypatch.setattr(Layer, "rewrite", capture_plan_and_rewrite)
    with settings(spark, {BROADCAST_BYTES.key: "0"}):
        for batch in (first_batch, second_batch):
            files_before = list_data_files(warehouse.path("tables", "curated"))
            deliver(spark, landing_dir, batch)
            job.catch_up(landing_dir)
    assert [
        ("_series" in plan, plan.count("hashpartitioning(account_number"))
        for plan in plans
    ] == [(False, 1)] * 2
    assert rewritten(
        files_before, list_data_files(warehouse.path("tables", "curated"))
    ) == ["2024-03-04", "2024-03-05"]
    assert collect_sorted(job.read()) == collect_sorted(
        curate(make_posted_df(spark, *first_batch, *second_batch))
    )


def test_deduplication_state_is_keyed_by_digest_only(spark, warehouse, tmp_path):
    job = DeduplicationStream(warehouse)
    landing_dir = LandingDirectory(str(tmp_path), schemas.RAW_FEED)
    variants = [
        raw("a", amount=0.0),
        raw("a", amount=-0.0),
        raw("a", status=None),
        raw("a", status=""),
    ]
    landing_dir.deliver(make_raw_df(spark, *variants, *variants))
    job.catch_up(landing_dir)
    state_df = spark.read.format("statestore").load(
        warehouse.path("checkpoints", job.name)
    )
    assert (
        state_df.schema["key"].dataType.names == ["digest"] and job.read().count() == 3
    )


def test_late_rows_are_stored_unchanged_in_monthly_partitions_exactly_once(
    spark, warehouse, posted_inbox
):
    job = LateRowRoutingStream(warehouse)
    late_rows = [
        posted("march", "2024-03-30 23:59:59.999"),
        posted("january", "2024-01-05 10:00:00"),
    ]
    posted_inbox.deliver(
        make_posted_df(spark, *late_rows, posted("on time", "2024-03-31 00:00:00"))
    )
    stop_before_commit(job, posted_inbox)
    job.catch_up(posted_inbox)
    assert collect_sorted(job.late_rows.read().drop("year_month")) == collect_sorted(
        make_posted_df(spark, *late_rows)
    )
    assert job.late_rows.partitions() == ["2024_01", "2024_03"]


def test_rows_with_invalid_timestamps_are_quarantined_exactly_once(
    spark, warehouse, tmp_path
):
    job = CleansingStream(Layers(warehouse))
    landing_dir = LandingDirectory(str(tmp_path), schemas.RAW_FEED)
    landing_dir.deliver(
        make_raw_df(spark, raw("good"), raw("bad", "junk"), raw("bad", "junk"))
    )
    stop_before_commit(job, landing_dir)
    job.catch_up(landing_dir)
    assert (
        collect_sorted(job.quarantine.read(), "transaction_id", "reason")
        == [("bad", "bad_time")] * 2
    )


def test_backlog_is_processed_in_bounded_batches_without_rewriting_first_occurrences(
    spark, warehouse, tmp_path
):
    job = DeduplicationStream(warehouse)
    landing_dir = LandingDirectory(str(tmp_path), schemas.RAW_FEED, files_per_batch=1)
    for ids in ("aa", "ab", "cab"):
        landing_dir.deliver(make_raw_df(spark, *map(raw, ids)).coalesce(1))
    job.catch_up(landing_dir)
    assert collect_by_key(job.table.read(), "transaction_id", "batch_id") == {
        "a": "0",
        "b": "1",
        "c": "2",
    }
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.mark.parametrize(
    ("source", "arrival_column"), [(POSTED, "landed_at"), (REVIEWS, "opened_on")]
)
def test_backfill_delivers_all_rows_in_arrival_order(
    spark, small_book, source, arrival_column
):
    source_df = source.read(spark, small_book)
    batches = [
        collect_sorted(batch_df, arrival_column)
        for batch_df in BackfillSource(source_df, arrival_column).deliveries(4)
    ]
    assert all(batches) and sum(batches, []) == collect_sorted(
        source_df, arrival_column
    )
