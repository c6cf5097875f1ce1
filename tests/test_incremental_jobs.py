"""Tests that deliveries and amendments reach the correct final state and rewrite only the affected partitions."""

import pytest

from tests.support.results import (
    collect_by_key,
    list_data_files,
    rewritten,
    collect_sorted,
)
from tests.support.rows import (
    amendment,
    at,
    posted,
    make_posted_df,
    raw,
    make_raw_df,
    table,
)
from tests.support.stops import stopping_midway
from tillwatch import schemas
from tillwatch.cleansing.standardise import cleanse
from tillwatch.plans import stages
from tillwatch.plans.amendments import PostedBook
from tillwatch.plans.layers import Layer, Layers
from tillwatch.plans.reload import apply_delivery
from tillwatch.plans.versions import VersionHistory
from tillwatch.rules.labels import curate

INITIAL_LOAD = [
    raw("moves", "2024-01-10 10:00:00"),
    raw("resent", "2024-02-10 10:00:00"),
    raw("declined", "2024-03-10 10:00:00", status="declined"),
    raw("untouched", "2024-04-10 10:00:00"),
]
INCREMENTAL_LOAD = [
    raw("moves", "2024-05-10 10:00:00"),
    raw("resent", "2024-02-10 10:00:00"),
    raw("retry", "2024-03-10 10:01:00"),
    raw("untouched", "junk"),
]
POSTED_ROWS = [
    posted("first", "10:00:00", status="DECLINED"),
    posted("second", "10:01:00"),
    posted("january", "2024-01-10 10:00:00"),
    posted("february", "2024-02-10 10:00:00"),
    posted("timeless", None),
]
AMENDMENTS = [
    amendment(1, "first", "10:00:00", amount=1.0),
    amendment(2, "added", "11:00:00"),
    amendment(3, "january", None, is_void=True),
    amendment(4, "first", None, is_void=True),
    amendment(5, "added", "11:00:00", amount=3000.0),
    amendment(6, "january", "12:00:00"),
    amendment(7, "never posted", None, is_void=True),
]
EXPECTED_AFTER_AMENDMENTS = {
    "second": ("posted", None),
    "january": ("updated", 6),
    "february": ("posted", None),
    "timeless": ("posted", None),
    "added": ("inserted", 5),
}


@pytest.fixture
def loaded(spark, warehouse):
    layers = Layers.exported(warehouse)
    stages.build_silver(layers, make_raw_df(spark, *INITIAL_LOAD))
    stages.build_gold(layers, layers.silver.read())
    return layers


@pytest.fixture
def book(spark, warehouse):
    book = PostedBook(warehouse)
    book.load(make_posted_df(spark, *POSTED_ROWS))
    return book


def assert_matches_full_run(spark, layers):
    silver_df = cleanse(make_raw_df(spark, *INITIAL_LOAD, *INCREMENTAL_LOAD))
    assert (
        collect_sorted(layers.silver.read())
        == collect_sorted(layers.silver.export.read(spark))
        == collect_sorted(silver_df)
    )
    assert (
        collect_sorted(layers.gold.read())
        == collect_sorted(layers.gold.export.read(spark).fillna(""))
        == collect_sorted(curate(silver_df))
    )


def test_delivery_rewrites_only_changed_months_and_is_idempotent(
    spark, warehouse, loaded
):
    def list_monthly_files():
        return {
            month: files
            for month, files in list_data_files(warehouse.root).items()
            if month.startswith("2024")
        }

    files_before = list_monthly_files()
    changed_months = ["2024_01", "2024_03", "2024_05"]
    assert (
        apply_delivery(loaded, make_raw_df(spark, *INCREMENTAL_LOAD)) == changed_months
    )
    files_after = list_monthly_files()
    assert rewritten(files_before, files_after) == changed_months
    assert_matches_full_run(spark, loaded)

    assert apply_delivery(loaded, make_raw_df(spark, *INCREMENTAL_LOAD)) == []
    assert list_monthly_files() == files_after
    assert collect_sorted(
        warehouse.table(stages.QUARANTINE).read(), "transaction_id", "txn_time"
    ) == [("untouched", "junk")]


def test_land_delivery_is_idempotent_and_preserves_duplicate_rows(spark, warehouse):
    layers = Layers(warehouse)
    delivery = [raw("twice"), raw("twice"), raw(None, None, amount=None)]
    stages.land_raw(layers, make_raw_df(spark, *INITIAL_LOAD))
    for _ in range(2):
        assert stages.land_delivery(layers, make_raw_df(spark, *delivery)) == [
            "2024_04"
        ]
        assert collect_sorted(
            layers.raw.read().drop("delivery_month")
        ) == collect_sorted(make_raw_df(spark, *INITIAL_LOAD, *delivery))


def test_land_delivery_does_not_deduplicate_across_deliveries(spark, warehouse):
    layers = Layers(warehouse)
    for transaction_ids, delivery_id in [
        ("a", None),
        ("ab", None),
        ("ab", "sent again"),
    ]:
        stages.land_delivery(
            layers, make_raw_df(spark, *map(raw, transaction_ids)), delivery_id
        )
    assert collect_sorted(layers.raw.read(), "transaction_id") == list(zip("aaabb"))


@pytest.mark.parametrize("table_name", ["silver", "curated"])
def test_delivery_recovers_from_failure_during_partition_swap(
    spark, warehouse, table_name
):
    days = [f"2024-0{month}-10" for month in (1, 2, 3)]
    initial_rows = [
        raw(f"{name} {day}", f"{day} 10:00:00")
        for day in days
        for name in ("stays", "resent")
    ]
    delivery = [raw(f"resent {day}", f"{day} 10:01:00", amount=2500.0) for day in days]
    layers = Layers(warehouse)
    stages.build_silver(layers, make_raw_df(spark, *initial_rows))
    stages.build_gold(layers, layers.silver.read())
    with stopping_midway(table_name):
        apply_delivery(layers, make_raw_df(spark, *delivery))
    apply_delivery(layers, make_raw_df(spark, *delivery))
    assert collect_sorted(layers.silver.read()) == collect_sorted(
        cleanse(make_raw_df(spark, *initial_rows, *delivery))
    )
    assert collect_sorted(layers.gold.read()) == collect_sorted(
        curate(layers.silver.read())
    )


def test_delivery_preserves_daily_partitioning(spark, warehouse):
    daily_layers = Layers.exported(warehouse).by_day()
    stages.build_silver(daily_layers, make_raw_df(spark, *INITIAL_LOAD))
    stages.build_gold(daily_layers, daily_layers.silver.read())
    layers = Layers.exported(warehouse)
    assert apply_delivery(layers, make_raw_df(spark, *INCREMENTAL_LOAD)) == [
        "2024_01",
        "2024_03",
        "2024_05",
    ]
    stages.relabel_months(layers, ["2024_03"])
    assert layers.gold.table.partitions() == [
        f"2024-0{month}-10" for month in (2, 3, 4, 5)
    ]
    assert_matches_full_run(spark, layers)


def test_interrupted_delivery_completes_on_retry(spark, loaded, monkeypatch):
    def raise_disk_error(*_):
        raise OSError("disk gone")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(Layer, "apply", raise_disk_error)
        apply_delivery(loaded, make_raw_df(spark, *INCREMENTAL_LOAD))
    apply_delivery(loaded, make_raw_df(spark, *INCREMENTAL_LOAD))
    assert_matches_full_run(spark, loaded)


def test_amendments_rewrite_only_changed_months_and_are_idempotent(
    spark, warehouse, book
):
    files_before = list_data_files(warehouse.root)
    book.amend(table(spark, schemas.AMENDMENT, AMENDMENTS))
    files_after = list_data_files(warehouse.root)
    assert rewritten(files_before, files_after) == ["2024_01", "2024_03", "void"]
    assert (
        collect_by_key(book.read(), "transaction_id", "origin", "amendment_id")
        == EXPECTED_AFTER_AMENDMENTS
    )

    assert book.amend(table(spark, schemas.AMENDMENT, AMENDMENTS)) == []
    assert list_data_files(warehouse.root) == files_after


def test_amendments_recover_from_failure_during_partition_swap(spark, book):
    with stopping_midway("posted"):
        book.amend(table(spark, schemas.AMENDMENT, AMENDMENTS))
    book.amend(table(spark, schemas.AMENDMENT, AMENDMENTS))
    assert (
        collect_by_key(book.read(), "transaction_id", "origin", "amendment_id")
        == EXPECTED_AFTER_AMENDMENTS
    )


@pytest.mark.parametrize(
    "lots", [(AMENDMENTS[:3], AMENDMENTS[3:]), (AMENDMENTS[3:], AMENDMENTS[:3])]
)
def test_amendment_batches_are_order_independent(spark, book, lots):
    for batch in lots:
        book.amend(table(spark, schemas.AMENDMENT, batch))
    assert (
        collect_by_key(book.read(), "transaction_id", "origin", "amendment_id")
        == EXPECTED_AFTER_AMENDMENTS
    )


def test_relabelling_reports_affected_adjacent_transactions_and_matches_full_run(
    spark, warehouse, book
):
    layers = Layers(warehouse)
    amendments_df = table(spark, schemas.AMENDMENT, AMENDMENTS)
    stages.build_gold(layers, book.read())
    assert collect_sorted(book.amend_and_relabel(amendments_df, layers.gold)) == [
        ("added", None, "high_amount", None, "", True),
        ("first", "", None, "back_to_back", None, True),
        ("second", "", "", "back_to_back", "", False),
    ]
    assert collect_sorted(book.amend_and_relabel(amendments_df, layers.gold)) == []
    assert collect_sorted(layers.gold.read()) == collect_sorted(curate(book.read()))


def test_version_history_handles_out_of_order_batches_and_point_in_time_queries(
    spark, warehouse
):
    def month_start(month):
        return at(f"2024-{month:02d}-01 00:00:00")

    history = VersionHistory(warehouse)
    history.load(
        make_posted_df(
            spark,
            *[posted(txn_id, "10:00:00", landed_at=month_start(4)) for txn_id in "ab"],
        )
    )
    superseded_update, latest_update, matched_void, same_time_update, unmatched_void = [
        amendment(1, "a", "10:00:00", amount=1.0, landed_at=month_start(6)),
        amendment(2, "a", "10:00:00", amount=2.0, landed_at=month_start(5)),
        amendment(3, "a", None, is_void=True, landed_at=month_start(7)),
        amendment(4, "b", None, amount=4.0, landed_at=month_start(4)),
        amendment(5, "c", None, is_void=True, landed_at=month_start(5)),
    ]
    for batch in (
        [superseded_update, matched_void, matched_void],
        [latest_update, same_time_update, unmatched_void],
    ):
        history.amend(table(spark, schemas.AMENDMENT, batch))
    assert (
        history.amend(
            table(spark, schemas.AMENDMENT, [superseded_update, latest_update])
        )
        == []
    )

    assert collect_sorted(
        history.read(),
        "transaction_id",
        "version_no",
        "amendment_id",
        "valid_from",
        "valid_to",
    ) == [
        ("a", 1, None, month_start(4), month_start(5)),
        ("a", 2, 2, month_start(5), month_start(7)),
        ("a", 3, 3, month_start(7), None),
        ("b", 1, 4, month_start(4), None),
        ("c", 1, 5, month_start(5), None),
    ]
    snapshots = [
        collect_by_key(
            history.as_known_at(month_start(month)), "transaction_id", "amount"
        )
        for month in (3, 4, 5, 7)
    ]
    assert snapshots == [{}, {"a": 10.0, "b": 4.0}, {"a": 2.0, "b": 4.0}, {"b": 4.0}]
