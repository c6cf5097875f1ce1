"""Tests for the account master table, home city backfill and weighted sampling."""

from collections import Counter
from itertools import accumulate
from math import sqrt

import pytest
from pyspark.sql.functions import desc, rand

from tests.support.results import (
    collect_by_key,
    list_data_files,
    connect_duckdb,
    collect_sorted,
)
from tests.support.rows import LARGE_SCALE_CONF, posted, make_posted_df, settings, table
from tillwatch import schemas
from tillwatch.accounts import master, queries
from tillwatch.accounts.activity import compute_usage_shares
from tillwatch.accounts.enrichment import backfill_home_cities
from tillwatch.accounts.sampling import sample_accounts
from tillwatch.sources.inputs import ACCOUNTS, CITIES, POSTED

ACCOUNT_POOL = [(1, 300.0, 2.0, "Northtown"), (2, 400.0, 6.0, None)]


@pytest.mark.parametrize(
    "bad_row",
    [
        (1, 500.0, 1.0, None),
        (None, 500.0, 1.0, None),
        (3, None, 1.0, None),
        (3, 500.0, None, None),
    ],
)
def test_invalid_master_does_not_overwrite_existing_table(spark, warehouse, bad_row):
    master.write_master(warehouse, table(spark, schemas.ACCOUNT, ACCOUNT_POOL))
    with pytest.raises(master.InvalidMasterError):
        master.write_master(
            warehouse, table(spark, schemas.ACCOUNT, [*ACCOUNT_POOL, bad_row])
        )
    assert collect_sorted(master.read_master(warehouse)) == ACCOUNT_POOL


def test_write_master_overwrites_existing_table(spark, warehouse):
    master.write_master(
        warehouse,
        table(
            spark,
            schemas.ACCOUNT,
            [(account, 300.0, 1.0, None) for account in range(30)],
        ),
    )
    master.write_master(warehouse, table(spark, schemas.ACCOUNT, ACCOUNT_POOL))
    assert (
        collect_sorted(
            spark.table(warehouse.qualified("account_pool_master")),
            *schemas.ACCOUNT.names
        )
        == ACCOUNT_POOL
    )


def test_upsert_is_persisted_and_idempotent(spark, warehouse):
    master.write_master(warehouse, table(spark, schemas.ACCOUNT, ACCOUNT_POOL))
    intake_df = table(
        spark,
        schemas.ACCOUNT_INTAKE,
        [(1, 1, 350.0, None, None), (2, 3, 200.0, None, None), (3, 2, 199.0, 1.0, "X")],
    )
    assert collect_by_key(
        master.upsert_master(warehouse, intake_df), "account_number", "outcome"
    ) == {
        1: "updated",
        2: "unchanged",
        3: "inserted",
    }
    assert collect_sorted(master.read_master(warehouse)) == [
        (1, 350.0, 2.0, "Northtown"),
        ACCOUNT_POOL[1],
        (3, 200.0, 1.0, None),
    ]

    files_before = list_data_files(warehouse.root)
    assert (
        collect_sorted(master.upsert_master(warehouse, intake_df), "outcome")
        == [("unchanged",)] * 3
    )
    assert list_data_files(warehouse.root) == files_before


def test_missing_weight_column_defaults_to_uniform_weights(spark):
    unweighted_df = table(spark, schemas.ACCOUNT, ACCOUNT_POOL).drop("usage_weight")
    shares_df = compute_usage_shares(
        unweighted_df, make_posted_df(spark, posted("a", None))
    )
    assert collect_sorted(shares_df) == [(1, 1.0, 0.5, 1, 1.0), (2, 1.0, 0.5, 0, 0.0)]
    assert set(
        collect_by_key(
            sample_accounts(unweighted_df, 50, seed=1), "draw_no", "account_number"
        ).values()
    ) == {1, 2}


def test_backfill_covers_all_accounts_and_distributes_cities_uniformly(
    spark, sample_book
):
    cities_by_account = collect_by_key(
        queries.home_city_backfill(spark, sample_book),
        "account_number",
        "known_city",
        "is_backfilled",
        "home_city",
    )
    known_cities = connect_duckdb(sample_book).sql(
        """SELECT DISTINCT account_number, home_city
           FROM account_pool FULL JOIN posted_transactions USING (account_number)
           WHERE account_number IS NOT NULL"""
    )
    assert {account: row[0] for account, row in cities_by_account.items()} == dict(
        known_cities.fetchall()
    )
    assert all(
        is_backfilled == (known_city is None) and known_city in (None, city)
        for known_city, is_backfilled, city in cities_by_account.values()
    )

    backfill_counts = Counter(
        city for _, is_backfilled, city in cities_by_account.values() if is_backfilled
    )
    mean = backfill_counts.total() / len(backfill_counts)
    assert {(city,) for city in backfill_counts} == set(
        collect_sorted(CITIES.read(spark, sample_book))
    )
    assert all(
        abs(count - mean) <= 3 + 5 * sqrt(mean) for count in backfill_counts.values()
    )


def test_backfilled_city_depends_only_on_account_and_city_set(spark, small_book):
    accounts_df, transactions_df, cities_df = (
        source.read(spark, small_book) for source in (ACCOUNTS, POSTED, CITIES)
    )
    full_df = backfill_home_cities(accounts_df, transactions_df, cities_df)
    subset_df = backfill_home_cities(
        accounts_df,
        transactions_df.limit(50),
        cities_df.orderBy(desc("city")).repartition(3),
    )
    assert set(collect_sorted(subset_df)) < set(collect_sorted(full_df))
    no_cities_df = backfill_home_cities(
        accounts_df, transactions_df, cities_df.limit(0)
    )
    assert collect_sorted(no_cities_df, "home_city") == collect_sorted(
        full_df, "known_city"
    )


def test_sample_distribution_matches_weights(spark, sample_book):
    weights = collect_by_key(
        ACCOUNTS.read(spark, sample_book), "account_number", "usage_weight"
    )
    draws = collect_by_key(
        queries.weighted_account_draw(spark, sample_book), "draw_no", "account_number"
    )
    draw_counts = Counter(draws.values())
    total_weight = sum(weights.values())
    assert (
        list(draws) == list(range(1, 20 * len(weights) + 1))
        and draw_counts.keys() <= weights.keys()
    )
    for ordered_accounts in (sorted(weights), sorted(weights, key=weights.get)):
        cdf_diffs = accumulate(
            draw_counts[account] / len(draws) - weights[account] / total_weight
            for account in ordered_accounts
        )
        assert max(map(abs, cdf_diffs)) <= 2.5 / sqrt(len(draws))


def test_sampling_depends_on_seed_but_not_row_order_or_partitioning(spark):
    weights = {1: 1e300, 2: 3e300, 3: 1e-300, **dict.fromkeys(range(4, 44), 1e299)}
    accounts_df = table(
        spark,
        schemas.ACCOUNT,
        [(account, 300.0, weight, None) for account, weight in weights.items()],
    )
    draws = collect_sorted(sample_accounts(accounts_df, 8000, seed=7))
    with settings(spark, LARGE_SCALE_CONF):
        assert (
            collect_sorted(
                sample_accounts(
                    accounts_df.orderBy(rand(1)).repartition(5), 8000, seed=7
                )
            )
            == draws
        )
    assert collect_sorted(sample_accounts(accounts_df, 8000, seed=8)) != draws
    draw_counts = Counter(account for _, account in draws)
    assert (draw_counts[1], draw_counts[2], draw_counts[3]) == (
        pytest.approx(1000, abs=150),
        pytest.approx(3000, abs=220),
        0,
    )


def test_sampling_empty_account_pool_returns_no_rows_or_raises(spark, empty_book):
    assert collect_sorted(queries.weighted_account_draw(spark, empty_book)) == []
    with pytest.raises(ValueError, match="no account"):
        sample_accounts(ACCOUNTS.read(spark, empty_book), 1, seed=1)
