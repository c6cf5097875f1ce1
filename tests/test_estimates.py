"""Tests that sketches, samples and iterative scores match exact results within their stated error bounds."""

from collections import defaultdict
from math import sqrt

import numpy as np
import pytest
from pyspark.sql.functions import rand

from tests.support.results import collect_by_key, connect_duckdb, collect_sorted
from tests.support.rows import LARGE_SCALE_CONF, posted, make_posted_df, settings, table
from tillwatch import schemas
from tillwatch.catalogue import expand_sql
from tillwatch.network.queries import account_risk_propagation
from tillwatch.network.risk import propagate_risk
from tillwatch.reports.queries import review_sample_stratified
from tillwatch.reports.worklists import stratified_sample
from tillwatch.rules.labels import with_labels
from tillwatch.sketches import queries
from tillwatch.sketches.distinct_accounts import active_accounts
from tillwatch.sketches.heavy_hitters import find_heavy_hitters
from tillwatch.sources.inputs import POSTED


@pytest.fixture(params=["sample_book", "crowded_book", "empty_book"])
def book(request):
    return request.getfixturevalue(request.param)


def assert_distinct_counts(estimated, exact):
    """Assert that rows match, allowing the last column to differ by 5% or 2, whichever is larger."""
    estimated, exact = (
        {row[:-1]: row[-1] for row in rows}
        for rows in (collect_sorted(estimated), exact)
    )
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_active_accounts(spark, book):
    exact = connect_duckdb(book).sql(
        """SELECT period, coalesce(upper(country), 'N/A'), count(*), count(DISTINCT account_number)
           FROM (SELECT *, unnest([strftime(txn_time, '%Y_%m'), 'ALL']) AS period FROM posted_transactions)
           WHERE account_number IS NOT NULL AND txn_time IS NOT NULL GROUP BY ALL"""
    )
    assert_distinct_counts(
        queries.approx_active_accounts(spark, book), exact.fetchall()
    )


def test_active_accounts_at_high_cardinality(spark):
    df = spark.range(600_000).selectExpr(
        "id % 200001 AS account_number",
        "make_timestamp_ntz(2024, id % 2 + 1, 1, 0, 0, 0) AS txn_time",
        "'uk' AS country",
    )
    exact = [
        ("2024_01", "UK", 300_000, 200_001),
        ("2024_02", "UK", 300_000, 200_001),
        ("ALL", "UK", 600_000, 200_001),
    ]
    assert_distinct_counts(active_accounts(df), exact)


def test_rolling_accounts(spark, book):
    exact = connect_duckdb(book).sql(
        """SELECT DISTINCT txn_time::DATE, count(*) OVER period, count(DISTINCT account_number) OVER period
           FROM posted_transactions
           WHERE account_number IS NOT NULL AND txn_time IS NOT NULL AND upper(status) = 'DECLINED'
           WINDOW period AS (ORDER BY txn_time::DATE RANGE INTERVAL 29 DAY PRECEDING)"""
    )
    assert_distinct_counts(
        queries.approx_rolling_accounts(spark, book), exact.fetchall()
    )


def test_amount_quantiles(spark, book):
    groups = connect_duckdb(book).sql(
        """SELECT (strftime(txn_time, '%Y_%m'), coalesce(category, 'N/A')), list(amount ORDER BY amount)
           FROM posted_transactions WHERE txn_time IS NOT NULL AND amount IS NOT NULL GROUP BY ALL"""
    )
    groups = dict(groups.fetchall())
    estimates = collect_sorted(queries.approx_amount_quantiles(spark, book))
    assert {row[:2]: row[2] for row in estimates} == {
        group: len(amounts) for group, amounts in groups.items()
    }
    for month, category, count, *values in estimates:
        assert values == sorted(values)
        for quantile, value in zip((0.5, 0.9, 0.99), values, strict=True):
            ranks = [
                rank
                for rank, amount in enumerate(groups[month, category], start=1)
                if amount == value
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.002 * count + 1
            )


def test_heavy_hitters(spark, book):
    connection = connect_duckdb(book)
    [(total,)] = connection.sql("SELECT count(*) FROM raw_transactions").fetchall()
    exact = connection.sql("""SELECT (kind, name), count(*)
           FROM (SELECT unnest(['account', 'merchant']) AS kind,
                        unnest([account_number::VARCHAR, lower(trim(merchant_name, ' '))]) AS name
                 FROM raw_transactions)
           WHERE name <> '' GROUP BY ALL""")
    exact = dict(exact.fetchall())
    reported = {
        row[:2]: row[2:]
        for row in collect_sorted(queries.approx_heavy_hitters(spark, book))
    }
    assert {
        key for key, row_count in exact.items() if row_count >= 0.01 * total
    } <= reported.keys()
    for key, (estimate, reported_total) in reported.items():
        assert (
            reported_total == total
            and exact[key] >= 0.005 * total
            and abs(estimate - exact[key]) <= 0.005 * total
        )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(400_000).selectExpr(
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 201 = 1 THEN -2 ELSE id END AS account_number",
        "CASE WHEN id < 4000 THEN ' Shop' WHEN id % 2 = 0 THEN string(id) END AS merchant_name",
    )
    expected = {"-1": 4000, "shop": 4000}
    assert collect_by_key(
        find_heavy_hitters(df), "key_value", "approx_rows"
    ) == pytest.approx(expected, abs=2000)


def test_stratified_sample_covers_each_stratum_uniformly(spark, book):
    population = connect_duckdb(book).sql(
        expand_sql(
            """SELECT transaction_id, (year_month, fraud_type, count(*) OVER stratum,
                                       row_number() OVER (stratum ORDER BY txn_time, transaction_id))
               FROM {{gold_curate}} WINDOW stratum AS (PARTITION BY year_month, fraud_type)"""
        )
    )
    population = dict(population.fetchall())
    sample = collect_by_key(
        review_sample_stratified(spark, book),
        "transaction_id",
        "year_month",
        "fraud_type",
        "stratum_rows",
        "pick_no",
        "sample_weight",
    )
    picks_by_stratum = defaultdict(list)
    for transaction_id, (*stratum, pick_no, weight) in sample.items():
        assert tuple(stratum) == population[transaction_id][:3] and weight == stratum[
            2
        ] / min(25, stratum[2])
        picks_by_stratum[tuple(stratum)].append(pick_no)
    assert {
        stratum: sorted(pick_numbers)
        for stratum, pick_numbers in picks_by_stratum.items()
    } == {row[:3]: list(range(1, min(25, row[2]) + 1)) for row in population.values()}
    rank_bias = sum(
        (population[sampled_id][3] - 0.5) / population[sampled_id][2] - 0.5
        for sampled_id in sample
    )
    assert abs(rank_bias) <= 1.5 * sqrt(len(sample))


def test_stratified_sample_is_deterministic_per_seed(spark, crowded_book):
    labelled_df = with_labels(POSTED.read(spark, crowded_book))
    sample = collect_sorted(stratified_sample(labelled_df))
    with settings(spark, LARGE_SCALE_CONF):
        assert (
            collect_sorted(
                stratified_sample(labelled_df.orderBy(rand(1)).repartition(5))
            )
            == sample
        )
    assert collect_sorted(stratified_sample(labelled_df, seed=1)) != sample


def exact_risks(payments, seed_accounts):
    """Compute exact risk scores from (account, merchant) payment pairs by solving the linear system."""
    accounts, account_indices = np.unique(
        [account for account, _ in payments], return_inverse=True
    )
    merchants, merchant_indices = np.unique(
        [merchant for _, merchant in payments], return_inverse=True
    )
    counts = np.zeros((len(accounts), len(merchants)))
    np.add.at(counts, (account_indices, merchant_indices), 1)
    transition_matrix = (counts / counts.sum(1, keepdims=True)) @ (
        counts / counts.sum(0)
    ).T
    scores = np.linalg.solve(
        np.eye(len(accounts)) - transition_matrix / 2,
        np.isin(accounts, list(seed_accounts)) / 2,
    )
    return {
        account: (
            account in seed_accounts,
            payment_count,
            pytest.approx(score, rel=1e-3, abs=1e-6),
        )
        for account, payment_count, score in zip(
            accounts.tolist(), counts.sum(1), scores, strict=True
        )
    }


def test_propagated_risk_matches_exact_solution(spark, book):
    connection = connect_duckdb(book)
    payments = connection.sql(
        """SELECT account_number, lower(trim(merchant_name, ' ')) AS merchant FROM posted_transactions
           WHERE txn_type = 'Payment' AND account_number IS NOT NULL AND merchant NOT IN ('', 'n/a')"""
    ).fetchall()
    seed_rows = connection.sql(
        """SELECT account_number FROM posted_transactions JOIN fraud_reviews USING (transaction_id)
           WHERE confirmed_fraud AND account_number IS NOT NULL"""
    ).fetchall()
    scores = collect_by_key(
        account_risk_propagation(spark, book),
        "account_number",
        "is_seed",
        "payment_count",
        "risk_score",
    )
    assert scores == exact_risks(payments, {account for (account,) in seed_rows})


def test_risk_decays_along_path_and_skips_disconnected_components_without_broadcast_joins(
    spark,
):
    payments = [
        (account, f"shop {account + offset}")
        for account in range(12)
        for offset in (0, 1)
    ]
    payments += [(50, "island")] * 300
    rows = [
        posted(str(i), None, account_number=account, merchant_name=merchant)
        for i, (account, merchant) in enumerate(payments)
    ]
    reviews_df = table(
        spark,
        schemas.REVIEW,
        [
            ("0", rows[0]["landed_at"].date(), True),
            ("9", rows[0]["landed_at"].date(), None),
        ],
    )
    with settings(spark, LARGE_SCALE_CONF):
        scores_df = propagate_risk(make_posted_df(spark, *rows), reviews_df)
        assert collect_by_key(
            scores_df, "account_number", "is_seed", "payment_count", "risk_score"
        ) == exact_risks(payments, {0})
