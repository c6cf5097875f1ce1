"""Tests for the models: holdout performance, data leakage and edge-case rows."""

from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col, expr, lit

from tests.support.results import (
    collect_by_key,
    connect_duckdb,
    sort_rows,
    collect_sorted,
)
from tests.support.rows import (
    LARGE_SCALE_CONF,
    DEFAULT_PAYMENT,
    posted,
    make_posted_df,
    settings,
)
from tillwatch.models import categories, fraud_score, queries, segments
from tillwatch.models.anomalies import compute_anomaly_scores
from tillwatch.models.rule_discovery import discover_rules
from tillwatch.models.volumes import backtest_volumes
from tillwatch.rules.tuning import get_closed_reviews, add_matched_rules
from tillwatch.sources.inputs import POSTED, REVIEWS

LATER = "txn_time >= TIMESTAMP_NTZ '2024-10-01 00:00:00'"


def area_under_roc(scores, reviews_df):
    pairs = [
        (scores[txn_id], label)
        for txn_id, label in collect_sorted(get_closed_reviews(reviews_df))
        if txn_id in scores
    ]
    labelled_pdf = pd.DataFrame(pairs, columns=["score", "fraud"])
    n_pos = labelled_pdf.fraud.sum()
    n_neg = (~labelled_pdf.fraud).sum()
    return (
        labelled_pdf.score.rank()[labelled_pdf.fraud].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)


def with_later_verdicts_flipped(transactions_df, reviews_df):
    flipped_label = expr(f"confirmed_fraud != ({LATER})")
    return (
        reviews_df.join(transactions_df, "transaction_id")
        .withColumn("confirmed_fraud", flipped_label)
        .select(*reviews_df.columns)
    )


def test_fraud_score_meets_holdout_auc_threshold(spark, sample_book):
    scored_df = queries.fraud_score_model(spark, sample_book)
    reviews_df = REVIEWS.read(spark, sample_book)
    auc = area_under_roc(
        collect_by_key(scored_df, "transaction_id", "fraud_score"), reviews_df
    )
    assert auc >= 0.8
    assert fraud_score.area_under_roc(scored_df, reviews_df) == pytest.approx(
        auc, abs=1e-12
    )


def test_fraud_score_has_no_leakage_from_holdout_labels_or_future_rows(
    spark, sample_book
):
    transactions_df = POSTED.read(spark, sample_book)
    reviews_df = REVIEWS.read(spark, sample_book)

    def train_and_score(transactions_df, reviews_df):
        model = fraud_score.train_fraud_model(transactions_df, reviews_df)
        return collect_by_key(
            fraud_score.score_transactions(model, transactions_df),
            "transaction_id",
            "fraud_score",
        )

    decline = posted("decline", "2024-11-05 10:00:00", status="DECLINED")
    retry = posted("retry", "2024-11-05 10:00:01")
    baseline_scores = train_and_score(
        transactions_df.union(make_posted_df(spark, decline)), reviews_df
    )
    perturbed_scores = train_and_score(
        transactions_df.union(make_posted_df(spark, decline, retry)),
        with_later_verdicts_flipped(transactions_df, reviews_df),
    )
    assert {
        txn_id: perturbed_scores[txn_id] for txn_id in baseline_scores
    } == pytest.approx(baseline_scores, abs=1e-9)


@pytest.mark.parametrize("kept_verdicts", ["true", "confirmed_fraud", "false"])
def test_edge_case_rows_are_scored_even_with_single_class_or_no_labels(
    spark, crowded_book, kept_verdicts
):
    transactions_df = POSTED.read(spark, crowded_book)
    model = fraud_score.train_fraud_model(
        transactions_df, REVIEWS.read(spark, crowded_book).where(kept_verdicts)
    )
    scores = collect_by_key(
        fraud_score.score_transactions(model, transactions_df),
        "transaction_id",
        "fraud_score",
    )
    assert len(scores) == transactions_df.where(LATER).count() and all(
        0 <= score <= 1 for score in scores.values()
    )


def test_anomaly_scores_detect_fraud_without_labels_and_are_deterministic(
    spark, sample_book
):
    scores = collect_by_key(
        queries.anomaly_scores(spark, sample_book), "transaction_id", "anomaly_score"
    )
    assert area_under_roc(scores, REVIEWS.read(spark, sample_book)) >= 0.75
    with settings(spark, LARGE_SCALE_CONF):
        assert (
            collect_by_key(
                queries.anomaly_scores(spark, sample_book),
                "transaction_id",
                "anomaly_score",
            )
            == scores
        )


def test_edge_case_rows_get_finite_anomaly_scores(spark, crowded_book):
    scores = collect_by_key(
        queries.anomaly_scores(spark, crowded_book), "transaction_id", "anomaly_score"
    )
    assert (
        len(scores)
        == POSTED.read(spark, crowded_book).dropna(subset=["txn_time"]).count()
    )
    assert np.isfinite(list(scores.values())).all()


def make_evenly_spaced_rows(
    spark, account_expr, num_rows, interval_seconds, **overrides
):
    """Generate transactions at a fixed interval, with IDs of the form ``interval_seconds/num_rows/index``."""
    literal_columns = {
        name: lit(value)
        for name, value in (DEFAULT_PAYMENT | overrides).items()
        if name != "account_number"
    }
    return (
        spark.range(num_rows)
        .selectExpr(
            f"concat('{interval_seconds}/{num_rows}/', id) AS transaction_id",
            f"bigint({account_expr}) AS account_number",
            f"TIMESTAMP_NTZ '2024-03-05 00:00:00' + make_dt_interval(0, 0, 0, id * {interval_seconds}) AS txn_time",
        )
        .withColumns(literal_columns)
    )


def test_same_velocity_is_anomalous_only_on_low_volume_account(spark):
    transactions_df = (
        make_evenly_spaced_rows(spark, -1, 20_000, 60)
        .union(make_evenly_spaced_rows(spark, -2, 6, 60))
        .union(make_evenly_spaced_rows(spark, "id", 500, 0))
    )
    scores = collect_by_key(
        compute_anomaly_scores(transactions_df), "transaction_id", "anomaly_score"
    )
    assert scores["60/20000/5"] == scores["0/500/5"] < 0.5
    assert scores["60/6/5"] > 8


def test_attack_scores_above_normal_rows_regardless_of_size(spark, sample_book):
    def compute_attack_median_and_normal_p99(num_rows):
        attack_df = make_evenly_spaced_rows(
            spark, -1, num_rows, 1, amount=2500.0, status="DECLINED", country="USA"
        )
        scored_df = compute_anomaly_scores(
            POSTED.read(spark, sample_book).unionByName(attack_df)
        )
        scores = collect_by_key(scored_df, "transaction_id", "anomaly_score")
        normal_scores = [score for txn_id, score in scores.items() if "/" not in txn_id]
        return np.median(
            [score for txn_id, score in scores.items() if "/" in txn_id]
        ), np.quantile(normal_scores, 0.99)

    stats_by_size = {
        num_rows: compute_attack_median_and_normal_p99(num_rows)
        for num_rows in (9_999, 10_000, 100_000)
    }
    assert stats_by_size[9_999] == pytest.approx(stats_by_size[10_000], rel=1e-3)
    assert all(
        attack_median > normal_p99
        for attack_median, normal_p99 in stats_by_size.values()
    )


def test_segments_are_compact_and_converged(spark, sample_book):
    rows = collect_sorted(queries.account_segments(spark, sample_book))
    expected_profiles = connect_duckdb(sample_book).sql(
        """SELECT account_number, count(*) AS rows, count(*) FILTER (upper(status) = 'DECLINED') / rows,
                  count(*) FILTER (upper(country) <> 'UK') / rows, count(*) FILTER (hour(txn_time) <= 5) / rows
           FROM posted_transactions WHERE account_number IS NOT NULL AND txn_time IS NOT NULL
           GROUP BY account_number HAVING rows >= 5"""
    )
    assert [row[:-1] for row in rows] == sort_rows(expected_profiles.fetchall())

    features, segment_ids = np.array(
        [(np.log(row[1]), *row[2:5]) for row in rows]
    ), np.array([row[5] for row in rows])
    features = (features - features.mean(0)) / features.std(0)
    assert set(segment_ids) == set(range(5))
    squared_distances = np.stack(
        [
            ((features - features[segment_ids == i].mean(0)) ** 2).sum(1)
            for i in range(5)
        ]
    )
    assert (squared_distances.argmin(0) == segment_ids).mean() >= 0.95
    assert np.choose(segment_ids, squared_distances).sum() <= 0.6 * (features**2).sum()


def test_reloaded_segments_match_fitted_assignments_with_constant_features(
    spark, warehouse
):
    rows = [
        posted(f"{account} {i}", "10:00:00", account_number=account)
        for account in (4, 5, 6, 40)
        for i in range(account)
    ]
    profiles_df = segments.build_behaviour_profiles(
        make_posted_df(spark, *rows, posted("odd", None, account_number=4))
    )
    model = segments.fit_segments(profiles_df)
    segments.store_segments(warehouse, model)
    assignments = collect_by_key(
        segments.with_segment(profiles_df, model), "account_number", "segment"
    )
    assert sorted(assignments) == [5, 6, 40] and len(set(assignments.values())) == 3
    reloaded_model = segments.load_segments(warehouse)
    assert (
        collect_by_key(
            segments.with_segment(profiles_df, reloaded_model),
            "account_number",
            "segment",
        )
        == assignments
    )


def test_category_predictions_are_accurate_on_holdout_without_label_leakage(
    spark, sample_book
):
    predictions_df = queries.category_prediction(spark, sample_book)
    rows = collect_sorted(predictions_df)
    matches = [
        label == prediction
        for _, label, prediction in rows
        if label not in (None, "N/A", "Other")
    ]
    assert np.mean(matches) >= 0.95 and categories.held_out_accuracy(
        predictions_df
    ) == pytest.approx(np.mean(matches))

    masked_df = POSTED.read(spark, sample_book).withColumn(
        "category", expr(f"if({LATER}, 'Secret', category)")
    )
    with settings(spark, LARGE_SCALE_CONF):
        masked_predictions = collect_sorted(
            categories.predict_categories(masked_df),
            "transaction_id",
            "predicted_category",
        )
    assert masked_predictions == [(row[0], row[2]) for row in rows]


def test_unseen_merchants_and_blank_rows_get_a_category(spark):
    examples = [
        ("Ann's Grill", "Food"),
        ("Bob's Grill", "Food"),
        ("Cy's Grill", "Food"),
        ("Ann's Garage", "Fuel"),
        ("Di's Garage", "Fuel"),
    ]
    train_rows = [
        posted(name, "10:00:00", merchant_name=name, category=category)
        for name, category in examples
    ]
    unlabelled_rows = [
        posted("unseen", "10:00:00", merchant_name="NEW GARAGE", category="Other"),
        posted(
            "blank",
            "10:00:00",
            **dict.fromkeys([*categories.DESCRIPTION_COLUMNS, "category"]),
        ),
        posted("timeless", None, category=None),
    ]

    def predict(*rows):
        return collect_by_key(
            categories.predict_categories(make_posted_df(spark, *rows)),
            "transaction_id",
            "predicted_category",
        )

    assert predict(*train_rows, *unlabelled_rows) == {"unseen": "Fuel", "blank": "Food"}
    assert predict(*unlabelled_rows) == {"unseen": None, "blank": None}


def test_multi_category_merchant_is_classified_by_amount(spark):
    amounts = {"Food": 5.0, "Electronics": 900.0}
    rows = [
        posted(
            f"{category} {i}",
            "10:00:00",
            amount=amount,
            category=category if i else "Other",
        )
        for category, amount in amounts.items()
        for i in range(6)
    ]
    predictions_df = categories.predict_categories(make_posted_df(spark, *rows))
    assert collect_by_key(predictions_df, "transaction_id", "predicted_category") == {
        f"{name} 0": name for name in amounts
    }


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_volume_forecast_beats_seasonal_naive_baseline(spark, data_root, scale):
    counts = connect_duckdb(data_root / scale).sql(
        """SELECT (txn_time::DATE, coalesce(upper(channel), 'N/A')), count(*) FROM posted_transactions
           WHERE txn_time IS NOT NULL GROUP BY ALL"""
    )
    counts = Counter(dict(counts.fetchall()))
    holdout_start = max(day for day, _ in counts) - timedelta(27)
    channels = {channel for day, channel in counts if day < holdout_start}
    rows = collect_sorted(queries.daily_volume_forecast(spark, str(data_root / scale)))

    holdout_days = [holdout_start + timedelta(offset) for offset in range(28)]
    assert [row[:3] for row in rows] == sorted(
        (day, channel, counts[day, channel])
        for day in holdout_days
        for channel in channels
    )
    baseline_days = {
        day: holdout_start + timedelta(offset % 7 - 7)
        for offset, day in enumerate(holdout_days)
    }
    naive_error = sum(
        abs(actual - counts[baseline_days[day], channel])
        for day, channel, actual, _ in rows
    )
    assert sum(abs(actual - forecast) for *_, actual, forecast in rows) < naive_error


def test_holdout_rows_do_not_affect_forecast_on_sparse_data(spark, crowded_book):
    transactions_df = POSTED.read(spark, crowded_book)
    extra_holdout_df = make_posted_df(
        spark,
        *[
            posted(str(i), "2024-11-20 10:00:00", channel=channel)
            for i, channel in enumerate(["POS", "NEW"] * 50)
        ],
    )
    forecast = collect_sorted(backtest_volumes(transactions_df).drop("actual_count"))
    assert forecast and all(0 <= row[2] < np.inf for row in forecast)
    forecast_with_extra = collect_sorted(
        backtest_volumes(transactions_df.union(extra_holdout_df)).drop("actual_count")
    )
    assert forecast_with_extra == [
        (*row[:2], pytest.approx(row[2])) for row in forecast
    ]


def test_forecast_is_robust_to_missing_day_and_volume_spike(spark):
    df = spark.range(100).selectExpr(
        "TIMESTAMP_NTZ '2024-01-01 10:00:00' + make_dt_interval(int(id)) AS txn_time",
        "explode(array_repeat('POS', CASE id WHEN 60 THEN 0 WHEN 68 THEN 50000 ELSE 400 END)) AS channel",
    )
    assert (
        collect_sorted(backtest_volumes(df), "forecast_count")
        == [(pytest.approx(400.0),)] * 28
    )


def test_forecast_works_with_single_training_day(spark):
    df = make_posted_df(
        spark, posted("a", "2024-03-01 10:00:00"), posted("b", "2024-03-29 10:00:00")
    )
    assert (
        collect_sorted(backtest_volumes(df), "forecast_count")
        == [(pytest.approx(1.0),)] * 28
    )


def test_discovered_rules_are_valid_sql_and_generalise_to_holdout(spark, sample_book):
    transactions_df = POSTED.read(spark, sample_book)
    reviews_df = REVIEWS.read(spark, sample_book)
    rules = queries.rule_discovery(spark, sample_book).orderBy("rule_no").collect()
    unmatched_df = (
        add_matched_rules(transactions_df)
        .where("size(matched) = 0")
        .join(reviews_df, "transaction_id", "left")
    )
    base_rate = (
        unmatched_df.where(LATER)
        .agg(avg(col("confirmed_fraud").cast("int")))
        .first()[0]
    )

    for rule in rules:
        matched_df = unmatched_df.where(rule.rule_text)
        counts_df = matched_df.selectExpr(
            "count(*)",
            f"count_if(confirmed_fraud AND {LATER})",
            f"count_if(confirmed_fraud AND NOT {LATER})",
        )
        assert collect_sorted(counts_df) == [
            (rule.new_alerts, rule.test_frauds, rule.train_frauds)
        ]
        unmatched_df = unmatched_df.where(f"({rule.rule_text}) IS NOT TRUE")
    assert sum(rule.test_recall for rule in rules) >= 0.4
    assert (
        sum(rule.test_frauds for rule in rules)
        / sum(rule.test_reviewed for rule in rules)
        >= 2 * base_rate
    )

    flipped_label_rules_df = discover_rules(
        transactions_df, with_later_verdicts_flipped(transactions_df, reviews_df)
    )
    assert collect_sorted(flipped_label_rules_df, "rule_no", "rule_text") == [
        (rule.rule_no, rule.rule_text) for rule in rules
    ]


@pytest.mark.parametrize(
    "query",
    [
        queries.fraud_score_model,
        queries.anomaly_scores,
        queries.account_segments,
        queries.category_prediction,
        queries.daily_volume_forecast,
        queries.rule_discovery,
    ],
)
def test_empty_dataset_returns_no_rows(spark, empty_book, query):
    assert collect_sorted(query(spark, empty_book)) == []
