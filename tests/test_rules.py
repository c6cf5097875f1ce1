"""Boundary tests for each rule, plus general properties of the labelling logic."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.support.results import collect_by_key, physical_plan, collect_sorted
from tests.support.rows import posted, make_posted_df, settings
from tillwatch import schemas
from tillwatch.rules.context import Scope, trailing_counts
from tillwatch.rules.labels import curate, rule_hits, with_labels
from tillwatch.rules.rulebook import DEFAULT_THRESHOLDS, Thresholds
from tillwatch.settings import SLICE_ROWS
from tillwatch.sources.inputs import POSTED

DECLINED = {"status": "DECLINED"}
FRANCE = {"country": "FRANCE"}

# One account per case. Each row is (time, column overrides, expected fraud type, expected monitor type).
CASES = {
    "third decline": [
        ("10:00:00", DECLINED, "", ""),
        ("10:01:00", DECLINED, "", ""),
        ("10:02:00", {"status": "declined"}, "repeated_declines", ""),
        ("10:12:00", DECLINED, "", ""),
    ],
    "declines over exactly ten minutes": [
        ("10:00:00", DECLINED, "", ""),
        ("10:05:00", DECLINED, "", ""),
        ("10:10:00.999", DECLINED, "repeated_declines", ""),
    ],
    "declines over a second more": [
        ("10:00:00.999", DECLINED, "", ""),
        ("10:05:00", DECLINED, "", ""),
        ("10:10:01", DECLINED, "", ""),
    ],
    "declines over exactly ten minutes before 1970": [
        ("1969-12-31 23:49:59", DECLINED, "", ""),
        ("1969-12-31 23:55:00", DECLINED, "", ""),
        ("1969-12-31 23:59:59.999", DECLINED, "repeated_declines", ""),
    ],
    "declines in one second all count": [
        ("10:00:00", DECLINED, "repeated_declines", ""),
        ("10:00:00.100", DECLINED, "repeated_declines", ""),
        ("10:00:00.900", DECLINED, "repeated_declines", ""),
    ],
    "declines across a month end": [
        ("2024-03-31 23:58:00", DECLINED, "", ""),
        ("2024-03-31 23:59:00", DECLINED, "", ""),
        ("2024-04-01 00:00:00", DECLINED, "", ""),
    ],
    "declines across midnight": [
        ("2024-03-30 23:58:00", DECLINED, "", ""),
        ("2024-03-30 23:59:00", DECLINED, "", ""),
        ("2024-03-31 00:00:00", DECLINED, "repeated_declines", ""),
    ],
    "foreign twice in 45 minutes": [
        ("10:00:00", FRANCE, "", "foreign_activity"),
        ("10:45:00", {"country": "germany"}, "foreign_burst", ""),
    ],
    "foreign twice in a second more": [
        ("10:00:00", FRANCE, "", "foreign_activity"),
        ("10:45:01", FRANCE, "", "foreign_activity"),
    ],
    "high amount": [
        ("10:00:00", {"amount": 2000.0}, "high_amount", ""),
        ("12:00:00", {"amount": 1999.99}, "", ""),
        ("14:00:00", {"amount": None}, "", ""),
    ],
    "burst outranks foreign decline": [
        ("10:00:00", FRANCE | DECLINED, "international_decline", ""),
        ("10:10:00", FRANCE | DECLINED, "foreign_burst", ""),
    ],
    "abroad after 30 minutes": [
        ("10:00:00", {}, "", ""),
        ("10:30:00", FRANCE, "impossible_travel", "impossible_travel"),
    ],
    "abroad after a second more": [
        ("10:00:00", {}, "", ""),
        ("10:30:01", FRANCE, "", "foreign_activity"),
    ],
    "retry after ten minutes": [
        ("10:00:00", DECLINED, "", "back_to_back"),
        ("10:10:00", {}, "", "back_to_back"),
    ],
    "retry after a second more": [
        ("10:00:00", DECLINED, "", ""),
        ("10:10:01", {}, "", ""),
    ],
    "night": [
        ("05:59:59", {"amount": 1000.0}, "", "night_high"),
        ("06:00:00", {"amount": 1000.0}, "", ""),
        ("2024-03-06 03:00:00", {"amount": 2000.0}, "high_amount", "night_high"),
        ("2024-03-07 03:00:00", {"amount": 999.99}, "", ""),
    ],
    "fourth to seventh in five minutes": [
        (f"10:00:0{number}", {}, "", "high_velocity" if 4 <= number <= 7 else "")
        for number in range(1, 9)
    ],
    "deposits have no velocity": [
        (f"10:00:0{number}", {"txn_type": "Deposit"}, "", "") for number in range(4)
    ],
    "null country is neither home nor foreign": [
        ("10:00:00", {"country": None}, "", ""),
        ("10:05:00", FRANCE, "", "foreign_activity"),
    ],
    "missing country is foreign": [
        ("10:00:00", {"country": "N/A"}, "", "foreign_activity"),
        ("10:05:00", {"country": "N/A"}, "foreign_burst", ""),
    ],
    "the two labels follow their own priorities": [
        ("10:00:00", {}, "", ""),
        (
            "10:10:00",
            {"country": "N/A"} | DECLINED,
            "international_decline",
            "impossible_travel",
        ),
    ],
}
EXPECTED = {
    f"{case} {number}": row[2:]
    for case, rows in CASES.items()
    for number, row in enumerate(rows)
}


@pytest.fixture(scope="module")
def cases(spark):
    rows = [
        posted(f"{case} {number}", time, account_number=account, **overrides)
        for account, (case, case_rows) in enumerate(CASES.items())
        for number, (time, overrides, *_) in enumerate(case_rows)
    ]
    return make_posted_df(
        spark, *reversed(rows), posted("no time", None, amount=5000.0)
    )


@pytest.mark.parametrize("slice_rows", ["1", "3", "5", "7", "250000"])
def test_rule_boundaries_hold_for_any_slice_size(spark, cases, slice_rows):
    with settings(spark, {SLICE_ROWS.key: slice_rows}):
        assert (
            collect_by_key(
                curate(cases), "transaction_id", "fraud_type", "monitor_type"
            )
            == EXPECTED
        )


@pytest.mark.parametrize("slice_rows", ["1", "8", "60"])
def test_slicing_skewed_accounts_preserves_labels_and_evidence(
    spark, crowded_book, slice_rows
):
    transactions = POSTED.read(spark, crowded_book)
    baseline = collect_sorted(rule_hits(transactions)), collect_sorted(
        trailing_counts(transactions)
    )
    with settings(spark, {SLICE_ROWS.key: slice_rows}):
        assert (
            collect_sorted(rule_hits(transactions)),
            collect_sorted(trailing_counts(transactions)),
        ) == baseline


def test_flags_match_label_types_and_all_foreign_rows_are_labelled(cases):
    curated_df = curate(cases)
    assert curated_df.columns == schemas.GOLD.names
    for row in curated_df.collect():
        assert (row.is_fraud, row.need_monitor) == (
            row.fraud_type != "",
            row.monitor_type != "",
        )
        assert row.country in ("UK", None) or row.is_fraud or row.need_monitor


def test_history_scope_spans_month_boundaries(cases):
    labels = collect_by_key(
        with_labels(cases, scope=Scope.HISTORY),
        "transaction_id",
        "fraud_type",
        "monitor_type",
    )
    assert labels == EXPECTED | {
        "declines across a month end 2": ("repeated_declines", "")
    }


def test_thresholds_are_configurable(cases):
    thresholds = replace(
        DEFAULT_THRESHOLDS,
        foreign_minutes=180,
        high_amount=1999.99,
        velocity_max_count=8,
    )
    assert collect_by_key(
        curate(cases, thresholds), "transaction_id", "fraud_type", "monitor_type"
    ) == EXPECTED | {
        "foreign twice in a second more 1": ("foreign_burst", ""),
        "high amount 1": ("high_amount", ""),
        "fourth to seventh in five minutes 7": ("", "high_velocity"),
    }


def test_home_country_is_configurable_and_negative_durations_are_rejected(cases):
    labels = collect_by_key(
        curate(cases, Thresholds(home_country="France")),
        "transaction_id",
        "fraud_type",
        "monitor_type",
    )
    assert [labels[f"abroad after 30 minutes {number}"] for number in (0, 1)] == [
        ("", "foreign_activity"),
        ("", ""),
    ]
    with pytest.raises(ValueError, match="retry_minutes"):
        Thresholds(retry_minutes=-1)


def test_rule_hits_include_lower_priority_matches(cases):
    hits_df = rule_hits(cases).filter(
        "transaction_id = 'burst outranks foreign decline 1'"
    )
    assert collect_by_key(hits_df, "rule_name", "evidence", "is_label") == {
        "foreign_burst": (2.0, True),
        "international_decline": (None, False),
    }


def test_curate_is_idempotent(cases):
    assert collect_sorted(curate(curate(cases))) == collect_sorted(curate(cases))


def test_dense_burst_is_counted_exactly_in_linear_time(spark):
    burst_df = spark.range(300_000).selectExpr(
        "string(id) AS transaction_id",
        "1L AS account_number",
        "TIMESTAMP_NTZ '2024-03-05 10:00:00' + make_dt_interval(0, 0, 0, id div 100) AS txn_time",
        "'DECLINED' AS status",
        "'FRANCE' AS country",
    )
    max_counts_df = trailing_counts(burst_df).agg(
        F.max("declines_10min"), F.max("foreign_45min"), F.max("txns_5min")
    )
    assert collect_sorted(max_counts_df) == [(601 * 100, 2701 * 100, 301 * 100)]


def test_labelling_plan_has_one_shuffle_one_sort_and_no_python_udfs(
    spark, small_book, capsys
):
    plan = physical_plan(curate(POSTED.read(spark, small_book)), capsys)
    assert (plan.count("Exchange"), plan.count("Sort ["), plan.count("FileScan")) == (
        1,
        1,
        1,
    )
    assert "Python" not in plan and "Arrow" not in plan
