"""Boundary tests for each fraud pattern, using small inputs at and just beyond its thresholds."""

from datetime import date

from tests.support.results import collect_by_key, collect_sorted
from tests.support.rows import at, posted, make_posted_df, table
from tillwatch import schemas
from tillwatch.patterns.card_testing import card_testing_bursts
from tillwatch.patterns.coverage import PATTERN_RULES, pattern_coverage
from tillwatch.patterns.double_charges import find_repeated_payments
from tillwatch.patterns.retries import decline_retry_pairs
from tillwatch.patterns.spikes import find_amount_spikes
from tillwatch.patterns.splitting import find_split_payments, find_split_transfers
from tillwatch.patterns.streaks import decline_streaks
from tillwatch.patterns.travel import find_travel_legs
from tillwatch.rules.labels import with_labels


def declined(transaction_id, txn_time, **overrides):
    return posted(transaction_id, txn_time, status="DECLINED", **overrides)


def test_decline_streak_spans_months_and_ends_on_any_other_status(spark):
    df = make_posted_df(
        spark,
        declined("a", "2024-01-31 23:00:00"),
        declined("b", "2024-02-15 10:00:00", amount=None),
        declined("c", "10:00:00"),
        posted("no status", "10:01:00", status=None),
        declined("d", "10:02:00"),
        declined("e", "10:03:00"),
    )
    streaks_df = decline_streaks(df)
    assert collect_sorted(
        streaks_df, "first_id", "decline_count", "amount_sum", "next_id"
    ) == [("a", 3, 20.0, "no status")]


def test_retry_is_earliest_smaller_payment_to_same_merchant(spark):
    df = make_posted_df(
        spark,
        declined("too early", "09:59:59.999", amount=50.0),
        declined("on the limit", "10:00:00", amount=50.0),
        declined("larger", "10:00:00", amount=90.0),
        posted("elsewhere", "10:01:00", amount=5.0, merchant_name="Other Shop"),
        posted("fifty", "10:02:00", amount=50.0),
        posted("twenty", "10:10:00", amount=20.0, merchant_name=" CORNER shop"),
    )
    assert collect_by_key(decline_retry_pairs(df), "decline_id", "retry_id") == {
        "on the limit": "twenty",
        "larger": "fifty",
    }


def test_travel_leg_skips_intervening_foreign_transactions(spark):
    df = make_posted_df(
        spark,
        posted("earlier at home", "09:59:00"),
        posted("at home", "10:00:00"),
        posted("first", "10:10:00", country="USA"),
        posted("on the limit", "10:30:00", country="N/A"),
        posted("too late", "10:30:00.001", country="USA"),
    )
    assert collect_by_key(find_travel_legs(df), "foreign_id", "home_id") == {
        "first": "at home",
        "on the limit": "at home",
    }


def test_card_testing_burst_includes_initial_payments(spark):
    txn_times = ["09:59:59.999", "10:00:00", "10:04:00", "10:05:00", "10:05:00"]
    df = make_posted_df(
        spark,
        *[
            posted(str(i), txn_time, transaction_mode="ONLINE")
            for i, txn_time in enumerate(txn_times)
        ],
    )
    assert collect_by_key(
        card_testing_bursts(df), "transaction_id", "peak_count"
    ) == dict.fromkeys("1234", 4)


def test_three_identical_payments_produce_two_double_charges(spark):
    df = make_posted_df(
        spark,
        posted("a", "10:00:00"),
        posted("other amount", "10:00:30", amount=10.01),
        posted("b", "10:01:00"),
        posted("c", "10:03:00"),
        posted("too late", "10:05:00.001"),
    )
    assert collect_by_key(
        find_repeated_payments(df), "transaction_id", "earlier_id"
    ) == {"b": "a", "c": "b"}


def test_amount_spike_exceeds_five_times_trailing_30_day_mean(spark):
    baseline_rows = [posted(f"usual {i}", "2024-02-04 10:00:00") for i in range(5)]
    df = make_posted_df(
        spark,
        *baseline_rows,
        posted("too old", "2024-02-03 23:59:59", amount=1000.0),
        posted("on the limit", "10:00:00", amount=50.0),
        posted("spike", "11:00:00", amount=50.01),
    )
    assert collect_by_key(
        find_amount_spikes(df), "transaction_id", "baseline_count", "baseline_mean"
    ) == {"spike": (5, 10.0)}


def test_split_payments_sum_only_completed_payments_below_threshold(spark):
    df = make_posted_df(
        spark,
        posted("a", "00:00:00", amount=1999.9),
        posted("b", "23:59:59", amount=0.1),
        posted("c", "2024-03-06 10:00:00", amount=1500.0),
        declined("d", "2024-03-06 10:01:00", amount=1500.0),
        posted("flagged anyway", "2024-03-06 10:02:00", amount=2000.0),
    )
    assert collect_sorted(find_split_payments(df)) == [
        (1, "corner shop", date(2024, 3, 5), 2, 2000.0, 1999.9)
    ]


def test_split_payments_exclude_transfers_and_withdrawals(spark):
    txn_types = enumerate(["Transfer", "Transfer", "Withdrawal", "Withdrawal"])
    rows = [
        posted(str(i), "10:00:00", amount=1500.0, txn_type=txn_type)
        for i, txn_type in txn_types
    ]
    assert collect_sorted(find_split_payments(make_posted_df(spark, *rows))) == []


def test_split_transfers_group_by_payee_and_ignore_self_transfers_and_duplicates(spark):
    def make_transfer(transfer_id, payee, amount):
        return (transfer_id, 1, payee, at("10:00:00"), amount, "completed")

    transfers = [
        (1, 2, 1200.0),
        (2, 2, 800.0),
        (3, 3, 1500.0),
        (3, 3, 1500.0),
        (4, 1, 1500.0),
        (5, 1, 1500.0),
    ]
    df = table(
        spark,
        schemas.TRANSFER,
        [
            make_transfer(*args)
            for args in [*transfers, (6, None, 1500.0), (7, None, 1500.0)]
        ],
    )
    assert collect_sorted(find_split_transfers(df)) == [
        (1, 2, date(2024, 3, 5), 2, 2000.0, 1200.0)
    ]


def test_coverage_reports_rows_before_rule_triggers_and_below_its_threshold(spark):
    df = make_posted_df(
        spark,
        declined("a", "10:00:00"),
        declined("b", "10:01:00", amount=2000.0),
        declined("c", "10:02:00"),
        posted("d", "12:00:00", amount=500.0),
    )
    coverage_df = pattern_coverage(with_labels(df))
    assert collect_by_key(
        coverage_df, "rule_name", "own_label_rows", "other_label_rows", "missed_rows"
    ) == {
        **dict.fromkeys(PATTERN_RULES, (0, 0, 0)),
        "repeated_declines": (1, 1, 1),
        "high_amount": (1, 0, 1),
    }
