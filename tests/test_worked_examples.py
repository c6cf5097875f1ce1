"""Tests for the named queries on small datasets, with hand-computed results for boundaries, ties and nulls."""

import math
from datetime import date, timedelta

import pytest

from tests.support.books import write_tables
from tests.support.results import collect_by_key, collect_sorted
from tests.support.rows import at, posted, raw
from tillwatch import schemas
from tillwatch.catalogue import discover_queries

NOON = "12:00:00"
JANUARY, FEBRUARY, APRIL = (f"2024-{month}-05 12:00:00" for month in ("01", "02", "04"))


def make_records(schema, *rows):
    return [dict(zip(schema.names, row, strict=True)) for row in rows]


def make_reviews(**verdicts):
    return make_records(
        schemas.REVIEW,
        *[(txn_id, date(2024, 3, 6), verdict) for txn_id, verdict in verdicts.items()],
    )


ACCOUNT_POOL = make_records(
    schemas.ACCOUNT,
    (1, 200.0, 5.0, "Northtown"),
    (2, 400.0, 4.99, None),
    (3, 900.0, 1.0, "Southtown"),
)
RULES = make_records(
    schemas.MERCHANT_RULE,
    (1, "global", "Corner Shop", 1.0, 9999.0, "Travel", "Web", "Chip"),
    (2, "global", "CORNER SHOP ", 15.0, 500.0, "Food ", "Pos", "Online"),
    (3, "uk", "corner shop", 5.0, 20.0, "Food ", "Pos", "chip"),
    (4, "intl", "Café", 2.0, 3.0, " Food ", "Pos", "Chip"),
    (5, "global", "CAFÉ", 15.01, 499.99, "Food", "Pos", "Online"),
    (6, "global", "Cafe", 1.0, 600.0, "Food", "Pos", "Chip"),
)
# Account 1 has two alerts in one case and a third just outside the case window. Account 2 has one alert in each of two months.
ALERTS = [
    posted("a", "10:00:00", amount=2000.0),
    posted(
        "b",
        "10:45:00",
        amount=None,
        country="usa",
        status="declined",
        channel=None,
        merchant_name=None,
    ),
    posted("c", "11:30:00.001", amount=3000.0),
    posted(
        "d", NOON, account_number=2, amount=2500.0, country="USA", status="DECLINED"
    ),
    posted("e", FEBRUARY, account_number=2, amount=4000.0),
    posted("f", NOON, account_number=None, country="N/A"),
    posted("g", NOON, account_number=3),
    posted("timeless", None, amount=5000.0),
]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, *transactions, **tables):
        defaults = {
            "posted_transactions": list(transactions),
            "account_pool": ACCOUNT_POOL,
            "merchant_rules": RULES,
        }
        return discover_queries()[name](
            spark, write_tables(tmp_path, **(defaults | tables))
        )

    return run_query


def test_merchant_pool_merge(run):
    assert collect_by_key(
        run("merchant_pool_merge"),
        "merchant_key",
        "rule_id",
        "category",
        "overridden_rows",
    ) == {
        "corner shop": (2, "Food", 1),
        "café": (4, "Food", 1),
        "cafe": (6, "Food", 0),
    }


def test_merchant_conformance(run):
    result = run(
        "merchant_conformance",
        posted("on the limit", None, amount=20.0, category="n/a", channel=None),
        posted("high", NOON, amount=20.01, country=" uk", category="Travel"),
        posted("nowhere", NOON, country=None, channel="Web"),
        posted("nameless", NOON, merchant_name=None),
        posted("no payment", NOON, merchant_name=None, txn_type="payment"),
    )
    assert collect_sorted(result, "transaction_id", "violation", "rule_id") == [
        ("high", "amount_high", 3),
        ("high", "category_mismatch", 3),
        ("nameless", "unknown_merchant", None),
        ("nowhere", "amount_low", 2),
        ("nowhere", "channel_mismatch", 2),
    ]


def test_eligible_and_digital_merchant_spend(run):
    amounts = [
        (500.0, "declined"),
        (499.99, "DECLINED"),
        (600.0, None),
        (None, None),
        (15.0, "DECLINED"),
        (0.99, None),
    ]
    rows = [
        posted(str(amount), None, amount=amount, status=status)
        for amount, status in amounts
    ]
    assert collect_sorted(run("eligible_merchant_spend", *rows)) == [
        ("cafe", 600.0, 0, 0, 0.0, 0),
        ("corner shop", 500.0, 6, 2, 1100.0, 1),
    ]
    assert collect_sorted(run("digital_merchant_spend", *rows)) == [
        ("corner shop", 15.0, 6, 1, 15.0, 1)
    ]


def test_type_attribute_check(run):
    result = run(
        "type_attribute_check",
        posted(
            "cash",
            None,
            txn_type="Withdrawal",
            category=" cash withdrawal",
            transaction_mode="n/a",
        ),
        posted("giro", NOON, txn_type="Transfer", channel=" ", transaction_mode=None),
        posted("at home", NOON, country=" uk "),
        posted("abroad", NOON, country="N/A", txn_location="N/A"),
        posted("unlisted", NOON, country=None, merchant_name="Kiosk"),
        posted("untyped", NOON, txn_type=None, country="usa"),
    )
    assert collect_sorted(result) == [
        ("abroad", "transaction_mode", "Payment", "CHIP", "ONLINE"),
        ("cash", "channel", "Withdrawal", "POS", "ATM"),
        ("giro", "category", "Transfer", "Food", "BILLS"),
        ("untyped", "txn_location", None, "Northtown", "N/A"),
    ]


def test_insufficient_funds_check(run):
    result = run(
        "insufficient_funds_check",
        posted("all of it", NOON, amount=100.0, status="declined"),
        posted("too much", None, amount=100.01, country=None),
        posted("paid abroad", NOON, amount=100.01, country="N/A"),
        posted(
            "cash abroad", NOON, amount=100.01, country="USA", txn_type="Withdrawal"
        ),
        posted("no status", NOON, status=None),
        posted("deposit", NOON, amount=500.0, txn_type="Deposit"),
    )
    assert collect_by_key(result, "transaction_id", "status", "expected_status") == {
        "all of it": ("DECLINED", "COMPLETED"),
        "too much": ("COMPLETED", "DECLINED"),
        "cash abroad": ("COMPLETED", "DECLINED"),
        "no status": (None, "COMPLETED"),
    }


def test_ledger_row_check(run):
    result = run(
        "ledger_row_check",
        posted("exact", NOON, opening_balance=0.3, amount=0.1, closing_balance=0.2),
        posted(
            "a cent off", None, closing_balance=90.01, txn_type=None, status="completed"
        ),
        posted("deposit", NOON, txn_type="Deposit"),
        posted("uncovered", NOON, amount=100.01),
        posted("no status", NOON, status=None),
        posted("no amount", NOON, amount=None),
    )
    assert collect_by_key(
        result, "transaction_id", "expected_closing", "difference"
    ) == {
        "a cent off": (90.0, 0.01),
        "deposit": (110.0, -20.0),
        "uncovered": (100.0, -10.0),
        "no status": (100.0, -10.0),
    }


def test_balance_chain_breaks(run):
    result = run(
        "balance_chain_breaks",
        posted("a", FEBRUARY),
        posted("b", NOON, opening_balance=89.99, closing_balance=None),
        posted("c", NOON),
        posted("d", APRIL, opening_balance=90.0),
        posted("other", NOON, account_number=2),
    )
    assert collect_sorted(result, "transaction_id", "previous_id", "difference") == [
        ("b", "a", -0.01)
    ]


def test_atm_denomination_and_transfer_range_checks(run):
    amounts = [None, -5.0, 49.99, 50.0, 70.0, 2000.0, 2000.01]
    rows = [
        posted(f"{txn_type}{n}", None, amount=n, txn_type=txn_type)
        for txn_type in ("Withdrawal", "Transfer")
        for n in amounts
    ]
    nearest_amounts = collect_by_key(
        run("atm_denomination_check", *rows), "amount", "nearest_amount"
    )
    assert nearest_amounts == {
        -5.0: 10.0,
        49.99: 50.0,
        70.0: 60.0,
        2000.0: 300.0,
        2000.01: 300.0,
    }
    out_of_range = collect_by_key(
        run("transfer_range_check", *rows), "amount", "difference"
    )
    assert out_of_range == {-5.0: -55.0, 49.99: -0.01, 2000.01: 0.01}


def test_account_monthly_statement(run):
    result = run(
        "account_monthly_statement",
        posted("a", NOON, txn_type="Deposit", amount=0.3),
        posted("b", NOON, txn_type=None, amount=0.1, opening_balance=7.0),
        posted("c", NOON, status="declined", closing_balance=100.25),
        posted("d", APRIL, opening_balance=None, amount=None),
    )
    assert collect_sorted(result) == [
        (1, "2024_03", 100.0, 100.25, 0.3, 0.1, 3, 1, 0.05),
        (1, "2024_04", None, 90.0, 0.0, 0.0, 1, 0, None),
    ]


def test_account_range_check(run):
    candidates = [
        (1, 1, 200.0, 3.0),
        (2, 2, 5000.0, None),
        (3, None, 199.999, 4.0),
        (4, 4, None, 10.0),
    ]
    intake = make_records(
        schemas.ACCOUNT_INTAKE,
        *[(*row, None) for row in [*candidates, *[(5, 5, 5000.001, 5.0)] * 2]],
    )
    assert collect_sorted(
        run("account_range_check", account_intake=intake), "intake_id", "violation"
    ) == [
        (3, "balance_low"),
        (3, "missing_account"),
        (3, "weight_out_of_band"),
        (4, "missing_balance"),
        (5, "balance_high"),
    ]


def test_account_master_preview(run):
    intake = make_records(
        schemas.ACCOUNT_INTAKE,
        *[(n, 20 - n, 199.0 if n == 19 else 300.0, 1.0, None) for n in range(20)],
    )
    assert collect_sorted(
        run("account_master_preview", account_intake=intake), "account_number"
    ) == list(zip(range(2, 12)))


def test_enrichment_and_known_and_external_accounts(run):
    rows = [
        posted("a", NOON, status="declined"),
        posted("b", APRIL, amount=None),
        posted("c", None, account_number=9, amount=None),
        posted("d", NOON, account_number=None),
    ]
    assert collect_by_key(
        run("account_enrichment", *rows), "transaction_id", "is_known", "home_city"
    ) == {
        **dict.fromkeys("ab", (True, "Northtown")),
        **dict.fromkeys("cd", (False, None)),
    }
    assert collect_sorted(run("known_accounts", *rows)) == [
        (1, 2, 1, 10.0, at(NOON), at(APRIL))
    ]
    assert collect_sorted(run("external_accounts", *rows)) == [
        (9, 1, 0, 0.0, None, None)
    ]


def test_pool_account_activity_and_activity_tiers(run):
    rows = [
        posted("a", JANUARY),
        posted("b", FEBRUARY, account_number=9),
        posted("c", APRIL),
        posted("d", APRIL, account_number=2, amount=None),
        posted("e", None),
    ]
    assert collect_sorted(run("pool_account_activity", *rows)) == [
        ("2024_01", 1, 2, 1, 0),
        ("2024_02", 0, 3, 0, 1),
        ("2024_04", 2, 1, 1, 0),
    ]
    tiers = collect_sorted(run("activity_tiers", *rows))
    assert tiers == [
        ("heavy", 1, 200.0, 3, 30.0, 3.0),
        ("light", 2, 650.0, 1, 0.0, 0.5),
    ]


def test_raw_column_profile(run):
    feed = [
        raw("a", country=text)
        for text in (None, "", "  ", " uk", "UK", "UK", "uk\t", "😀😀😀😀")
    ]
    profile = run("raw_column_profile", raw_transactions=feed)
    assert profile.count() == 11
    assert collect_sorted(profile.filter("column_name = 'country'")) == [
        ("2024_04", "country", 8, 1, 2, 1, 6, 4, 4)
    ]


def test_duplicate_key_report(run):
    feed = [
        raw("a"),
        raw(" a", landed_at=at(APRIL)),
        raw("A"),
        raw(None),
        raw(None),
        raw(""),
        raw(" ", amount=None),
    ]
    intake = make_records(
        schemas.ACCOUNT_INTAKE,
        *[(n, 7, 300.0, None, city) for n, city in enumerate([None, None, ""])],
    )
    assert collect_sorted(
        run("duplicate_key_report", raw_transactions=feed, account_intake=intake)
    ) == [
        ("account_intake", "7", 3, 2, True),
        ("raw_transactions", "", 2, 2, True),
        ("raw_transactions", "a", 2, 1, False),
    ]


def test_month_coverage_calendar(run):
    rows = [
        posted("a", FEBRUARY),
        posted("b", FEBRUARY),
        posted("c", "2024-02-29 23:59:59"),
        posted("d", None),
    ]
    result = collect_by_key(
        run("month_coverage_calendar", *rows),
        "year_month",
        "day_count",
        "row_count",
        "empty_days",
    )
    assert (len(result), result["2024_02"], result["2024_12"]) == (
        12,
        (29, 3, 27),
        (31, 0, 31),
    )


def test_arrival_delays(run):
    arrivals = [
        "13:00:00",
        "13:00:00.001",
        "2024-03-12 12:00:00",
        "2024-04-02 00:00:00",
    ]
    rows = [posted(arrival, NOON, landed_at=at(arrival)) for arrival in arrivals]
    assert collect_sorted(run("arrival_delays", *rows, posted("timeless", None))) == [
        ("2024_03", 4, 1, 2, 3, 1, 2)
    ]


def test_currency_derivation(run):
    currencies = make_records(
        schemas.COUNTRY_CURRENCY,
        ("Uk", "gbp "),
        ("Uk", "gbp "),
        ("Usa", "XUS"),
        (" USA", "usd"),
    )
    cases = [
        ("uk ", " gbp"),
        ("UK", None),
        ("usa", "XUS"),
        (None, "GBP"),
        ("N/A", "eur"),
    ]
    rows = [
        posted(str(n), None, country=country, currency=code)
        for n, (country, code) in enumerate(cases)
    ]
    assert collect_sorted(
        run("currency_derivation", *rows, country_currencies=currencies)
    ) == [
        ("1", "UK", None, "GBP", True),
        ("2", "usa", "XUS", "USD", True),
        ("3", None, "GBP", "EUR", False),
    ]


def test_monthly_drift_report(run):
    countries = [
        (JANUARY, "UK"),
        (JANUARY, " uk"),
        (FEBRUARY, "USA"),
        (APRIL, "UK"),
        (APRIL, None),
    ]
    result = run(
        "monthly_drift_report",
        *[posted(str(n), time, country=c) for n, (time, c) in enumerate(countries)],
    )
    february_psi = (1 / 4 - 5 / 6) * math.log(1 / 4 / (5 / 6)) + (
        3 / 4 - 1 / 6
    ) * math.log(3 / 4 / (1 / 6))
    april_psi = sum(
        (p - q) * math.log(p / q)
        for p, q in [(3 / 7, 5 / 9), (1 / 7, 3 / 9), (3 / 7, 1 / 9)]
    )
    assert result.count() == 18
    assert collect_sorted(result.filter("feature = 'country'")) == [
        ("2024_02", "country", 1, 2, 2, 1, pytest.approx(february_psi)),
        ("2024_04", "country", 2, 3, 3, 1, pytest.approx(april_psi)),
    ]


def test_neighbour_gaps(run):
    result = run(
        "neighbour_gaps",
        posted("b", "10:00:00.900", account_number=None, status="declined"),
        posted("a", "10:00:30.100", account_number=None, status=None),
        posted("c", "10:00:30.100", account_number=None),
        posted("next month", APRIL, account_number=None),
    )
    assert collect_by_key(
        result,
        "transaction_id",
        "prev_status",
        "prev_gap_minutes",
        "next_status",
        "next_gap_minutes",
    ) == {
        "b": (None, None, None, 0.5),
        "a": ("DECLINED", 0.5, "COMPLETED", 0.0),
        "c": (None, 0.0, None, None),
        "next month": (None, None, None, None),
    }


def test_rule_overlap(run):
    pairs = {
        (a, b): tuple(rest)
        for a, b, *rest in collect_sorted(run("rule_overlap", *ALERTS))
    }
    assert len(pairs) == 36
    assert pairs["high_amount", "international_decline"] == (4, 2, 1, 0.2)
    assert pairs["foreign_activity", "high_amount"] == (1, 4, 0, 0.0)
    assert pairs["back_to_back", "night_high"] == (0, 0, 0, None)


def test_rule_precision_recall(run):
    reviews = make_reviews(a=True, b=True, c=False, d=None, g=True, timeless=True)
    metrics = {
        row[0]: row[1:]
        for row in collect_sorted(
            run("rule_precision_recall", *ALERTS, fraud_reviews=reviews)
        )
    }
    assert len(metrics) == 10
    assert metrics["high_amount"] == (1, 1, 2, 1 / 2, 1 / 3)
    assert metrics["any_fraud"] == (2, 1, 1, 2 / 3, 2 / 3)
    assert metrics["night_high"] == (0, 0, 3, None, 0.0)


def test_threshold_sweep(run):
    rows = [
        posted(time, time, status="DECLINED")
        for time in ("10:00:00", "10:05:00.999", "10:10:01", "14:00:00")
    ]
    result = {
        tuple(row[:3]): row[3:] for row in collect_sorted(run("threshold_sweep", *rows))
    }
    assert len(result) == 48
    assert [
        result["repeated_declines", *setting]
        for setting in [(5, 2), (10, 2), (10, 3), (45, 3)]
    ] == [
        (1, 1, 0.25),
        (2, 1, 0.5),
        (0, 0, 0.0),
        (1, 1, 0.25),
    ]


def test_month_boundary_misses(run):
    result = run(
        "month_boundary_misses",
        posted("a", "2024-03-31 23:55:00", status="DECLINED"),
        posted("b", "2024-04-01 00:05:00", country="USA"),
        posted("c", APRIL),
    )
    assert [row[:1] + row[3:] for row in collect_sorted(result)] == [
        ("a", "", "", "", "back_to_back"),
        ("b", "", "foreign_activity", "impossible_travel", "back_to_back"),
    ]


def test_card_block_backtest(run):
    result = run(
        "card_block_backtest",
        posted("a", NOON),
        posted("b", NOON, amount=2000.0),
        posted("c", NOON, amount=1.0),
        posted("declined", "15:00:00", status="DECLINED"),
        posted("deposit", "18:00:00", txn_type="Deposit"),
        posted("unreviewed", "20:00:00", amount=4.0, status="completed"),
        posted("covered", "2024-03-06 12:00:00", amount=3000.0),
        posted("next", "2024-03-06 12:00:00.001", amount=2000.0),
        fraud_reviews=make_reviews(a=True, b=True, c=False, covered=True),
    )
    assert [row[:1] + row[4:] for row in collect_sorted(result)] == [
        ("b", 3, 3000.0, 1.0, 4.0),
        ("next", 0, 0.0, 0.0, 0.0),
    ]


def test_year_of_continuous_alerts_triggers_card_block_every_fourth_alert(run):
    rows = [
        posted(f"{n:04d}", str(at(JANUARY) + timedelta(hours=7 * n)), amount=2000.0)
        for n in range(1200)
    ]
    blocked_counts = collect_by_key(
        run("card_block_backtest", *rows), "trigger_id", "stopped_rows"
    )
    assert blocked_counts == {f"{n:04d}": 3 for n in range(0, 1200, 4)}


def test_label_totals_and_flag_rate_report(run):
    assert collect_sorted(run("label_totals", *ALERTS)) == [
        ("2024_02", "high_amount", "", 1, 1, 4000.0),
        ("2024_03", "", "", 1, 1, 10.0),
        ("2024_03", "", "foreign_activity", 1, 1, 10.0),
        ("2024_03", "high_amount", "", 3, 3, 7500.0),
        ("2024_03", "international_decline", "", 1, 1, 0.0),
    ]
    assert collect_sorted(
        run("flag_rate_report", *ALERTS).filter("year_month = 'ALL'").drop("year_month")
    ) == [
        ("fraud", "high_amount", 4, 7, 4 / 7, 11500.0),
        ("fraud", "international_decline", 1, 7, 1 / 7, 0.0),
        ("fraud", "none", 2, 7, 2 / 7, 20.0),
        ("monitor", "foreign_activity", 1, 7, 1 / 7, 10.0),
        ("monitor", "none", 6, 7, 6 / 7, 11510.0),
    ]


def test_fraud_exposure_cube(run):
    assert collect_sorted(
        run("fraud_exposure_cube", *ALERTS)
        .filter("total_level >= 5")
        .drop("year_month")
    ) == [
        (5, "N/A", "ALL", 1, 0, 1, 0, 0.0),
        (5, "UK", "ALL", 4, 3, 0, 2, 9000.0),
        (5, "USA", "ALL", 2, 2, 0, 2, 2500.0),
        (6, "ALL", "N/A", 1, 1, 0, 1, 0.0),
        (6, "ALL", "POS", 6, 4, 1, 2, 11500.0),
        (7, "ALL", "ALL", 7, 5, 1, 2, 11500.0),
    ]


def test_merchant_fraud_rates(run):
    assert collect_sorted(run("merchant_fraud_rates", *ALERTS)) == [
        ("corner shop", 6, 3, 4, 11500.0, 4 / 6, pytest.approx(4 / 6 * 7 / 5)),
        ("n/a", 1, 1, 1, 0.0, 1.0, pytest.approx(7 / 5)),
    ]


def test_account_risk_ranking(run):
    other_alerts = [
        posted(f"rival {n}", FEBRUARY, account_number=-n, amount=2000.0)
        for n in range(1, 23)
    ]
    ranking = run("account_risk_ranking", *ALERTS, *other_alerts)
    assert collect_sorted(
        ranking.filter("year_month = '2024_02'"), "risk_rank", "account_number"
    ) == [(rank, rank - 23) for rank in range(1, 21)]
    assert collect_sorted(
        ranking.filter("year_month = '2024_03'").drop("year_month")
    ) == [
        (1, 1, 3, 0, 5000.0, "high_amount", None),
        (2, 2, 1, 0, 2500.0, "high_amount", 23),
    ]


def test_alert_cases(run):
    assert collect_by_key(
        run("alert_cases", *ALERTS),
        "case_id",
        "alert_count",
        "amount_sum",
        "alert_types",
    ) == {
        "a": (2, 2000.0, "high_amount,international_decline"),
        "c": (1, 3000.0, "high_amount"),
        "d": (1, 2500.0, "high_amount"),
        "e": (1, 4000.0, "high_amount"),
    }


def test_review_backlog(run):
    assert collect_sorted(
        run(
            "review_backlog",
            *ALERTS,
            fraud_reviews=make_reviews(a=True, b=False, c=None, g=True),
        )
    ) == [
        ("2024_02", "high_amount", 1, 0, 0, 0, 1, 4000.0),
        ("2024_03", "high_amount", 3, 1, 0, 1, 1, 5500.0),
        ("2024_03", "international_decline", 1, 0, 1, 0, 0, 0.0),
    ]


def test_spend_location_mix(run):
    result = run(
        "spend_location_mix",
        posted("home", NOON, country=" uk", txn_location="NORTHTOWN "),
        posted("away", NOON, account_number=3, amount=None),
        posted("abroad", NOON, country="N/A"),
        posted("no home", NOON, account_number=2),
        posted("no country", NOON, country=None),
    )
    assert collect_by_key(result, "spend_class", "amount_sum", "txn_share") == {
        "HOME": (10.0, 0.2),
        "OTHER_UK": (0.0, 0.2),
        "FOREIGN": (10.0, 0.2),
        "UNKNOWN": (20.0, 0.4),
    }


def test_common_point_of_purchase(run):
    result = run(
        "common_point_of_purchase",
        posted("too early", "2024-02-04 11:59:59.999", merchant_name="Kiosk"),
        posted("on the limit", "2024-02-04 12:00:00"),
        posted("refused", FEBRUARY, merchant_name="Kiosk", status="DECLINED"),
        posted("first", NOON, merchant_name="Kiosk"),
        posted("second", APRIL),
        posted("unharmed", APRIL, account_number=2),
        fraud_reviews=make_reviews(first=True, second=True, unharmed=False),
    )
    assert collect_sorted(result) == [("corner shop", 1, 2, 0.5)]
