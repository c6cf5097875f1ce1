"""Tests for ledger replay against a running balance, covering regular months and split high-volume months."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from hypothesis import given, strategies

from tests.support.results import collect_sorted
from tests.support.rows import posted, make_posted_df, settings, table
from tillwatch import schemas
from tillwatch.catalogue import load_query_sql
from tillwatch.ledger.balances import compute_balances_before
from tillwatch.ledger.replay import replay_external, replay_ledger
from tillwatch.sources.inputs import POSTED


def test_decline_leaves_balance_unchanged_and_balance_resets_each_month(spark):
    transactions_df = make_posted_df(
        spark,
        posted("a", "10:00:00", amount=30.0, status="DECLINED"),
        posted("b", "11:00:00", amount=90.0),
        posted("c", "11:00:00", amount=70.0, txn_type=None),
        posted("d", "12:00:00", amount=-0.1, txn_type="Deposit"),
        posted("e", "13:00:00", amount=-0.3),
        posted("f", "2024-04-01 00:00:00", amount=100.01),
        posted("no amount", "10:30:00", amount=None),
        posted("no account", "10:30:00", account_number=None),
    )
    replayed_df = replay_ledger(
        transactions_df, table(spark, schemas.ACCOUNT, [(1, 100.0, 1.0, None)])
    )
    assert collect_sorted(
        replayed_df, "transaction_id", "replay_status", "balance_after"
    ) == [
        ("a", "COMPLETED", 70.0),
        ("b", "DECLINED", 70.0),
        ("c", "COMPLETED", 0.0),
        ("d", "COMPLETED", -0.1),
        ("e", "COMPLETED", 0.2),
        ("f", "DECLINED", 100.0),
    ]


def test_external_replay_starts_each_month_from_first_non_null_opening_balance(spark):
    transactions_df = make_posted_df(
        spark,
        posted("a", "10:00:00", account_number=2, opening_balance=None, amount=30.0),
        posted("b", "11:00:00", account_number=2, opening_balance=50.0, amount=20.01),
        posted("c", "12:00:00", account_number=2, opening_balance=999.0, amount=20.0),
        posted(
            "d",
            "2024-04-01 00:00:00",
            account_number=2,
            opening_balance=None,
            txn_type="Deposit",
        ),
        posted("no amount", "09:00:00", account_number=2, amount=None),
        posted("no account", "10:00:00", account_number=None),
        posted("known", "10:00:00"),
    )
    replayed_df = replay_external(
        transactions_df, table(spark, schemas.ACCOUNT, [(1, 100.0, 1.0, None)])
    )
    assert collect_sorted(
        replayed_df,
        "transaction_id",
        "balance_before",
        "replay_status",
        "balance_after",
    ) == [
        ("a", 50.0, "COMPLETED", 20.0),
        ("b", 20.0, "DECLINED", 20.0),
        ("c", 20.0, "COMPLETED", 0.0),
        ("d", None, None, None),
    ]


@given(
    strategies.lists(
        strategies.lists(strategies.integers(-4, 9), min_size=1),
        min_size=1,
        max_size=20,
    )
)
def test_vectorised_balances_match_sequential_replay(groups):
    groups, expected = groups * 3, []
    for group in groups:
        balance = 10
        for amount in group:
            expected.append(balance)
            balance -= amount * (amount <= balance)
    start_offsets = np.cumsum([0, *map(len, groups[:-1])])
    amounts = np.concatenate(groups).astype(float)
    assert (
        compute_balances_before(
            start_offsets, np.full(len(groups), 10.0), amounts, -amounts
        ).tolist()
        == expected
    )


@pytest.mark.parametrize("deposit_share", [0.1, 0.5, 0.7])
def test_high_volume_month_matches_sequential_replay(spark, deposit_share):
    rng = random.Random(3)
    balance = 20_000
    rows = []
    expected = []
    for i in range(20_000):
        cents = rng.randint(-100, 9000)
        is_deposit = rng.random() < deposit_share
        txn_time = datetime(2024, 3, 1) + timedelta(minutes=i // 2)
        rows.append(
            posted(
                f"{i:05d}",
                str(txn_time),
                amount=cents / 100,
                txn_type="Deposit" if is_deposit else "Payment",
            )
        )
        balance += cents if is_deposit else -cents * (cents <= balance)
        expected.append((f"{i:05d}", balance / 100))
    accounts_df = table(spark, schemas.ACCOUNT, [(1, 200.0, 1.0, None)])
    replayed_df = replay_ledger(
        make_posted_df(spark, *rows), accounts_df, busy_rows=1000
    )
    assert collect_sorted(replayed_df, "transaction_id", "balance_after") == expected
