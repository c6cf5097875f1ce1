"""Value-level tests for the cleansing rules. The corrupted text is synthetic test data."""

import re
from datetime import date

import pytest

from tests.support.results import (
    collect_by_key,
    connect_duckdb,
    sort_rows,
    collect_sorted,
)
from tests.support.rows import at, posted, make_posted_df, raw, make_raw_df, settings
from tillwatch import schemas
from tillwatch.cleansing import queries
from tillwatch.cleansing.feed_format import render_as_feed
from tillwatch.cleansing.standardise import (
    blanks_as_missing,
    cleanse,
    find_rejected_rows,
    standardise,
)
from tillwatch.cleansing.surrogates import (
    IDENTITY_COLUMNS,
    assign_surrogate_ids,
    id_collisions,
    with_surrogate_ids,
)


def standardise_values(spark, column, values):
    raw_df = make_raw_df(
        spark, *[raw(f"{i:02d}", **{column: value}) for i, value in enumerate(values)]
    )
    return dict(
        zip(
            values,
            collect_by_key(standardise(raw_df), "transaction_id", column).values(),
            strict=True,
        )
    )


@pytest.mark.parametrize(
    ("column", "expected"),
    [
        (
            "country",
            {
                " ab ": "AB",
                None: "N/A",
                "   ": "",
                "n/a": "N/A",
                "île": "ÎLE",
                "uk\t": "UK\t",
                "\xa0uk": "\xa0UK",
            },
        ),
        (
            "merchant_name",
            {
                "BIG ATM": "Big Atm",
                "McBurger": "Mcburger",
                "ǆEP ანა ΟΔΟΣ İZ": "Ǆep Ანა Οδος İz",
                "N/A": "N/A",
                "n/a": "N/a",
                None: "N/A",
                "éCLAIR  on-SEA": "Éclair  On-sea",
                '"QUOTED"\tNAME': '"quoted"\tname',
            },
        ),
        (
            "category",
            {
                "CASH WITHDRAWAL": "Cash Withdrawal",
                "Food ": "Food",
                "crypto": "Other",
                " ": "Other",
                None: "N/A",
                "n/a": "N/A",
            },
        ),
        (
            "amount",
            {
                2.675: 2.68,
                0.125: 0.13,
                -0.125: -0.13,
                1.004999: 1.0,
                1e300: 1e300,
                None: None,
            },
        ),
        (
            "txn_time",
            {
                "2024-01-05 12:00:00": at("2024-01-05 12:00:00"),
                " 2024-01-05T12:00:00.250Z ": at("2024-01-05 12:00:00.250"),
                "2024-02-29 23:59:59": at("2024-02-29 23:59:59"),
                **dict.fromkeys(
                    [
                        None,
                        "",
                        "junk",
                        "2024-01-05",
                        "2023-02-29 10:00:00",
                        "2024-01-05 12:00:60",
                    ]
                ),
                **dict.fromkeys(
                    [
                        "2024-01-05 12:00:00Z",
                        "2024-01-05T12:00:00.25Z",
                        "0000-01-01 00:00:00",
                        "2024-01-05 12:00:00\t",
                    ]
                ),
            },
        ),
    ],
)
def test_standardises_column_values(spark, column, expected):
    assert standardise_values(spark, column, list(expected)) == expected


def test_blank_strings_can_be_treated_as_missing(spark):
    df = blanks_as_missing(
        make_raw_df(spark, raw("a", category=" ", country="", channel=" web"))
    )
    assert collect_sorted(cleanse(df), "category", "country", "channel") == [
        ("N/A", "N/A", "WEB")
    ]


def test_keeps_latest_record_per_id_and_reports_rejection_reasons(spark):
    raw_df = make_raw_df(
        spark,
        raw("later", "2024-04-01 09:00:00", amount=1.0),
        raw(" later ", "2024-03-01 09:00:00", amount=2.0),
        raw("later", "junk", amount=3.0),
        raw("LATER", amount=4.0),
        raw("tie", amount=None),
        raw("tie", amount=-5.0),
        *[raw("copy", amount=6.0)] * 3,
        raw(None, amount=7.0),
        raw("N/A", amount=8.0),
        raw("timeless", None, amount=9.0),
    ).repartition(3)
    assert collect_by_key(cleanse(raw_df), "transaction_id", "amount") == {
        "later": 1.0,
        "LATER": 4.0,
        "tie": -5.0,
        "copy": 6.0,
        "N/A": 8.0,
    }
    assert collect_sorted(find_rejected_rows(raw_df), "reason", "amount") == sort_rows(
        [
            ("bad_time", 3.0),
            ("bad_time", 9.0),
            *[("duplicate", amount) for amount in (2.0, None, 6.0, 6.0, 7.0)],
        ]
    )


def test_calendar_columns_ignore_session_time_zone(spark):
    with settings(spark, {"spark.sql.session.timeZone": "Europe/London"}):
        dst_gap_df = cleanse(make_raw_df(spark, raw("a", "2024-03-31T01:30:00.250Z")))
        assert collect_sorted(dst_gap_df, "txn_date", "time_of_day", "year_month") == [
            (date(2024, 3, 31), "01:30:00", "2024_03")
        ]


def test_render_as_feed_round_trips_through_cleanse(spark):
    posted_df = make_posted_df(
        spark,
        posted("a", "10:00:00"),
        posted("b", "23:59:59", country="ÎLE", txn_location="N/A", amount=None),
    )
    assert collect_sorted(
        cleanse(render_as_feed(posted_df)), *schemas.RAW.names
    ) == collect_sorted(posted_df, *schemas.RAW.names)


def test_assigns_surrogate_id_to_each_transaction_without_id(spark, crowded_book):
    assigned_df = queries.surrogate_ids(spark, crowded_book)
    expected = connect_duckdb(crowded_book).sql(
        """SELECT account_number, txn_time, amount, merchant_name, count(*) FROM raw_transactions
           WHERE coalesce(trim(transaction_id, ' '), '') IN ('', 'N/A') GROUP BY ALL"""
    )
    assert collect_sorted(assigned_df, *IDENTITY_COLUMNS, "row_count") == sort_rows(
        expected.fetchall()
    )
    assert all(
        re.fullmatch("[0-9A-F]{12}", surrogate_id)
        for surrogate_id in collect_by_key(assigned_df, "surrogate_id", "row_count")
    )


def test_surrogate_id_depends_only_on_identity_columns(spark):
    identities = [
        {"merchant_name": None},
        {"merchant_name": ""},
        {"merchant_name": "null"},
        {"amount": 0.0},
    ]
    original_df = make_raw_df(
        spark, *[raw(None, **identity) for identity in identities]
    )
    redelivered_df = make_raw_df(
        spark,
        raw(" ", amount=-0.0),
        *[raw("N/A", status="x", **identity) for identity in identities[::-1]],
    )
    surrogate_ids = collect_sorted(assign_surrogate_ids(original_df), "surrogate_id")
    assert len(set(surrogate_ids)) == 4
    assert (
        collect_sorted(assign_surrogate_ids(redelivered_df), "surrogate_id")
        == surrogate_ids
    )
    assert (
        collect_sorted(cleanse(with_surrogate_ids(redelivered_df)), "transaction_id")
        == surrogate_ids
    )


def test_reports_surrogate_id_collisions(spark):
    assigned_df = spark.createDataFrame(
        [("TWICE",), ("TWICE",), ("TAKEN",), ("FREE",)], "surrogate_id string"
    )
    raw_df = make_raw_df(spark, raw(" TAKEN"), raw("OTHER"), raw("OTHER"))
    assert collect_sorted(id_collisions(assigned_df, raw_df)) == [
        ("TAKEN", 1, 1),
        ("TWICE", 2, 0),
    ]
