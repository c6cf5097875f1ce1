"""Tests for skew handling: a burst on one account is split across tasks and matches the single-task result."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, expr, lit, xxhash64

from tests.support.rows import DEFAULT_PAYMENT, settings
from tillwatch.operators.slices import SLICE_COLUMN
from tillwatch.patterns.card_testing import card_testing_bursts
from tillwatch.patterns.coverage import pattern_coverage
from tillwatch.patterns.retries import decline_retry_pairs
from tillwatch.rules.labels import with_labels
from tillwatch.session import checkpoint
from tillwatch.settings import SLICE_ROWS

NUM_ROWS = 120_000
JOBS = {
    "labels": with_labels,
    "card testing": card_testing_bursts,
    "retries": decline_retry_pairs,
    "coverage": lambda df: pattern_coverage(with_labels(df)),
}


def burst(spark, seconds):
    constant_columns = {
        name: lit(value)
        for name, value in (DEFAULT_PAYMENT | {"transaction_mode": "ONLINE"}).items()
    }
    sql_exprs = {
        "transaction_id": "hex(xxhash64(id))",
        "account_number": "1L",
        "txn_time": f"TIMESTAMP_NTZ '2024-03-05 10:03:00' + make_dt_interval(0, 0, 0, id * {seconds} / {NUM_ROWS})",
        "amount": "1 + pmod(xxhash64(id, 1), 1400) / 100",
        "status": "if(id % 3 = 0, 'DECLINED', 'COMPLETED')",
        "country": "if(id % 4 = 0, 'USA', 'UK')",
    }
    columns = constant_columns | {
        name: expr(sql_expr) for name, sql_expr in sql_exprs.items()
    }
    return checkpoint(spark.range(NUM_ROWS).withColumns(columns).drop("id"))


def checksum(df):
    return df.agg(count("*"), bit_xor(xxhash64(*df.columns))).first()


@pytest.mark.parametrize(
    ("job", "seconds"),
    [
        *[(job, seconds) for job in list(JOBS)[:3] for seconds in (0, 1, 20, 600)],
        ("coverage", 1),
    ],
)
def test_splits_burst_into_small_slices_without_changing_results(
    spark, monkeypatch, job, seconds
):
    burst_df = burst(spark, seconds)
    slice_size_dfs = []
    baseline = checksum(JOBS[job](burst_df))
    original_repartition = type(burst_df).repartition

    def repartition_spy(df, *keys):
        slice_size_dfs.extend(
            [df.groupBy(*keys).count()] if SLICE_COLUMN in keys else []
        )
        return original_repartition(df, *keys)

    monkeypatch.setattr(type(burst_df), "repartition", repartition_spy)
    with settings(spark, {SLICE_ROWS.key: "1000"}):
        assert checksum(JOBS[job](burst_df)) == baseline and baseline[0] > 0
    assert (
        max(sizes_df.agg(F.max("count")).first()[0] for sizes_df in slice_size_dfs)
        < NUM_ROWS / 30
    )
