"""Builders for test rows and small DataFrames. All values are synthetic."""

from contextlib import contextmanager
from datetime import datetime

from tillwatch import schemas
from tillwatch.operators.literals import create_literal_table
from tillwatch.settings import BROADCAST_BYTES, SALTED_KEY_ROWS, SLICE_ROWS

DEFAULT_PAYMENT = {
    "account_number": 1,
    "txn_type": "Payment",
    "opening_balance": 100.0,
    "amount": 10.0,
    "closing_balance": 90.0,
    "status": "COMPLETED",
    "transaction_mode": "CHIP",
    "category": "Food",
    "channel": "POS",
    "merchant_name": "Corner Shop",
    "txn_location": "Northtown",
    "country": "UK",
    "currency": "GBP",
    "landed_at": datetime(2024, 4, 2),
}

# Force small inputs through the large-dataset code paths, in a time zone with daylight saving.
LARGE_SCALE_CONF = {
    SLICE_ROWS.key: "2",
    BROADCAST_BYTES.key: "0",
    SALTED_KEY_ROWS.key: "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    "spark.sql.session.timeZone": "America/New_York",
}


def at(text):
    """Parse an ISO timestamp, defaulting the date to 5 March 2024 if only a time of day is given."""
    return (
        None
        if text is None
        else datetime.fromisoformat(text if "-" in text else f"2024-03-05 {text}")
    )


def posted(transaction_id, time, **values):
    return {
        **DEFAULT_PAYMENT,
        "transaction_id": transaction_id,
        "txn_time": at(time),
        **values,
    }


def raw(transaction_id, time="2024-03-05 10:00:00", **values):
    return {
        **DEFAULT_PAYMENT,
        "transaction_id": transaction_id,
        "txn_time": time,
        **values,
    }


def amendment(amendment_id, transaction_id, time, is_void=False, **values):
    return {
        "amendment_id": amendment_id,
        "is_void": is_void,
        **posted(transaction_id, time, **values),
    }


def table(spark, schema, rows):
    """Create a DataFrame from rows given as tuples or dictionaries."""
    values = [
        [row[name] for name in schema.names] if isinstance(row, dict) else row
        for row in rows
    ]
    return create_literal_table(spark, values, schema)


def make_posted_df(spark, *rows):
    return table(spark, schemas.POSTED, rows)


def make_raw_df(spark, *rows):
    return table(spark, schemas.RAW_FEED, rows)


@contextmanager
def settings(spark, values):
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
