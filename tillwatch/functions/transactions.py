"""Business definitions shared by all jobs, such as transaction types and declined or foreign transactions."""

from pyspark.sql import Column
from pyspark.sql.functions import col, pmod, upper, xxhash64

from tillwatch.functions.text import match_key

HOME_COUNTRY = "UK"

COMPLETED = "COMPLETED"
DECLINED = "DECLINED"

DEPOSIT = "Deposit"
PAYMENT = "Payment"
TRANSFER = "Transfer"
WITHDRAWAL = "Withdrawal"
SPENDING_TYPES = (PAYMENT, WITHDRAWAL, TRANSFER)

# Amount range for card-testing fraud, and the minimum amount for a large payment.
SMALL_AMOUNT_RANGE = (1.0, 15.0)
LARGE_AMOUNT = 500.0

# Inclusive hour ranges for late-night and daytime activity.
NIGHT_HOURS = (0, 3)
DAY_HOURS = (7, 23)

# Sort order for an account's history. The ID breaks timestamp ties, so results do not depend on input order.
HISTORY_ORDER = ("txn_time", "transaction_id")

ACCOUNT_BUCKETS = 8


def is_declined() -> Column:
    """Check whether the status is DECLINED (case-insensitive)."""
    return upper("status") == DECLINED


def is_completed() -> Column:
    """Check whether the status is COMPLETED (case-insensitive)."""
    return upper("status") == COMPLETED


def is_foreign(home_country: str = HOME_COUNTRY) -> Column:
    """Check whether the country differs from ``home_country``. N/A counts as foreign; a null country yields null."""
    return upper("country") != home_country.upper()


def is_online() -> Column:
    """Check whether the transaction mode is ONLINE (case-insensitive)."""
    return upper("transaction_mode") == "ONLINE"


def is_type(*txn_types: str) -> Column:
    """Check whether the transaction type exactly matches one of ``txn_types``."""
    return col("txn_type").isin(*txn_types)


def has_time() -> Column:
    """Check whether the transaction timestamp is non-null."""
    return col("txn_time").isNotNull()


def has_account_and_time() -> Column:
    """Check whether both the account number and the transaction timestamp are non-null."""
    return col("account_number").isNotNull() & has_time()


def merchant_key() -> Column:
    """Return the normalised merchant name used as the join key between transactions and merchant lists."""
    return match_key("merchant_name")


def account_bucket() -> Column:
    """Return the hash bucket used to partition tables with one row per account."""
    return pmod(xxhash64("account_number"), ACCOUNT_BUCKETS).cast("string")
