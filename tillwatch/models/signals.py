"""Boolean transaction features (signals) used for fraud scoring and rule discovery.

Each is a SQL predicate over a transaction and its context columns, so learned rules are readable and executable.
None uses data later than the transaction's own second, so all are available at transaction time.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit

from tillwatch.functions.transactions import HOME_COUNTRY
from tillwatch.schemas import TIMESTAMP_NTZ

# Train/test split: models are trained on transactions before this date and evaluated on the rest.
DEFAULT_CUTOFF = date(2024, 10, 1)

SIGNALS = (
    "txn_type = 'Payment'",
    "txn_type = 'Deposit'",
    "status = 'DECLINED'",
    f"country != '{HOME_COUNTRY}'",
    "upper(transaction_mode) = 'ONLINE'",
    "upper(channel) = 'MOBILE'",
    "coalesce(txn_location, 'N/A') = 'N/A'",
    "hour(txn_time) <= 5",
    "amount <= 15",
    "amount >= 200",
    "amount >= 500",
    "amount >= 2000",
    "amount > opening_balance",
    "recent_txns >= 2",
    "recent_txns >= 4",
    "recent_txns >= 8",
    "recent_declines >= 2",
    "recent_foreign >= 2",
    "prev_gap_seconds <= 60",
    "prev_gap_seconds <= 1800",
)


def signal(predicate: str) -> Column:
    """Return ``predicate`` as a boolean column, treating null as false."""
    return expr(f"({predicate}) IS TRUE")


def start_of_day(day: date) -> Column:
    """Return midnight at the start of ``day``, comparable with ``txn_time`` in any session time zone."""
    return lit(day.isoformat()).cast(TIMESTAMP_NTZ)
