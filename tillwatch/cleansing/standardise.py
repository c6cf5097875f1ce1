"""Cleansing rules for standardising, deduplicating and rejecting raw rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    lit,
    map_from_arrays,
    struct,
    trim,
    try_element_at,
    upper,
    when,
)

from tillwatch import schemas
from tillwatch.functions.money import round_money
from tillwatch.functions.text import MISSING_MARKER, trim_or_missing, title_case
from tillwatch.functions.times import calendar_columns, parse_feed_time
from tillwatch.functions.transactions import has_time
from tillwatch.operators.dedup import get_duplicates, keep_first
from tillwatch.operators.joins import lookup_join
from tillwatch.session import checkpoint

# Display names of the spending categories used in reports.
CATEGORIES = (
    "Groceries",
    "Food",
    "Travel",
    "Fuel",
    "Pharmacy",
    "Digital",
    "Entertainment",
    "Shopping",
    "Electronics",
    "Clothing",
    "Salary",
    "Bills",
    "Cash Withdrawal",
)
OTHER_CATEGORY = "Other"

NAME_COLUMNS = ("txn_type", "merchant_name", "txn_location")
CODE_COLUMNS = ("status", "transaction_mode", "channel", "country", "currency")

# Deduplication keeps the first row per id, ordered by these columns descending with nulls last.
DEDUP_ORDER_COLUMNS = (
    "txn_time",
    *(name for name in schemas.RAW.names if name not in ("transaction_id", "txn_time")),
)

BAD_TIME = "bad_time"
DUPLICATE = "duplicate"


def standardise_category(category: Column) -> Column:
    """Map a known category or N/A to its display name, ignoring case, and anything else to Other."""
    known_categories = [*CATEGORIES, MISSING_MARKER]
    display_names = map_from_arrays(
        lit([name.upper() for name in known_categories]), lit(known_categories)
    )
    return coalesce(try_element_at(display_names, upper(category)), lit(OTHER_CATEGORY))


def blanks_as_missing(raw: DataFrame) -> DataFrame:
    """Replace blank strings with null. Optionally run before cleansing so blanks become N/A instead of staying empty."""
    string_columns = schemas.get_columns_of_type(raw.schema, schemas.STRING)
    return raw.withColumns(
        {name: when(trim(name) != "", col(name)) for name in string_columns}
    )


def standardise(raw: DataFrame) -> DataFrame:
    """Standardise the values in ``raw``. No rows are dropped; invalid timestamps become null."""
    return raw.withColumns(
        {
            "transaction_id": trim_or_missing("transaction_id"),
            "txn_time": parse_feed_time("txn_time"),
            "category": standardise_category(trim_or_missing("category")),
            **{name: title_case(trim_or_missing(name)) for name in NAME_COLUMNS},
            **{name: upper(trim_or_missing(name)) for name in CODE_COLUMNS},
            **{
                name: round_money(name)
                for name in schemas.get_columns_of_type(schemas.RAW, schemas.DOUBLE)
            },
        }
    )


def cleanse(raw: DataFrame) -> DataFrame:
    """Build the cleansed layer: standardise, keep the latest row per id, and drop rows with invalid timestamps.

    Rows without an id share the id N/A. Assign surrogate ids first to avoid treating them as duplicates.
    """
    # Null timestamps sort last and never displace a valid row, so it is safe to filter them after deduplication.
    latest = keep_first(
        standardise(raw.selectExpr(*schemas.RAW.names)),
        ["transaction_id"],
        _latest_first(),
    )
    return latest.filter(has_time()).withColumns(calendar_columns("txn_time"))


def bad_time_rows(raw: DataFrame) -> DataFrame:
    """Return the unmodified raw rows with missing or invalid timestamps, plus a ``reason`` column."""
    return raw.filter(parse_feed_time("txn_time").isNull()).withColumn(
        "reason", lit(BAD_TIME)
    )


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """Return the unmodified raw rows dropped as duplicates, plus a ``reason`` column.

    Ids are counted first, so that only the few rows with a duplicate id are standardised and ranked.
    """
    valid_rows = raw.filter(parse_feed_time("txn_time").isNotNull()).withColumn(
        "_id", trim_or_missing("transaction_id")
    )
    duplicate_ids = checkpoint(
        valid_rows.groupBy("_id").count().filter(col("count") > 1).select("_id")
    )
    candidates = standardise(
        lookup_join(valid_rows, duplicate_ids, ["_id"], "left_semi").withColumn(
            "_raw", struct(*raw.columns)
        )
    )
    duplicates = get_duplicates(
        candidates, ["transaction_id"], [*_latest_first(), "_raw"]
    )
    return duplicates.select("_raw.*", lit(DUPLICATE).alias("reason"))


def find_rejected_rows(raw: DataFrame) -> DataFrame:
    """Return every raw row that :func:`cleanse` drops."""
    return bad_time_rows(raw).unionByName(duplicate_rows(raw))


def summarise_rejects(rejected: DataFrame) -> DataFrame:
    """Summarise rejected rows with their cleansed id and amount, and the raw timestamp string where parsing failed."""
    return standardise(
        rejected.withColumn(
            "raw_time", when(col("reason") == BAD_TIME, col("txn_time"))
        )
    ).select(
        "transaction_id", "account_number", "amount", "reason", "raw_time", "txn_time"
    )


def _latest_first() -> list[Column]:
    return [desc_nulls_last(name) for name in DEDUP_ORDER_COLUMNS]
