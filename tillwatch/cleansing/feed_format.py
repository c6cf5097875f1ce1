"""Convert typed transactions to the raw feed format so they can be replayed through the pipeline layers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lower

from tillwatch import schemas
from tillwatch.functions.text import MISSING_MARKER
from tillwatch.functions.times import format_feed_time

# The columns that the feed writes in lower case.
LOWER_CASE_COLUMNS = ("status", "channel", "country")


def render_as_feed(transactions: DataFrame) -> DataFrame:
    """Format timestamps as second-precision strings, replace N/A with null except in ids, and lowercase the feed's codes."""
    string_columns = schemas.get_columns_of_type(schemas.TRANSACTION, schemas.STRING)
    return (
        transactions.selectExpr(*schemas.RAW.names)
        .replace(
            MISSING_MARKER,
            None,
            [name for name in string_columns if name != "transaction_id"],
        )
        .withColumns(
            {
                "txn_time": format_feed_time("txn_time"),
                **{name: lower(name) for name in LOWER_CASE_COLUMNS},
            }
        )
    )
