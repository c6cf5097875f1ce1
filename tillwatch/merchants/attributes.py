"""Validation of transaction attributes against the values implied by type, merchant or country."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    struct,
    trim,
    upper,
    when,
)

from tillwatch.functions.columns import ColumnOrName
from tillwatch.functions.text import MISSING_MARKER
from tillwatch.functions.transactions import (
    HOME_COUNTRY,
    PAYMENT,
    TRANSFER,
    WITHDRAWAL,
    is_type,
)
from tillwatch.merchants.pools import with_rule

# Expected value of each attribute for withdrawals and transfers.
IMPLIED_BY_TYPE = {
    "category": {WITHDRAWAL: "Cash Withdrawal", TRANSFER: "Bills"},
    "channel": {WITHDRAWAL: "ATM", TRANSFER: "Web"},
    "transaction_mode": {WITHDRAWAL: "Cash", TRANSFER: "Online"},
}


def find_attribute_mismatches(transactions: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per transaction and ``attribute`` where ``found_value`` differs from ``expected_value``.

    In addition to the values implied by type, payments must match their merchant's mode and foreign transactions
    must have no city. Comparisons ignore case and surrounding spaces. Null, blank and N/A values are never flagged.
    """
    expected = {
        attribute: coalesce(
            *[
                when(is_type(txn_type), value)
                for txn_type, value in values_by_type.items()
            ]
        )
        for attribute, values_by_type in IMPLIED_BY_TYPE.items()
    }
    merchant_mode = when(is_type(PAYMENT), col("rule.transaction_mode"))
    expected["transaction_mode"] = merchant_mode.otherwise(expected["transaction_mode"])
    expected["txn_location"] = when(
        _normalise_text("country") != HOME_COUNTRY, MISSING_MARKER
    )

    def check_attribute(attribute: str, expected_value: Column) -> Column:
        is_mismatch = ~_normalise_text(attribute).isin(
            lit(""), lit(MISSING_MARKER), expected_value
        )
        found_value = col(attribute).alias("found_value")
        fields = (
            lit(attribute).alias("attribute"),
            "txn_type",
            found_value,
            expected_value.alias("expected_value"),
        )
        return when(is_mismatch, struct(*fields))

    checks = array(
        *[
            check_attribute(attribute, _normalise_text(value))
            for attribute, value in expected.items()
        ]
    )
    return (
        with_rule(transactions, rules)
        .select("transaction_id", inline(checks))
        .filter("attribute IS NOT NULL")
    )


def _normalise_text(text: ColumnOrName) -> Column:
    return upper(trim(text))
