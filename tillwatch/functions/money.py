"""Monetary arithmetic. Amounts are stored as doubles and converted to whole cents for calculations.

Cents are represented as integer-valued doubles. Sums are exact up to 90 trillion currency units, so they do
not depend on row order. Unlike 64-bit integers, doubles do not overflow on extreme amounts.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, when

from tillwatch.functions.columns import ColumnOrName, as_column


def round_money(amount: ColumnOrName) -> Column:
    """Round an amount's decimal representation to cents, half away from zero: 2.675 becomes 2.68."""
    # F.round converts via a string, so skip it in the common case of whole cents. Adding zero normalises -0.0.
    value = as_column(amount)
    return when(from_cents(cents(value)) == value, value + 0.0).otherwise(
        F.round(value, 2)
    )


def cents(amount: ColumnOrName) -> Column:
    """Convert an amount with at most two decimal places to whole cents."""
    return rint(as_column(amount) * 100)


def from_cents(amount: ColumnOrName) -> Column:
    """Convert whole cents to currency units."""
    return as_column(amount) / 100


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def money_sum(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum amounts exactly to the cent over the rows matching ``where``, returning 0 if there are none."""
    amount_cents = cents(amount)
    return from_cents(
        sum_or_zero(amount_cents if where is None else when(where, amount_cents))
    )
