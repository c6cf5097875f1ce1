"""Helpers for composing column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, col, lit, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def holds(condition: Column) -> Column:
    """Return ``condition`` with null coalesced to false."""
    return coalesce(condition, lit(False))


def one_if(condition: Column) -> Column:
    """Return 1 where ``condition`` is true, otherwise 0."""
    return when(condition, 1).otherwise(0)


def any_true(conditions: Iterable[Column]) -> Column:
    """Check whether at least one condition is true. The result is never null."""
    return holds(reduce(operator.or_, conditions))


def first_match(conditions: Mapping[str, Column], default: str) -> Column:
    """Return the name of the first true condition, or ``default`` if none is true."""
    (first_name, first_condition), *remaining = conditions.items()
    case_expr = when(first_condition, first_name)
    for name, condition in remaining:
        case_expr = case_expr.when(condition, name)
    return case_expr.otherwise(default)


def all_matches(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of all true conditions."""
    return array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )
