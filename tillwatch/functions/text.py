"""String normalisation for missing values and name matching."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    initcap,
    left,
    length,
    lit,
    lower,
    octet_length,
    split,
    substr,
    transform,
    trim,
    upper,
    when,
)

from tillwatch.functions.columns import ColumnOrName, as_column

MISSING_MARKER = "N/A"

# Label for a rolled-up dimension in reports.
ALL = "ALL"


def fill_missing(text: ColumnOrName) -> Column:
    """Replace null with N/A."""
    return coalesce(text, lit(MISSING_MARKER))


def trim_or_missing(text: ColumnOrName) -> Column:
    """Trim surrounding spaces and replace null with N/A. Tabs and non-breaking spaces are preserved."""
    return fill_missing(trim(text))


def title_case(text: ColumnOrName) -> Column:
    """Convert each space-separated word to title case, leaving the N/A marker unchanged."""

    def capitalise(word: Column) -> Column:
        first_char = left(word, lit(1))
        return concat(
            upper(first_char), substr(lower(word), length(lower(first_char)) + 1)
        )

    # For non-ASCII characters, initcap's title case can differ from uppercase.
    is_ascii = octet_length(text) == length(text)
    capitalised = array_join(transform(split(text, " "), capitalise), " ")
    return (
        when(as_column(text) == MISSING_MARKER, MISSING_MARKER)
        .when(is_ascii, initcap(text))
        .otherwise(capitalised)
    )


def upper_or_missing(text: ColumnOrName) -> Column:
    """Uppercase a code such as channel or country for grouping, replacing null with N/A."""
    return fill_missing(upper(text))


def match_key(text: ColumnOrName) -> Column:
    """Trim and lowercase a name for matching. Accents are preserved."""
    return lower(trim(text))


def is_valid_name(key: ColumnOrName) -> Column:
    """Check whether a match key is neither empty nor the N/A marker. The result is null for a null key."""
    return ~as_column(key).isin("", MISSING_MARKER.lower())
