"""Definitions, thresholds and priorities of the nine fraud and monitoring rules.

Rules are predicates over a transaction's row-level flags (see :func:`add_rule_flags`) and context columns (see
:mod:`tillwatch.rules.context`). A comparison with null is never true, so a missing value never raises an alert.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, hour, lit, when

from tillwatch.functions.columns import any_true
from tillwatch.functions.times import MINUTE
from tillwatch.functions.transactions import (
    DEPOSIT,
    HOME_COUNTRY,
    is_completed,
    is_declined,
    is_foreign,
    is_type,
)

# A transaction is labelled with the first matching rule in each list.
FRAUD_PRIORITY = (
    "repeated_declines",
    "foreign_burst",
    "high_amount",
    "international_decline",
    "impossible_travel",
)
MONITOR_PRIORITY = (
    "back_to_back",
    "night_high",
    "high_velocity",
    "impossible_travel",
    "foreign_activity",
)
RULE_NAMES = tuple(dict.fromkeys(FRAUD_PRIORITY + MONITOR_PRIORITY))


@dataclass(frozen=True)
class Thresholds:
    """Configurable rule parameters. All thresholds and window bounds are inclusive."""

    home_country: str = HOME_COUNTRY
    decline_minutes: int = 10
    decline_count: int = 3
    foreign_minutes: int = 45
    foreign_count: int = 2
    high_amount: float = 2000.0
    travel_minutes: int = 30
    retry_minutes: int = 10
    night_last_hour: int = 5
    night_amount: float = 1000.0
    velocity_minutes: int = 5
    velocity_min_count: int = 4
    velocity_max_count: int = 7

    def __post_init__(self) -> None:
        negative_fields = [
            name
            for name, value in vars(self).items()
            if name.endswith("_minutes") and value < 0
        ]
        if negative_fields:
            raise ValueError(
                f"A span cannot be negative: {', '.join(negative_fields)}."
            )

    @property
    def seconds_back(self) -> int:
        """Maximum lookback across all rules, in seconds."""
        count_windows = (
            self.decline_minutes,
            self.foreign_minutes,
            self.velocity_minutes,
        )
        return MINUTE * max(*count_windows, self.travel_minutes, self.retry_minutes)

    @property
    def seconds_ahead(self) -> int:
        """Maximum lookahead across all rules, in seconds."""
        return MINUTE * self.retry_minutes


DEFAULT_THRESHOLDS = Thresholds()


@dataclass(frozen=True)
class Rule:
    """A match predicate with optional numeric evidence to show to analysts."""

    matches: Column
    evidence: Column | None = None


@dataclass(frozen=True)
class RollingCountRule:
    """A rule on the number of an account's rows that satisfy ``counted`` in a trailing window of ``seconds``."""

    count_column: str
    counted: Column
    seconds: int
    applies: Column
    min_count: int
    max_count: int | None = None

    def matches(self, count: Column, min_count: Column | int) -> Column:
        """Return the match predicate for the given rolling ``count`` and ``min_count`` threshold."""
        meets_minimum = self.applies & (count >= min_count)
        return (
            meets_minimum
            if self.max_count is None
            else meets_minimum & (count <= self.max_count)
        )


def add_rule_flags(
    transactions: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add the status and country flags used by the rules, so each comparison is evaluated once. Nulls propagate."""
    foreign = is_foreign(thresholds.home_country)
    return transactions.withColumns(
        {
            "is_declined": is_declined(),
            "is_completed": is_completed(),
            "is_foreign": foreign,
        }
    )


def build_rolling_count_rules(
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> dict[str, RollingCountRule]:
    """Build the rules that count an account's transactions over a trailing window."""
    declined = col("is_declined")
    foreign = col("is_foreign")
    return {
        "repeated_declines": RollingCountRule(
            count_column="recent_declines",
            counted=declined,
            seconds=thresholds.decline_minutes * MINUTE,
            applies=declined,
            min_count=thresholds.decline_count,
        ),
        "foreign_burst": RollingCountRule(
            count_column="recent_foreign",
            counted=foreign,
            seconds=thresholds.foreign_minutes * MINUTE,
            applies=foreign,
            min_count=thresholds.foreign_count,
        ),
        "high_velocity": RollingCountRule(
            count_column="recent_txns",
            counted=lit(True),
            seconds=thresholds.velocity_minutes * MINUTE,
            applies=~is_type(DEPOSIT),
            min_count=thresholds.velocity_min_count,
            max_count=thresholds.velocity_max_count,
        ),
    }


def build_stateless_rules(
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> dict[str, Rule]:
    """Build the rules that depend only on the current transaction."""
    amount = col("amount")
    is_night = hour("txn_time") <= thresholds.night_last_hour
    return {
        "high_amount": Rule(amount >= thresholds.high_amount, amount),
        "international_decline": Rule(col("is_foreign") & col("is_declined")),
        "night_high": Rule(is_night & (amount >= thresholds.night_amount), amount),
    }


def build_adjacent_row_rules(
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> dict[str, Rule]:
    """Build the rules that compare a transaction with the previous or next one."""
    prev_gap = col("prev_gap_seconds")
    next_gap = col("next_gap_seconds")
    retry_seconds = thresholds.retry_minutes * MINUTE
    is_retried_decline = (
        col("is_declined") & col("next_completed") & (next_gap <= retry_seconds)
    )
    is_retry = col("is_completed") & col("prev_declined") & (prev_gap <= retry_seconds)
    is_domestic_to_foreign = col("is_foreign") & ~col("prev_foreign")
    return {
        "impossible_travel": Rule(
            is_domestic_to_foreign & (prev_gap <= thresholds.travel_minutes * MINUTE),
            prev_gap,
        ),
        "back_to_back": Rule(
            is_retried_decline | is_retry, when(is_retry, prev_gap).otherwise(next_gap)
        ),
    }


def build_all_rules(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> dict[str, Rule]:
    """Build all nine rules, keyed by name."""
    rules = {
        **build_stateless_rules(thresholds),
        **build_adjacent_row_rules(thresholds),
    }
    for name, rule in build_rolling_count_rules(thresholds).items():
        count = col(rule.count_column)
        rules[name] = Rule(rule.matches(count, rule.min_count), count)
    is_fraud = any_true(rules[name].matches for name in FRAUD_PRIORITY)
    rules["foreign_activity"] = Rule(col("is_foreign") & ~is_fraud)
    return {name: rules[name] for name in RULE_NAMES}
