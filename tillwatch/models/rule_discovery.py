"""Learn short, interpretable rules for confirmed fraud that the nine existing rules miss.

A candidate is a conjunction of a few signals. Rules are selected greedily, each on the reviewed transactions
that match neither an existing rule nor a previously selected one (sequential covering). Transactions are
scanned once and aggregated to counts per signal bitmask; every candidate is then evaluated on those counts.
"""

from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    explode,
    expr,
    lit,
    sqrt,
    try_divide,
    when,
)

from tillwatch.functions.money import sum_or_zero
from tillwatch.models.signals import DEFAULT_CUTOFF, SIGNALS, signal, start_of_day
from tillwatch.rules.tuning import get_closed_reviews, add_matched_rules
from tillwatch.session import checkpoint


def discover_rules(
    transactions: DataFrame,
    reviews: DataFrame,
    cutoff: date = DEFAULT_CUTOFF,
    max_rules: int = 5,
    max_conditions: int = 3,
    min_precision: float = 0.3,
    min_frauds: int = 3,
) -> DataFrame:
    """Learn up to ``max_rules`` rules from reviewed transactions before ``cutoff``, and test them on later ones.

    ``rule_text`` is a SQL predicate over a transaction and its context columns. All metrics count only transactions
    that match no existing or previously selected rule: ``new_alerts`` is the added alert volume over the full
    dataset, and ``test_recall`` is the fraction of missed frauds in the test period that the rule detects.
    """
    patterns = checkpoint(_count_unmatched_patterns(transactions, reviews, cutoff))
    candidates = [
        sum(1 << bit for bit in bits)
        for size in range(1, max_conditions + 1)
        for bits in combinations(range(len(SIGNALS)), size)
    ]
    rules: list[int] = []
    while len(rules) < max_rules:
        uncovered = patterns.filter(
            _first_matching_rule(rules).isNull() & (col("train_reviewed") > 0)
        )
        best = _select_best_candidate(uncovered, candidates, min_precision, min_frauds)
        if best is None:
            break
        rules.append(best)
    return _build_rule_report(patterns, rules)


def _count_unmatched_patterns(
    transactions: DataFrame, reviews: DataFrame, cutoff: date
) -> DataFrame:
    """Count transactions that match no existing rule, grouped by ``pattern``, a bitmask with one bit per signal."""
    pattern = sum(
        signal(predicate).cast("long") * (1 << bit)
        for bit, predicate in enumerate(SIGNALS)
    )
    is_train = col("txn_time") < start_of_day(cutoff)
    is_fraud = col("confirmed_fraud")
    return (
        add_matched_rules(transactions)
        .filter(F.size("matched") == 0)
        .select("transaction_id", "txn_time", pattern.alias("pattern"))
        .join(get_closed_reviews(reviews), "transaction_id", "left")
        .groupBy("pattern")
        .agg(
            count("*").alias("new_alerts"),
            count_if(is_train & is_fraud.isNotNull()).alias("train_reviewed"),
            count_if(is_train & is_fraud).alias("train_frauds"),
            count_if(~is_train & is_fraud.isNotNull()).alias("test_reviewed"),
            count_if(~is_train & is_fraud).alias("test_frauds"),
        )
    )


def _select_best_candidate(
    patterns: DataFrame, candidates: list[int], min_precision: float, min_frauds: int
) -> int | None:
    """Return the candidate with the most frauds in excess of those needed to reach ``min_precision``.

    Each condition incurs a penalty of half a standard deviation of that excess, which favours shorter rules.
    """
    frauds = col("train_frauds")
    reviewed = col("train_reviewed")
    stddev = sqrt(reviewed * min_precision * (1 - min_precision))
    gain = frauds - min_precision * reviewed - bit_count("rule") * stddev / 2
    best = (
        patterns.withColumn(
            "rule",
            explode(expr(f"array({', '.join(f'{rule}L' for rule in candidates)})")),
        )
        .filter(_matches_rule(col("rule")))
        .groupBy("rule")
        .agg(
            F.sum("train_frauds").alias("train_frauds"),
            F.sum("train_reviewed").alias("train_reviewed"),
        )
        .filter((frauds >= min_frauds) & (gain > 0))
        .orderBy(gain.desc(), "rule")
        .first()
    )
    return best and best.rule


def _build_rule_report(patterns: DataFrame, rules: list[int]) -> DataFrame:
    rule_texts = [
        " AND ".join(
            predicate for bit, predicate in enumerate(SIGNALS) if rule >> bit & 1
        )
        for rule in rules
    ]
    count_columns = [name for name in patterns.columns if name != "pattern"]
    return (
        patterns.groupBy(_first_matching_rule(rules).alias("rule_no"))
        .agg(*[sum_or_zero(name).alias(name) for name in count_columns])
        .filter(col("rule_no").isNotNull())
        .select(
            "rule_no",
            element_at(lit(rule_texts).cast("array<string>"), col("rule_no")).alias(
                "rule_text"
            ),
            *count_columns,
            (col("train_frauds") / col("train_reviewed")).alias("train_precision"),
            try_divide("test_frauds", "test_reviewed").alias("test_precision"),
            try_divide(
                "test_frauds", patterns.agg(F.sum("test_frauds")).scalar()
            ).alias("test_recall"),
        )
    )


def _matches_rule(rule_mask: Column | int) -> Column:
    return col("pattern").bitwiseAND(rule_mask) == rule_mask


def _first_matching_rule(rules: list[int]) -> Column:
    rule_numbers = [
        when(_matches_rule(rule), rule_no)
        for rule_no, rule in enumerate(rules, start=1)
    ]
    return coalesce(*rule_numbers, lit(None).cast("int"))
