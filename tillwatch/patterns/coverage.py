"""Measure rule coverage of each known fraud pattern.

Eight rules each target a pattern but label only part of it: count rules skip rows before their threshold is
reached, amount rules skip rows below their limit, and higher-priority rules override other labels.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    create_map,
    explode,
    hour,
    lit,
    try_divide,
)

from tillwatch import schemas
from tillwatch.functions.columns import all_matches
from tillwatch.functions.money import money_sum
from tillwatch.functions.transactions import (
    LARGE_AMOUNT,
    NIGHT_HOURS,
    PAYMENT,
    has_account_and_time,
    is_type,
)
from tillwatch.operators.bursts import find_burst_rows
from tillwatch.operators.literals import create_literal_table
from tillwatch.patterns import card_testing
from tillwatch.patterns.retries import decline_retry_pairs
from tillwatch.patterns.travel import find_travel_legs
from tillwatch.rules.rulebook import build_rolling_count_rules, build_stateless_rules
from tillwatch.session import checkpoint

# Rules that target a fraud pattern.
PATTERN_RULES = (
    "repeated_declines",
    "foreign_burst",
    "high_amount",
    "international_decline",
    "impossible_travel",
    "back_to_back",
    "night_high",
    "high_velocity",
)

# Minimum amount at which a night-time payment is considered suspicious.
NIGHT_PAYMENT_AMOUNT = 200.0


def pattern_coverage(labelled: DataFrame) -> DataFrame:
    """Count each pattern's rows: in total, labelled by its own rule, labelled only by another rule, and unlabelled.

    A pattern with no rows has zero counts and a null ``coverage``. ``labelled`` is scanned once.
    """
    has_own_label = col("rule_name").isin(col("fraud_type"), col("monitor_type"))
    is_alert = col("is_fraud") | col("need_monitor")
    pattern_counts = (
        select_pattern_rows(labelled)
        .groupBy("rule_name")
        .agg(
            count("*").alias("pattern_rows"),
            count_if(has_own_label).alias("own_label_rows"),
            count_if(is_alert & ~has_own_label).alias("other_label_rows"),
            count_if(~is_alert).alias("missed_rows"),
            money_sum("amount", ~is_alert).alias("missed_amount"),
        )
    )
    patterns = create_literal_table(
        labelled.sparkSession,
        zip(PATTERN_RULES),
        schemas.schema(rule_name=schemas.STRING),
    )
    coverage = try_divide(col("pattern_rows") - col("missed_rows"), col("pattern_rows"))
    return (
        patterns.join(broadcast(pattern_counts), "rule_name", "left")
        .fillna(0)
        .withColumn("coverage", coverage)
    )


def select_pattern_rows(labelled: DataFrame) -> DataFrame:
    """Return the id, amount and labels of every row matching a pattern, with the ``rule_name`` targeting that pattern."""
    amount = col("amount")
    rules = build_rolling_count_rules()
    is_night = hour("txn_time").between(*NIGHT_HOURS)
    row_predicates = {
        "high_amount": is_type(PAYMENT) & (amount >= LARGE_AMOUNT),
        "international_decline": build_stateless_rules()[
            "international_decline"
        ].matches,
        "night_high": is_type(PAYMENT) & is_night & (amount >= NIGHT_PAYMENT_AMOUNT),
    }
    # Each burst type maps to (row predicate, window length in seconds, minimum row count).
    burst_specs = {
        name: (rule.counted, rule.seconds, rule.min_count)
        for name, rule in rules.items()
    }
    burst_specs["high_velocity"] = (
        card_testing.is_test_payment(),
        card_testing.SPAN_SECONDS,
        card_testing.MIN_PAYMENTS,
    )

    output_columns = ["transaction_id", "amount", *schemas.LABELS.names]
    transactions = checkpoint(
        labelled.filter(has_account_and_time()).select(
            *output_columns,
            *(
                "account_number",
                "txn_time",
                "status",
                "country",
                "merchant_name",
                "txn_location",
            ),
            all_matches(row_predicates).alias("single_rows"),
            all_matches(
                {name: predicate for name, (predicate, _, _) in burst_specs.items()}
            ).alias("bursts"),
        )
    )
    thresholds_by_rule = create_map(
        *[
            lit(item)
            for name, (_, *thresholds) in burst_specs.items()
            for item in (name, thresholds)
        ]
    )
    span_seconds, min_rows = (
        thresholds_by_rule[col("rule_name")][index] for index in (0, 1)
    )
    burst_candidates = transactions.select(
        *output_columns,
        "account_number",
        "txn_time",
        explode("bursts").alias("rule_name"),
    )
    burst_rows = find_burst_rows(
        burst_candidates, ["account_number", "rule_name"], span_seconds, min_rows
    )

    retry_matches = decline_retry_pairs(transactions).select(
        explode(array("decline_id", "retry_id")), lit("back_to_back")
    )
    pair_matches = (
        find_travel_legs(transactions)
        .select("foreign_id", lit("impossible_travel"))
        .union(retry_matches)
        .distinct()
    )
    return (
        transactions.select(*output_columns, explode("single_rows").alias("rule_name"))
        .union(burst_rows.select(*output_columns, "rule_name"))
        .unionByName(
            transactions.select(*output_columns).join(
                pair_matches.toDF("transaction_id", "rule_name"), "transaction_id"
            )
        )
    )
