"""Rule tuning reports: overlap, precision and recall, alert volume, and month boundary effects."""

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_overlap,
    col,
    explode,
    inline,
    lit,
    make_dt_interval,
    struct,
    try_divide,
    when,
)

from tillwatch.functions.columns import all_matches, one_if
from tillwatch.functions.money import sum_or_zero
from tillwatch.functions.times import MINUTE, month_start
from tillwatch.operators.literals import create_literal_table
from tillwatch.operators.time_slices import (
    OverlapSummary,
    WindowRange,
    trailing_total,
    with_range_window_columns,
)
from tillwatch.rules.context import Scope, with_scope_keys, with_context
from tillwatch.rules.labels import with_labels
from tillwatch.rules.rulebook import (
    DEFAULT_THRESHOLDS,
    FRAUD_PRIORITY,
    RULE_NAMES,
    Thresholds,
    build_all_rules,
    build_rolling_count_rules,
    add_rule_flags,
)
from tillwatch.schemas import INT, LONG, STRING, schema

ANY_FRAUD = "any_fraud"


def add_matched_rules(
    transactions: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add the context columns and ``matched``, an array of the names of all matching rules."""
    matched_rules = all_matches(
        {name: rule.matches for name, rule in build_all_rules(thresholds).items()}
    )
    return with_context(transactions, thresholds).withColumn("matched", matched_rules)


def get_closed_reviews(reviews: DataFrame) -> DataFrame:
    """Return ``transaction_id`` and ``confirmed_fraud`` for closed reviews."""
    return reviews.filter(col("confirmed_fraud").isNotNull()).select(
        "transaction_id", "confirmed_fraud"
    )


def rule_overlap(
    transactions: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """For each pair of rules, count the transactions that match each rule and those that match both."""
    rule_pairs = lit([list(pair) for pair in combinations(sorted(RULE_NAMES), 2)])
    matches_a = array_contains("matched", col("rule_a"))
    matches_b = array_contains("matched", col("rule_b"))
    return (
        _count_by(add_matched_rules(transactions, thresholds), "matched")
        .withColumn("pair", explode(rule_pairs))
        .withColumns({"rule_a": col("pair")[0], "rule_b": col("pair")[1]})
        .groupBy("rule_a", "rule_b")
        .agg(
            _sum_counts_where(matches_a).alias("hits_a"),
            _sum_counts_where(matches_b).alias("hits_b"),
            _sum_counts_where(matches_a & matches_b).alias("hits_both"),
        )
        .withColumn(
            "overlap_share",
            try_divide("hits_both", col("hits_a") + col("hits_b") - col("hits_both")),
        )
    )


def rule_precision_recall(
    transactions: DataFrame,
    reviews: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute precision and recall for each rule and the overall fraud label, using closed reviews as ground truth."""
    reviewed_txns = add_matched_rules(transactions, thresholds).join(
        get_closed_reviews(reviews), "transaction_id"
    )
    is_fraud = arrays_overlap("matched", lit(list(FRAUD_PRIORITY)))
    is_hit = when(col("rule_name") == ANY_FRAUD, is_fraud).otherwise(
        array_contains("matched", col("rule_name"))
    )
    confirmed_fraud = col("confirmed_fraud")
    true_positives = col("true_positives")
    return (
        _count_by(reviewed_txns, "matched", "confirmed_fraud")
        .withColumn("rule_name", explode(lit([*RULE_NAMES, ANY_FRAUD])))
        .groupBy("rule_name")
        .agg(
            _sum_counts_where(is_hit & confirmed_fraud).alias("true_positives"),
            _sum_counts_where(is_hit & ~confirmed_fraud).alias("false_positives"),
            _sum_counts_where(~is_hit & confirmed_fraud).alias("false_negatives"),
        )
        .withColumn(
            "hit_precision",
            try_divide(true_positives, true_positives + col("false_positives")),
        )
        .withColumn(
            "hit_recall",
            try_divide(true_positives, true_positives + col("false_negatives")),
        )
    )


def threshold_sweep(
    transactions: DataFrame,
    window_minutes: Sequence[int] = (5, 10, 45, 120),
    min_counts: Sequence[int] = (2, 3, 4, 5),
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute each rolling count rule's standalone alert volume per window length and minimum count, in a single sort."""
    rules = build_rolling_count_rules(thresholds)
    scoped_txns = with_scope_keys(transactions)

    def build_count_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            f"{name}_{minutes}": trailing_total(name, minutes * MINUTE, window)
            for name, minutes in product(rules, window_minutes)
        }

    def build_candidate(name: str, minutes: int) -> Column:
        count = col(f"{name}_{minutes}")
        candidate = struct(
            lit(name).alias("rule_name"),
            lit(minutes).alias("span_minutes"),
            count.alias("reached"),
        )
        return when(rules[name].matches(count, min(min_counts)), candidate)

    parameter_columns = ["rule_name", "span_minutes", "min_count"]
    indicators = add_rule_flags(scoped_txns, thresholds).withColumns(
        {name: one_if(rule.counted) for name, rule in rules.items()}
    )
    window_range = WindowRange(
        back=max(window_minutes) * MINUTE, digest=OverlapSummary(totals=list(rules))
    )
    alerts_by_account = (
        with_range_window_columns(
            indicators, Scope.MONTH.value, window_range, build_count_columns
        )
        .select(
            "account_number",
            inline(
                array(
                    *[build_candidate(*pair) for pair in product(rules, window_minutes)]
                )
            ),
        )
        .filter(col("reached").isNotNull())
        .withColumn("min_count", explode(lit(list(min_counts))))
        .filter(col("reached") >= col("min_count"))
        .groupBy(*parameter_columns, "account_number")
        .agg(F.count("*").alias("alerts"))
    )
    zero_alert_rows = create_literal_table(
        transactions.sparkSession,
        product(rules, window_minutes, min_counts, [0]),
        schema(rule_name=STRING, span_minutes=INT, min_count=INT, alerts=LONG),
    )
    return (
        alerts_by_account.unionByName(zero_alert_rows, allowMissingColumns=True)
        .groupBy(*parameter_columns)
        .agg(
            F.sum("alerts").alias("alert_rows"),
            F.count("account_number").alias("alert_accounts"),
        )
        .withColumn(
            "alert_rate",
            try_divide("alert_rows", scoped_txns.agg(F.count("*")).scalar()),
        )
    )


def month_boundary_misses(
    transactions: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return transactions whose labels change when rule windows can cross month boundaries.

    Labels can differ only for rows whose window crosses a month boundary, so only those rows and the rows in
    their windows are shuffled.
    """
    margin = make_dt_interval(
        secs=lit(thresholds.seconds_back + thresholds.seconds_ahead + 1)
    )
    txn_time = col("txn_time")
    is_near_boundary = month_start(txn_time - margin) != month_start(txn_time + margin)
    history_labelled = with_labels(
        transactions.filter(is_near_boundary), thresholds, Scope.HISTORY
    ).withColumnsRenamed(
        {
            "fraud_type": "continuous_fraud_type",
            "monitor_type": "continuous_monitor_type",
        }
    )
    monthly_columns = ("fraud_type", "monitor_type")
    history_columns = ("continuous_fraud_type", "continuous_monitor_type")
    return (
        with_labels(history_labelled, thresholds, Scope.MONTH)
        .filter(array(*monthly_columns) != array(*history_columns))
        .select(
            "transaction_id",
            "account_number",
            "txn_time",
            *monthly_columns,
            *history_columns,
        )
    )


def _count_by(df: DataFrame, *columns: str) -> DataFrame:
    """Count rows by ``columns``, adding a zero-count row so that reports list every rule even for empty input."""
    zero_count_row = create_literal_table(df.sparkSession, [(0,)], schema(count=LONG))
    return (
        df.groupBy(*columns)
        .count()
        .unionByName(zero_count_row, allowMissingColumns=True)
    )


def _sum_counts_where(condition: Column) -> Column:
    return sum_or_zero(when(condition, col("count")))
