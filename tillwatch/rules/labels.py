"""Fraud and monitoring labels. The two are independent: a transaction may have either, both or neither."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from tillwatch import schemas
from tillwatch.functions.columns import first_match
from tillwatch.functions.times import calendar_columns
from tillwatch.rules.context import Scope, with_context
from tillwatch.rules.rulebook import (
    DEFAULT_THRESHOLDS,
    FRAUD_PRIORITY,
    MONITOR_PRIORITY,
    Rule,
    Thresholds,
    build_all_rules,
)

NO_LABEL = ""

# Input columns required to label a transaction.
RULE_INPUT_COLUMNS = (
    "transaction_id",
    "account_number",
    "txn_time",
    "txn_type",
    "amount",
    "status",
    "country",
)

# Identifying columns of a labelled transaction, followed by its label columns.
LABEL_SUMMARY_COLUMNS = (
    "transaction_id",
    "account_number",
    "txn_time",
    "year_month",
    *schemas.LABELS.names,
)


def with_labels(
    transactions: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    scope: Scope = Scope.MONTH,
) -> DataFrame:
    """Add the month, context columns and four non-null label columns. Rows with a null timestamp are dropped."""
    return _classify(
        with_context(transactions, thresholds, scope), build_all_rules(thresholds)
    )


def curate(
    transactions: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Build the curated (gold) layer: cleansed transactions with their labels and no helper columns."""
    labelled = with_labels(
        transactions.selectExpr(*schemas.TRANSACTION.names), thresholds
    )
    return labelled.withColumns(calendar_columns("txn_time")).selectExpr(
        *schemas.GOLD.names
    )


def rule_hits(
    transactions: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one row per transaction and matching rule with its evidence, regardless of rule priority."""
    rules = build_all_rules(thresholds)
    hits = []
    for name, rule in rules.items():
        evidence = (lit(None) if rule.evidence is None else rule.evidence).cast(
            "double"
        )
        hits.append(
            when(
                rule.matches,
                struct(lit(name).alias("rule_name"), evidence.alias("evidence")),
            )
        )
    return (
        _classify(with_context(transactions, thresholds), rules)
        .select(
            "transaction_id",
            "account_number",
            "fraud_type",
            "monitor_type",
            inline(array(*hits)),
        )
        .filter(col("rule_name").isNotNull())
        .withColumn(
            "is_label", col("rule_name").isin(col("fraud_type"), col("monitor_type"))
        )
        .select("transaction_id", "rule_name", "account_number", "evidence", "is_label")
    )


def _classify(txns_with_context: DataFrame, rules: dict[str, Rule]) -> DataFrame:
    type_columns = {
        "fraud_type": first_match(
            {name: rules[name].matches for name in FRAUD_PRIORITY}, NO_LABEL
        ),
        "monitor_type": first_match(
            {name: rules[name].matches for name in MONITOR_PRIORITY}, NO_LABEL
        ),
    }
    flag_columns = {
        "is_fraud": col("fraud_type") != NO_LABEL,
        "need_monitor": col("monitor_type") != NO_LABEL,
    }
    return txns_with_context.withColumns(type_columns).withColumns(flag_columns)
