"""Propagate risk from accounts with confirmed fraud (seeds) over the account-merchant payment graph.

A merchant's risk is the payment-weighted mean score of its accounts. An account's score is half the
payment-weighted mean risk of its merchants, plus 0.5 if it is a seed. Each iteration at least halves the
error, so there is a unique fixed point, and the latest change bounds the distance from it.
"""

from math import ceil, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillwatch.functions.text import is_valid_name
from tillwatch.functions.transactions import PAYMENT, is_type, merchant_key
from tillwatch.operators.joins import lookup_join, plan_lookup
from tillwatch.session import checkpoint

DAMPING_FACTOR = 0.5


def propagate_risk(
    transactions: DataFrame,
    reviews: DataFrame,
    rel_tol: float = 1e-3,
    abs_tol: float = 1e-6,
) -> DataFrame:
    """Compute ``risk_score`` for every account with payments, with error bounded by the larger tolerance."""
    edges = checkpoint(_build_payment_edges(transactions, reviews))
    # Initialise with the seeds' share of each merchant's payments. This is right on average and saves most iterations.
    merchants = checkpoint(
        edges.groupBy("merchant_key").agg(
            _payment_weighted_mean(col("is_seed").cast("double")).alias("risk")
        )
    )
    merchant_lookup = plan_lookup(edges, merchants, ["merchant_key"])
    account_lookup = plan_lookup(
        edges, edges.groupBy("account_number").count(), ["account_number"]
    )

    def compute_account_scores(
        payment_edges: DataFrame, merchant_risk: DataFrame
    ) -> DataFrame:
        score = DAMPING_FACTOR * _payment_weighted_mean(col("risk")) + (
            1 - DAMPING_FACTOR
        ) * col("is_seed").cast("double")
        return (
            merchant_lookup.join(
                payment_edges, merchant_risk.select("merchant_key", "risk"), "inner"
            )
            .groupBy("account_number", "is_seed")
            .agg(F.sum("payments").alias("payment_count"), score.alias("risk_score"))
        )

    cached_edges = account_lookup.arrange(edges).persist()
    try:
        for _ in range(ceil(log(abs_tol, DAMPING_FACTOR))):
            scores = compute_account_scores(cached_edges, merchants).select(
                "account_number", "risk_score"
            )
            scored_edges = account_lookup.join(cached_edges, scores, "inner")
            updated = scored_edges.groupBy("merchant_key").agg(
                _payment_weighted_mean(col("risk_score")).alias("risk")
            )
            previous = merchants.select(
                "merchant_key", col("risk").alias("earlier_risk")
            )
            merchants = checkpoint(updated.join(previous, "merchant_key"))
            if _has_converged(merchants, rel_tol, abs_tol):
                break
    finally:
        cached_edges.unpersist()
    return compute_account_scores(edges, merchants)


def _has_converged(merchants: DataFrame, rel_tol: float, abs_tol: float) -> bool:
    delta = F.abs(col("risk") - col("earlier_risk"))
    max_delta, min_risk = merchants.agg(F.max(delta), F.min("risk")).fillna(0.0).first()
    error_bound = DAMPING_FACTOR * max_delta
    min_score = DAMPING_FACTOR * (min_risk - max_delta)
    return error_bound <= max(abs_tol, rel_tol * min_score)


def _build_payment_edges(transactions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Build account-merchant edges with a ``payments`` count and the account's ``is_seed`` flag."""
    confirmed_frauds = transactions.join(
        reviews.filter("confirmed_fraud"), "transaction_id", "left_semi"
    )
    seeds = checkpoint(
        confirmed_frauds.select("account_number", lit(True).alias("is_seed")).distinct()
    )
    edges = (
        transactions.filter(
            is_type(PAYMENT)
            & col("account_number").isNotNull()
            & is_valid_name(merchant_key())
        )
        .groupBy("account_number", merchant_key().alias("merchant_key"))
        .agg(count("*").alias("payments"))
    )
    return lookup_join(edges, seeds, ["account_number"]).fillna({"is_seed": False})


def _payment_weighted_mean(value: Column) -> Column:
    return F.sum(value * col("payments")) / F.sum("payments")
