"""Unsupervised anomaly scoring from transaction history, without review verdicts or rule labels.

Uses the histogram-based outlier score (HBOS; Goldstein and Dengel, 2012). Each transaction feature is binned, and
the score is the sum of each bin's surprisal, in bits, among transactions of the same type. Three adjustments let
one model handle accounts of any size:

* Rolling counts are compared with the count expected from the account's average rate over the full history, so a
  consistently busy account scores as normal while the same volume in one night does not.
* An account's total histogram weight is the square root of its row count, so an attack cannot dominate the baseline.
* A count feature's surprisal is floored at its bin index, however many rows fall in that bin.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    hour,
    lit,
    log,
    log2,
    split,
    sqrt,
    struct,
)

from tillwatch.functions.columns import one_if
from tillwatch.functions.text import match_key, is_valid_name
from tillwatch.functions.times import DAY, date_of
from tillwatch.functions.transactions import (
    DEPOSIT,
    SPENDING_TYPES,
    has_time,
    is_online,
)
from tillwatch.operators.joins import lookup_join
from tillwatch.rules.context import Scope, with_context
from tillwatch.rules.rulebook import (
    DEFAULT_THRESHOLDS,
    build_rolling_count_rules,
    add_rule_flags,
)
from tillwatch.session import checkpoint

TXN_TYPES = (*SPENDING_TYPES, DEPOSIT)
# Bins per histogram. Bins are logarithmic, so this covers every count and finite amount.
LEVELS = 1024
# Integer weights keep the sums independent of row order.
SINGLETON_ROW_WEIGHT = 2**20


def compute_anomaly_scores(transactions: DataFrame) -> DataFrame:
    """Compute ``anomaly_score`` for every transaction with a timestamp. Higher scores are more anomalous."""
    # Wrap the key in a struct for a null-safe join, so rows with a null account share one baseline.
    account_key = struct("account_number").alias("account")
    flagged = add_rule_flags(transactions.filter(has_time()))
    history_seconds = DAY * max(
        flagged.select(date_of("txn_time")).distinct().count(), 1
    )
    expected_counts = [
        (count_if(rule.counted) * rule.seconds / history_seconds).alias(
            f"usual_{rule.count_column}"
        )
        for rule in build_rolling_count_rules().values()
    ]
    weight = ceil(SINGLETON_ROW_WEIGHT / sqrt(F.count("*"))).alias("weight")
    baselines = checkpoint(flagged.groupBy(account_key).agg(weight, *expected_counts))
    enriched = with_context(
        lookup_join(flagged.select("*", account_key), baselines, ["account"]),
        scope=Scope.HISTORY,
    )

    type_index = coalesce(array_position(lit(list(TXN_TYPES)), col("txn_type")), lit(0))
    features = _velocity_features() | _transaction_features()
    # A cell id encodes (transaction type, feature, bin). Each block of LEVELS consecutive ids is one histogram.
    cells = [
        (type_index * len(features) + i) * LEVELS + bin_index
        for i, bin_index in enumerate(features.values())
    ]
    id_columns = ("transaction_id", "account_number", "txn_time")
    binned = checkpoint(
        enriched.select(
            *id_columns, "weight", array(*cells).cast("array<int>").alias("cells")
        )
    )
    surprisal_lookup = _build_surprisal_lookup(binned)
    velocity_indices = range(len(_velocity_features()))
    txn_indices = range(len(_velocity_features()), len(features))
    get_cell = col("cells").getItem
    score = sum(
        greatest(surprisal_lookup[get_cell(i)], get_cell(i) % LEVELS)
        for i in velocity_indices
    )
    score += sum(surprisal_lookup[get_cell(i)] for i in txn_indices)
    return binned.select(*id_columns, score.alias("anomaly_score"))


def _build_surprisal_lookup(binned: DataFrame) -> Column:
    """Build a constant array of surprisal by cell id, bounded in size by the numbers of types, features and bins."""
    histogram_total = F.sum("weight").over(
        Window.partitionBy(floor(col("cell") / LEVELS))
    )
    cell_weights = binned.select("weight", explode("cells").alias("cell")).groupBy(
        "cell"
    )
    cell_weights = cell_weights.agg(F.sum("weight").alias("weight"))
    surprisals = dict(
        cell_weights.select("cell", log2(histogram_total / col("weight"))).collect()
    )
    serialised = ",".join(
        repr(surprisals.get(cell, 0)) for cell in range(max(surprisals, default=0) + 1)
    )
    return split(lit(serialised), ",").cast("array<double>")


def _velocity_features() -> dict[str, Column]:
    """Return zero-based bin indices for the account's recent activity."""
    return {
        "pace": _excess_count_level(col("recent_txns") - 1, "usual_recent_txns"),
        "recent declines": _excess_count_level(
            col("recent_declines") - one_if(col("is_declined")), "usual_recent_declines"
        ),
        "recent foreign": _excess_count_level(
            col("recent_foreign"), "usual_recent_foreign"
        ),
    }


def _transaction_features() -> dict[str, Column]:
    """Return zero-based bin indices for the transaction's own attributes."""
    return {
        "size": floor(log(4.0, greatest(F.abs("amount"), lit(1.0)))),
        "place": _to_bitmask(
            col("is_foreign"), is_online(), is_valid_name(match_key("txn_location"))
        ),
        "outcome": one_if(col("is_declined")),
        "night": one_if(hour("txn_time") <= DEFAULT_THRESHOLDS.night_last_hour),
    }


def _excess_count_level(count: Column, baseline_column: str) -> Column:
    """Bin a count on a log scale, with two bins per doubling above the account's baseline."""
    return greatest(
        F.round(2 * log2((count + 1) / (col(baseline_column) + 1))).cast("int"), lit(0)
    )


def _to_bitmask(*conditions: Column) -> Column:
    return sum(one_if(condition) * 2**bit for bit, condition in enumerate(conditions))
