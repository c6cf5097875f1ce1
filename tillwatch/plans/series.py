"""Incrementally relabel only the data affected by a change.

Rules are evaluated per account and month, with bounded lookback and lookahead windows. A changed row can therefore
affect labels only for its own account, and only in the month or day partitions that overlap those windows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bool_or,
    col,
    explode,
    expr,
    greatest,
    last_day,
    least,
    lit,
    make_dt_interval,
    sequence,
    struct,
    xxhash64,
)

from tillwatch.functions.times import DAY, date_of, month_start, year_month
from tillwatch.operators.joins import plan_lookup
from tillwatch.plans.layers import Layer
from tillwatch.rules.labels import curate
from tillwatch.rules.rulebook import Thresholds
from tillwatch.session import checkpoint
from tillwatch.settings import BROADCAST_BYTES
from tillwatch.sources.merge import MergePlan
from tillwatch.sources.warehouse import distinct_values, is_in_partitions

_LOCATOR_COLUMNS = ("account_number", "txn_time", "year_month")

# Upper bound on the broadcast size of one series key.
_SERIES_BYTES = 96


class AffectedSeries:
    """The series in the curated layer ``gold`` whose labels may be affected by the rows in ``changed_df``.

    A series is one account's rows within one month or day partition of the layer.

    With ``may_widen``, the selection expands to whole partitions if there are too many series keys to broadcast.
    Filtering by key would shuffle those partitions several times, whereas relabelling them in full takes one shuffle.
    Unaffected series keep the same labels, provided they were labelled with the same ``thresholds``.
    """

    def __init__(
        self,
        gold: Layer,
        changed_df: DataFrame,
        thresholds: Thresholds,
        may_widen: bool = False,
    ):
        gold.writer.finish()
        self._gold, self._thresholds = gold, thresholds
        series_df = self._series_around(changed_df)
        selection_cls = (
            _PartitionSelection
            if may_widen and _too_many_to_broadcast(series_df)
            else _SeriesSelection
        )
        keys_df = checkpoint(
            series_df.groupBy(*selection_cls.KEYS).agg(
                bool_or("is_touched").alias("is_touched")
            )
        )
        self._wider = self._touched = selection_cls(gold, keys_df)
        if gold.is_daily:
            self._touched = selection_cls(gold, keys_df.filter("is_touched"))

    def around(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the rows needed to label the affected series."""
        return self._wider.filter(df, "left_semi")

    def stored(self) -> DataFrame:
        """Return the curated rows currently stored for the affected series."""
        return self._touched.filter(self._gold.read(), "left_semi")

    def labelled(self, context_df: DataFrame) -> DataFrame:
        """Compute the curated rows for the affected series from the transactions returned by :meth:`around`."""
        return self._touched.filter(curate(context_df, self._thresholds), "left_semi")

    def replace_with(self, curated_df: DataFrame) -> None:
        """Overwrite the affected series with ``curated_df``. Other series keep their labels."""
        unaffected_df = self._touched.filter(self._gold.read(), "left_anti")
        self._gold.rewrite(
            curated_df.unionByName(unaffected_df), self._touched.partitions
        )

    def _series_around(self, changed_df: DataFrame) -> DataFrame:
        """Expand each changed row to the keys of the series it affects (``is_touched``) and those they depend on."""
        txn_time = col("txn_time")
        first_date = last_date = month_start(txn_time)
        margin_days = 0
        if self._gold.is_daily:
            # The rules truncate timestamps to whole seconds, which can bring rows up to a second closer.
            lookahead = self._thresholds.seconds_ahead + 1
            lookback = self._thresholds.seconds_back + 1
            first_date = greatest(
                date_of(txn_time - _seconds_interval(lookahead)), first_date
            )
            last_date = least(
                date_of(txn_time + _seconds_interval(lookback)),
                last_day(date_of(txn_time)),
            )
            margin_days = max(lookahead, lookback) // DAY + 1
        affected_df = changed_df.select(
            "account_number", explode(sequence(first_date, last_date)).alias("start")
        )
        expanded_df = affected_df.withColumn(
            "shift", explode(lit(list(range(-margin_days, margin_days + 1))))
        )
        return expanded_df.selectExpr(
            "account_number",
            "date_add(start, shift) AS txn_date",
            "shift = 0 AS is_touched",
        )


class _PartitionSelection:
    """Selects all series in a set of layer partitions, each keyed by its start date (``txn_date``)."""

    KEYS = ("txn_date",)

    def __init__(self, layer: Layer, dates_df: DataFrame):
        self._layer = layer
        partitions_df = dates_df.withColumn("year_month", year_month("txn_date"))
        self.partitions = distinct_values(partitions_df, layer.table.spec.partition_by)

    def filter(self, df: DataFrame, how: str) -> DataFrame:
        """Return all rows of ``df`` in the selected partitions for a semi join, or none for an anti join."""
        return self._inside(df).filter(lit(how == "left_semi"))

    def _inside(self, df: DataFrame) -> DataFrame:
        df = df.filter(col("year_month").isin(self._layer.months_of(self.partitions)))
        return (
            df.filter(is_in_partitions(_date_expression(df), self.partitions))
            if self._layer.is_daily
            else df
        )


class _SeriesSelection(_PartitionSelection):
    """Selects individual series in a layer, each keyed by ``account_number`` and its start date (``txn_date``)."""

    KEYS = ("account_number", "txn_date")

    def __init__(self, layer: Layer, series_df: DataFrame):
        super().__init__(layer, series_df)
        # A struct join key is null-safe, so series with a null account number also match.
        self._keys = series_df.select(struct(*self.KEYS).alias("_series"))
        self._lookup = plan_lookup(self._keyed(layer.read()), self._keys, ["_series"])

    def filter(self, df: DataFrame, how: str) -> DataFrame:
        """Prune ``df`` to the selected partitions, then semi-join or anti-join it with the series keys."""
        return self._lookup.join(self._keyed(df), self._keys, how).drop("_series")

    def _keyed(self, df: DataFrame) -> DataFrame:
        start_date = (
            expr(_date_expression(df))
            if self._layer.is_daily
            else month_start("txn_time")
        )
        return self._inside(df).withColumn(
            "_series", struct("account_number", start_date.alias("txn_date"))
        )


def get_changed_row_keys(merge_plan: MergePlan) -> DataFrame:
    """Return the account, timestamp and month of every row that ``merge_plan`` adds or removes."""
    removed_df = merge_plan.applied.filter(col("stored").isNotNull()).select("stored.*")
    return merge_plan.applied.select(*_LOCATOR_COLUMNS).union(
        removed_df.select(*_LOCATOR_COLUMNS)
    )


def _too_many_to_broadcast(series_df: DataFrame) -> bool:
    """Check whether the series keys exceed the broadcast limit, using an approximate count to avoid a full shuffle."""
    approx_count = series_df.agg(
        approx_count_distinct(xxhash64(*_SeriesSelection.KEYS))
    ).first()[0]
    return approx_count * _SERIES_BYTES > BROADCAST_BYTES.get(series_df.sparkSession)


def _date_expression(df: DataFrame) -> str:
    return "txn_date" if "txn_date" in df.columns else "date(txn_time)"


def _seconds_interval(seconds: int) -> Column:
    return make_dt_interval(secs=lit(seconds))
