"""Range-partition the ordered rows of each hot key into slices small enough for one task.

Slice boundaries are based on row counts and can fall between any two rows. A burst is therefore distributed evenly,
even if all its rows share a timestamp. Other keys are not split, and their ``SLICE_COLUMN`` is null.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    get,
    greatest,
    least,
    lit,
    lpad,
    row_number,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from tillwatch.functions.columns import ColumnOrName, as_column
from tillwatch.settings import SLICE_ROWS

SLICE_COLUMN = "_slice"

# Limits on how much is collected and broadcast. Any key outside the top 10,000 has under 0.01% of all rows.
MAX_HOT_KEYS = 10_000
MAX_CUTS = 100_000
CUT_CHARACTERS = 160
SAMPLED_ROWS_PER_SLICE = 32


@dataclass(frozen=True)
class Cuts:
    """Sorted slice boundaries (``positions``) for the hot keys whose hashes are listed in ``crowded``.

    Rows are sorted by ``order``: an integer followed by string or boolean tie-breakers. A position encodes a key and
    its sort values as an order-preserving string.
    """

    keys: Sequence[str]
    order: Sequence[Column]
    crowded: Sequence[int] = ()
    positions: Sequence[str] = ()

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], *order: ColumnOrName
    ) -> "Cuts":
        """Compute slice boundaries from a sample. Sampling affects only partitioning and never the result.

        Slices exchange a row with each other, so a key's slice count is capped at the number of rows per slice.
        """
        order = list(map(as_column, order))
        rows_per_slice = SLICE_ROWS.get(df.sparkSession)
        fraction = min(1.0, SAMPLED_ROWS_PER_SLICE / rows_per_slice)
        sample = df.sample(fraction, seed=0).select(
            xxhash64(*keys).alias("key"), _position(keys, order)
        )
        hot_key_counts = (
            sample.groupBy("key")
            .count()
            .filter(col("count") > rows_per_slice * fraction)
        )
        hot_key_hashes = [
            row.key
            for row in hot_key_counts.orderBy(desc("count"), "key").take(MAX_HOT_KEYS)
        ]
        if not hot_key_hashes:
            return cls(keys, order)

        key_window = Window.partitionBy("key")
        step = ceil(
            greatest(
                lit(rows_per_slice * fraction),
                2 * sqrt(count("*").over(key_window) * fraction),
            )
        )
        row_index = row_number().over(key_window.orderBy("position")) - 1
        flagged = sample.filter(col("key").isin(hot_key_hashes)).withColumn(
            "is_cut", (row_index > 0) & (row_index % step == 0)
        )
        cuts = flagged.filter("is_cut").select(
            F.left("position", lit(CUT_CHARACTERS)).alias("position")
        )
        return cls(
            keys,
            order,
            hot_key_hashes,
            sorted(cut for cut, in cuts.orderBy(xxhash64("position")).take(MAX_CUTS)),
        )

    def __bool__(self) -> bool:
        return bool(self.positions)

    def slice_at(self, *sort_values: Column) -> Column:
        """Return the slice of the row's key that contains ``sort_values``, which may be a prefix of the sort key.

        The slice id is the number of boundaries at or before that position, found by binary search.
        """
        if not self:
            return lit(None).cast("int")
        cuts = split(lit(",".join(self.positions)), ",")
        steps = lit(
            [2**bit for bit in reversed(range(len(self.positions).bit_length()))]
        )

        def find_slice_id(position: Column) -> Column:
            def advance_index(index: Column, step: Column) -> Column:
                return when(
                    get(cuts, index + step - 1) <= position, index + step
                ).otherwise(index)

            return F.aggregate(steps, lit(0), advance_index)

        # Wrap the position in an array so it is encoded once rather than at every step of the search.
        slice_id = transform(array(_position(self.keys, sort_values)), find_slice_id)[0]
        return when(xxhash64(*self.keys).isin(list(self.crowded)), slice_id)

    def attach(self, df: DataFrame) -> DataFrame:
        """Add each row's slice id as ``SLICE_COLUMN``."""
        return df.withColumn(SLICE_COLUMN, self.slice_at(*self.order))

    def spread(self, sliced: DataFrame) -> DataFrame:
        """Repartition by key and slice, since a window would not shuffle input already partitioned by key alone."""
        return sliced.repartition(*self.keys, SLICE_COLUMN) if self else sliced


@dataclass(frozen=True)
class RunningAggregate:
    """A running ``sum``, ``min`` or ``max`` over a key's preceding rows, or its following rows if ``after`` is set."""

    aggregate: Callable[[Column], Column]
    value: Column
    after: bool = False

    def over(
        self, value: Column, window: WindowSpec, order: Sequence[Column]
    ) -> Column:
        """Return the running aggregate of ``value`` over ``window``, excluding the current row."""
        ordered_window = window.orderBy(
            *[column.desc() if self.after else column for column in order]
        )
        return self.aggregate(value).over(
            ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def merged(self, left: Column, right: Column) -> Column:
        """Merge two partial aggregates, either of which may be null."""
        if self.aggregate is F.sum:
            return coalesce(left + right, left, right)
        return (least if self.aggregate is F.min else greatest)(left, right)


def slice_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by key and slice."""
    return Window.partitionBy(*keys, SLICE_COLUMN)


def with_running_aggregates(
    df: DataFrame, cuts: Cuts, aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Add running aggregates ordered by ``cuts.order``, in one shuffle. Each is null if its frame has no values."""
    sliced = cuts.attach(df)
    window = slice_window(cuts.keys)
    partial_exprs = {
        name: agg.over(agg.value, window, cuts.order)
        for name, agg in aggregates.items()
    }
    return merge_across_slices(
        cuts.spread(sliced).withColumns(partial_exprs), sliced, cuts, aggregates
    )


def merge_across_slices(
    partial_results: DataFrame,
    sliced: DataFrame,
    cuts: Cuts,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Merge per-slice running aggregates with the contributions of the key's other slices in ``sliced``."""
    if not cuts:
        return partial_results.drop(SLICE_COLUMN)
    join_key = struct(*cuts.keys, SLICE_COLUMN)
    totals = sliced.filter(col(SLICE_COLUMN).isNotNull()).groupBy(
        *cuts.keys, SLICE_COLUMN
    )
    totals = totals.agg(
        *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
    )
    key_window = Window.partitionBy(*cuts.keys)
    carryover_exprs = [
        agg.over(col(name), key_window, [col(SLICE_COLUMN)]).alias(name)
        for name, agg in aggregates.items()
    ]
    carryover = broadcast(
        totals.select(
            join_key.alias("_part"), struct(*carryover_exprs).alias("_others")
        )
    )
    merged_exprs = {
        name: agg.merged(col(name), col("_others")[name])
        for name, agg in aggregates.items()
    }
    joined = partial_results.withColumn("_part", join_key).join(
        carryover, "_part", "left"
    )
    return joined.withColumns(merged_exprs).drop("_part", "_others", SLICE_COLUMN)


def _position(keys: Sequence[str], sort_values: Sequence[Column]) -> Column:
    primary_value, *tie_breakers = sort_values
    numeric_parts = xxhash64(*keys), primary_value.cast("long").bitwiseXOR(-(2**63))
    string_parts = [
        F.hex(coalesce(column.cast("string"), lit(""))) for column in tie_breakers
    ]
    return concat_ws(
        "-", *[lpad(F.hex(value), 16, "0") for value in numeric_parts], *string_parts
    ).alias("position")
