"""Definitions and storage for the raw, cleansed (silver) and curated (gold) layers.

A layer is one table partitioned by month, so all months are written in a single pass and in parallel. Each
month is also exposed as a view and can be exported as a CSV folder. Layers that receive frequent small updates,
e.g. from a stream, are subpartitioned by day so that an update rewrites only the affected days.
"""

import re
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillwatch import schemas
from tillwatch.functions.times import MONTH_PATTERN
from tillwatch.schemas import STRING, schema
from tillwatch.session import run_concurrently
from tillwatch.sources.csv_folders import MonthlyCsvDataset
from tillwatch.sources.merge import MergePlan
from tillwatch.sources.warehouse import TableSpec, Warehouse, distinct_values, sql_text
from tillwatch.sources.write_ahead import WriteAheadLog


@dataclass(frozen=True)
class LayerSpec:
    """A layer's table spec and CSV export schema. Monthly views are named like ``silver_2024_03``."""

    name: str
    table: TableSpec
    export_schema: StructType

    @property
    def month_column(self) -> str:
        """The name of the month partition column."""
        return self.table.partitioning[0]

    def by_day(self) -> "LayerSpec":
        """Return a copy of this spec with date partitions nested under each month."""
        table_spec = replace(
            self.table,
            partition_by="txn_date",
            nested_in=self.month_column,
            rebalance=True,
        )
        return replace(self, table=table_spec)


RAW_LAYER = LayerSpec(
    name="raw",
    table=TableSpec(
        "transactions",
        schema(schemas.RAW_FEED, delivery_month=STRING),
        partition_by="delivery_month",
        sort_by=("txn_time",),
        rebalance=False,
        knows_deliveries=True,
    ),
    export_schema=schemas.RAW,
)
# Cleansing and labelling end in a shuffle that distributes rows evenly, so no rebalance is needed before writing.
SILVER_LAYER = LayerSpec(
    "cleansed",
    TableSpec("silver", schemas.SILVER, "year_month", rebalance=False),
    schemas.SILVER,
)
GOLD_LAYER = LayerSpec(
    "curated",
    TableSpec("curated", schemas.GOLD, "year_month", rebalance=False),
    schemas.GOLD,
)
ALL_LAYERS = (RAW_LAYER, SILVER_LAYER, GOLD_LAYER)


class Layer:
    """A medallion layer. Every write keeps its table, monthly views and CSV exports in sync."""

    def __init__(
        self, warehouse: Warehouse, spec: LayerSpec, export: MonthlyCsvDataset | None
    ):
        self.warehouse = warehouse
        self.spec = spec
        self.table = warehouse.table(spec.table)
        self.writer = WriteAheadLog(self.table)
        self.export = export
        if self.table.just_attached:
            self._name_months(self.months())

    @property
    def is_daily(self) -> bool:
        """Whether the table is partitioned by day rather than by month."""
        return self.spec.table.nested_in is not None

    def months(self) -> list[str]:
        """Return the months present in the table."""
        return self.months_of(self.table.partitions())

    def months_of(self, partitions: Iterable[str]) -> list[str]:
        """Return the sorted, distinct months for the given partition values."""
        return sorted(
            {
                f"{partition[:-6]}_{partition[-5:-3]}" if self.is_daily else partition
                for partition in partitions
            }
        )

    def read(self, months: Iterable[str] | None = None) -> DataFrame:
        """Read the layer, optionally filtered to ``months``."""
        return (
            self.table.read()
            if months is None
            else self._in_months(self.table.read(), months)
        )

    def overwrite(self, df: DataFrame) -> list[str]:
        """Overwrite the entire layer with ``df`` and return the months written."""
        self.writer.finish()
        return self.replace_months(df, self.months())

    def replace_months(self, df: DataFrame, months: Iterable[str] = ()) -> list[str]:
        """Overwrite ``months`` and any other partitions present in ``df``, and return the months written.

        ``df`` must not be derived from this layer. Any of ``months`` with no rows in ``df`` are left empty.
        """
        self.writer.finish()
        months = set(months)
        existing_partitions = [
            value
            for value in self.table.partitions()
            if months.issuperset(self.months_of([value]))
        ]
        written_months = self.months_of(
            self.table.replace_partitions(df, existing_partitions)
        )
        self.publish(written_months, emptied=months.difference(written_months))
        return written_months

    def rewrite(self, df: DataFrame, partitions: Sequence[str]) -> None:
        """Overwrite ``partitions`` with ``df``, which may be derived from this layer."""
        self.writer.replace_partitions(df, partitions)
        affected_months = set(self.months_of(partitions))
        stored_months = self.months()
        self.publish(
            sorted(affected_months.intersection(stored_months)),
            emptied=affected_months.difference(stored_months),
        )

    def publish(self, months: Sequence[str], emptied: Iterable[str] = ()) -> None:
        """Sync the views and CSV exports for ``months`` with the table, and clear the exports for ``emptied`` months."""
        run_concurrently(
            self.warehouse.spark,
            lambda: self._name_months(months),
            lambda: self._export(self.read(months), emptied),
        )

    def apply(self, merge_plan: MergePlan) -> None:
        """Execute a merge plan. The table is written last, so a retry after a failure detects the same changes."""
        months = self.months_of(merge_plan.partitions)
        if self.export:
            merged_df = self._in_months(merge_plan.whole_table, months)
            self._export(
                merged_df,
                emptied=set(months).difference(
                    distinct_values(merged_df, self.spec.month_column)
                ),
            )
        self._name_months(months)
        merge_plan.write()

    def _in_months(self, df: DataFrame, months: Iterable[str]) -> DataFrame:
        return df.filter(col(self.spec.month_column).isin(list(months)))

    def _name_months(self, months: Iterable[str]) -> None:
        columns = ", ".join(self.spec.table.schema.names)
        for month in months:
            view_name = self.warehouse.qualified(f"{self.spec.table.name}_{month}")
            self.warehouse.spark.sql(
                f"CREATE VIEW IF NOT EXISTS {view_name} AS SELECT {columns} FROM {self.table.name} "
                f"WHERE {self.spec.month_column} = {sql_text(month)}"
            )

    def _export(self, df: DataFrame, emptied: Iterable[str]) -> None:
        if self.export:
            self.export.write(df)
            self.export.write_empty(self.warehouse.spark, emptied)


@dataclass(frozen=True)
class Layers:
    """The three layers in a warehouse. Layers listed in ``export_roots`` are also exported as CSV, gzipped if they
    are listed in ``compressed`` too.

    ``single_file`` and ``plain_names`` are passed to :class:`MonthlyCsvDataset`. With ``daily``, the cleansed and
    curated layers are created with daily partitions. Existing layers always keep their partition layout.
    """

    warehouse: Warehouse
    export_roots: Mapping[str, str] = field(default_factory=dict)
    single_file: bool = False
    plain_names: bool = False
    daily: bool = False
    compressed: Collection[str] = ()

    @classmethod
    def exported(
        cls,
        warehouse: Warehouse,
        single_file: bool = False,
        plain_names: bool = False,
        compress: bool = True,
        **roots: str,
    ) -> "Layers":
        """Create layers that all export CSV, to the given ``raw``, ``cleansed`` or ``curated`` root or to the warehouse.

        Uncompressed CSV is over three times the size of its table, so ``compress`` gzips exports inside the warehouse.
        Exports for downstream consumers (a custom root, ``single_file`` or ``plain_names``) are never compressed.
        """
        default_roots = {
            spec.name: warehouse.path("csv", spec.name) for spec in ALL_LAYERS
        }
        if unknown_layers := set(roots).difference(default_roots):
            raise ValueError(
                f"There is no layer named {', '.join(sorted(unknown_layers))}."
            )
        compressed_layers = (
            default_roots.keys() - roots.keys()
            if compress and not (single_file or plain_names)
            else ()
        )
        return cls(
            warehouse,
            default_roots | roots,
            single_file,
            plain_names,
            compressed=compressed_layers,
        )

    def by_day(self) -> "Layers":
        """Return a copy that uses daily partitions for layers that do not exist yet."""
        return replace(self, daily=True)

    @property
    def spark(self) -> SparkSession:
        """The warehouse's Spark session."""
        return self.warehouse.spark

    @property
    def raw(self) -> Layer:
        """The raw feed, partitioned by delivery month."""
        return self._open(RAW_LAYER)

    @property
    def silver(self) -> Layer:
        """Cleansed transactions, partitioned by transaction month."""
        return self._open(SILVER_LAYER)

    @property
    def gold(self) -> Layer:
        """Labelled transactions, partitioned by transaction month."""
        return self._open(GOLD_LAYER)

    def reset(self, side_tables: Iterable[TableSpec] = ()) -> list[str]:
        """Drop the warehouse's managed tables and the layers' monthly views, and return the dropped table names.

        Data that a drop would not delete is truncated instead: the CSV exports, and any layers and ``side_tables``
        that this process has attached as external tables.
        """
        layers = [self._open(spec) for spec in ALL_LAYERS]
        tables = [
            *[layer.table for layer in layers],
            *map(self.warehouse.table, side_tables),
        ]
        for layer in layers:
            if layer.export:
                layer.export.write_empty(self.spark, layer.months())
        monthly_view_pattern = re.compile(
            f"({'|'.join(spec.table.name for spec in ALL_LAYERS)})_{MONTH_PATTERN}"
        )
        for name, table_type in self.warehouse.list_tables().items():
            if table_type == "VIEW" and monthly_view_pattern.fullmatch(name):
                self.spark.sql(f"DROP VIEW {self.warehouse.qualified(name)}")
        dropped_tables = self.warehouse.reset()
        for table in tables:
            if table.spec.name not in dropped_tables:
                WriteAheadLog(table).finish()
                table.clear()
        return dropped_tables

    def _open(self, spec: LayerSpec) -> Layer:
        if "txn_date" in spec.table.schema.names:
            is_nested = self.warehouse.is_nested(spec.table.name)
            if self.daily if is_nested is None else is_nested:
                spec = spec.by_day()
        root = self.export_roots.get(spec.name)
        compressed = spec.name in self.compressed
        export = (
            get_csv_folders(spec, root, self.single_file, self.plain_names, compressed)
            if root
            else None
        )
        return Layer(self.warehouse, spec, export)


def get_csv_folders(
    spec: LayerSpec,
    root: str,
    single_file: bool = False,
    plain_names: bool = False,
    compressed: bool = False,
) -> MonthlyCsvDataset:
    """Return a layer's monthly CSV dataset under ``root``."""
    return MonthlyCsvDataset(
        root,
        spec.export_schema,
        spec.month_column,
        single_file,
        plain_names,
        compressed,
    )
