"""Table storage: a dedicated catalog namespace for the jobs, with tables that support partition overwrites."""

from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr, lit
from pyspark.sql.types import StructType

from tillwatch.functions.columns import ColumnOrName
from tillwatch.operators.literals import create_literal_table
from tillwatch.schemas import STRING, schema
from tillwatch.session import (
    is_relative_path,
    get_shared_dir,
    run_concurrently,
    generate_unique_name,
)
from tillwatch.sources.folders import Directory

DELIVERY_ID = "delivery_id"
PARQUET_CODEC_SETTING = "spark.sql.parquet.compression.codec"


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and storage layout.

    Overwrites are scoped by ``partition_by``; ``nested_in`` is an optional coarser, parent partition column.
    An ``external`` table keeps its files and catalog entry on reset. ``rebalance`` shuffles new rows to produce
    evenly sized files; it is unnecessary for small or evenly distributed data. ``knows_deliveries`` stores the ID of
    the delivery that added each row, in a column hidden from readers.
    """

    name: str
    schema: StructType
    partition_by: str | None = None
    nested_in: str | None = None
    sort_by: tuple[str, ...] = ()
    external: bool = False
    rebalance: bool = True
    knows_deliveries: bool = False

    @property
    def partitioning(self) -> list[str]:
        """The partition columns, outermost first."""
        return [name for name in (self.nested_in, self.partition_by) if name]

    @property
    def stored_schema(self) -> StructType:
        """The physical schema, including the delivery ID column if tracked."""
        return (
            schema(self.schema, **{DELIVERY_ID: STRING})
            if self.knows_deliveries
            else self.schema
        )


class CatalogTable:
    """A catalog table whose files are stored at ``location``.

    Spark stages overwritten partitions and commits them only after all tasks succeed, so writes tolerate executor
    loss. A write that reads from the partitions it overwrites must use
    :class:`~tillwatch.sources.write_ahead.WriteAheadLog` to also survive a driver failure. ``just_attached`` means
    the table was re-registered from existing files after the catalog lost it, along with any views on it.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        spec: TableSpec,
        just_attached: bool = False,
    ):
        self.spark = spark
        self.name = name
        self.location = location
        self.spec = spec
        self.just_attached = just_attached

    def read(
        self, partitions: Iterable[str] | None = None, delivery_id: str | None = None
    ) -> DataFrame:
        """Read the table, optionally pruning to ``partitions`` and filtering by ``delivery_id``."""
        df = self.spark.table(self.name)
        if partitions is not None:
            df = df.filter(is_in_partitions(self.spec.partition_by, partitions))
        if delivery_id is not None:
            df = df.filter(col(DELIVERY_ID) == delivery_id)
        return df.selectExpr(*self.spec.schema.names)

    def partitions(self) -> list[str]:
        """Return the sorted partition values registered in the catalog."""
        return sorted(self._listed())

    def append(self, df: DataFrame, delivery_id: str | None = None) -> None:
        """Append ``df`` to the table."""
        self._insert(df, overwrite=False, delivery_id=delivery_id)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        if self.spec.partition_by:
            self.replace_partitions(df, self.partitions())
        else:
            self._insert(df, overwrite=True)

    def clear(self) -> None:
        """Delete all rows from the table."""
        self.overwrite(create_literal_table(self.spark, [], self.spec.schema))

    def write_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df`` without modifying or listing any others."""
        self._insert(df, overwrite=True)

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable[str] = ()
    ) -> list[str]:
        """Overwrite the partitions present in ``df``, and clear any of ``partitions`` that receive no rows.

        Returns the written partitions, detected from their new files. If ``partitions`` is given, only those and
        newly created partitions are checked.
        """
        requested = set(partitions)
        existing = set(self._listed())
        candidates = existing & requested if requested else existing
        old_files = self._files(candidates)
        self.write_partitions(df)
        new_files = (
            self._files(candidates | self._listed().keys() - existing) - old_files
        )
        written = {
            _parse_partition_value(unquote(file.rsplit("/", 2)[1]))
            for file in new_files
        }
        self.empty_partitions(requested - written)
        return sorted(written)

    def copy_partitions(self, df: DataFrame, partitions: Iterable[str]) -> None:
        """Like :meth:`replace_partitions`, for a ``df`` that is materialized elsewhere and cheap to read twice.

        The written partitions are derived from its partition column, which avoids listing this table's files.
        """
        written, _ = run_concurrently(
            self.spark,
            lambda: distinct_values(df, self.spec.partition_by),
            lambda: self.write_partitions(df),
        )
        self.empty_partitions(set(partitions).difference(written))

    def empty_partitions(self, partitions: Iterable[str]) -> None:
        """Delete all rows in ``partitions`` and drop those partitions from the catalog."""
        partitions = set(partitions)
        existing = self._listed() if partitions else {}
        nulls = ", ".join(
            ["NULL"] * (len(self.spec.stored_schema) - len(self.spec.partitioning))
        )
        for partition in partitions.intersection(existing):
            column_values = zip(
                self.spec.partitioning, existing[partition], strict=True
            )
            partition_clause = f"PARTITION ({', '.join(f'{name} = {sql_text(value)}' for name, value in column_values)})"
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} {partition_clause} SELECT {nulls} WHERE false"
            )
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {partition_clause}")

    def _listed(self) -> dict[str, list[str]]:
        """Map each leaf partition value in the catalog to the values of all its partition columns."""
        paths = [
            path.split("/")
            for path, in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        ]
        return {
            _parse_partition_value(parts[-1]): list(map(_parse_partition_value, parts))
            for parts in paths
        }

    def _files(self, partitions: set[str]) -> set[str]:
        return set(self.read(partitions).inputFiles()) if partitions else set()

    def _insert(
        self, df: DataFrame, overwrite: bool, delivery_id: str | None = None
    ) -> None:
        """Insert ``df``. Rebalancing, if enabled, splits large partitions across tasks and coalesces small ones."""
        spec = self.spec
        if spec.knows_deliveries:
            df = df.withColumn(DELIVERY_ID, lit(delivery_id).cast(STRING))
        data_columns = [
            name for name in spec.stored_schema.names if name not in spec.partitioning
        ]
        df = df.selectExpr(*data_columns, *spec.partitioning)
        if spec.rebalance:
            df = df.hint("rebalance", *spec.partitioning)
        if spec.sort_by:
            df = df.sortWithinPartitions(*spec.partitioning, *spec.sort_by)
        df.write.insertInto(self.name, overwrite=overwrite)
        if df.sparkSession is not self.spark:
            # Streaming queries write through a separate session, leaving this session's cached file listing stale.
            self.spark.catalog.refreshTable(self.name)


class Warehouse:
    """A catalog namespace and the root directory for its tables, exports and checkpoints."""

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        root: str,
        file_format: str = "parquet",
    ):
        if namespace.lower() == "default":
            raise ValueError(
                "The jobs need a namespace of their own, because a reset drops all its managed tables."
            )
        if is_relative_path(root):
            raise ValueError(
                f"'{root}' is a relative path, which the catalog and the writers would resolve apart."
            )
        self.spark = spark
        self.namespace = namespace
        self.root = root.rstrip("/")
        self.file_format = file_format
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {quote_identifier(namespace)} LOCATION {sql_text(self.path('tables'))}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> "Warehouse":
        """Create an empty, uniquely named warehouse in the cluster's shared directory."""
        name = generate_unique_name(purpose)
        return cls(spark, name, f"{get_shared_dir(spark)}/{name}")

    def path(self, *parts: str) -> str:
        """Build a path under the warehouse root."""
        return "/".join([self.root, *parts])

    def qualified(self, name: str) -> str:
        """Return the qualified SQL name of a table or view in this namespace."""
        return f"{quote_identifier(self.namespace)}.{quote_identifier(name)}"

    def table(self, spec: TableSpec) -> CatalogTable:
        """Return the table described by ``spec``, creating it if it is not in the catalog.

        An in-memory catalog loses its metadata on exit while the data files remain. Those files are
        registered as an external table, so a new process can resume where the previous one stopped.
        """
        name = self.qualified(spec.name)
        location = self.path("tables", spec.name)
        if not self.spark.catalog.tableExists(name):
            try:
                self._create(spec, external=spec.external)
            except SparkRuntimeException as error:
                if error.getCondition() != "LOCATION_ALREADY_EXISTS":
                    raise
                self._create(spec, external=True)
                if spec.partition_by:
                    self.spark.catalog.recoverPartitions(name)
                return CatalogTable(
                    self.spark, name, location, spec, just_attached=True
                )
        return CatalogTable(self.spark, name, location, spec)

    def is_nested(self, name: str) -> bool | None:
        """Return whether a table has two partition levels, or None if the table does not exist yet."""
        if self.spark.catalog.tableExists(self.qualified(name)):
            # DESCRIBE TABLE lists each partition column twice: in the schema and in the partition information.
            column_names = [
                row.col_name
                for row in self.spark.sql(
                    f"DESCRIBE TABLE {self.qualified(name)}"
                ).collect()
            ]
            return len(column_names) - len(set(column_names)) > 1
        table_dir = Directory(self.spark, self.path("tables", name))
        return table_dir.holds("*=*/*=*") if table_dir.holds("*=*") else None

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Create or overwrite an unpartitioned table with ``df`` and return a DataFrame that reads it back."""
        table = self.table(TableSpec(name, df.schema))
        table.overwrite(df)
        return table.read()

    def list_tables(self) -> dict[str, str]:
        """Map each table name in the namespace to its type: MANAGED, EXTERNAL or VIEW."""
        tables = self.spark.catalog.listTables(quote_identifier(self.namespace))
        return {
            table.name: table.tableType for table in tables if not table.isTemporary
        }

    def reset(self) -> list[str]:
        """Drop the namespace's managed tables with their data, and return their names.

        External tables, views and other namespaces are unaffected.
        """
        managed_tables = sorted(
            name
            for name, table_type in self.list_tables().items()
            if table_type == "MANAGED"
        )
        for name in managed_tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
        return managed_tables

    def _create(self, spec: TableSpec, external: bool) -> None:
        columns = [
            f"{quote_identifier(field.name)} {field.dataType.simpleString()}"
            for field in spec.stored_schema
        ]
        clauses = [
            f"CREATE TABLE {self.qualified(spec.name)} ({', '.join(columns)}) USING {self.file_format}"
        ]
        options = ["partitionOverwriteMode 'dynamic'"] if spec.partition_by else []
        if (
            self.file_format == "parquet"
            and self.spark.conf.get(PARQUET_CODEC_SETTING, None) is None
        ):
            options.append("compression 'zstd'")
        if options:
            clauses.append(f"OPTIONS ({', '.join(options)})")
        if spec.partition_by:
            clauses.append(f"PARTITIONED BY ({', '.join(spec.partitioning)})")
        if external:
            clauses.append(f"LOCATION {sql_text(self.path('tables', spec.name))}")
        self.spark.sql(" ".join(clauses))


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(text: str) -> str:
    """Quote ``text`` as a SQL string literal, for statements that cannot be parameterized."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def distinct_values(df: DataFrame, *columns: ColumnOrName) -> list[str]:
    """Collect the distinct values across partition columns, such as months or dates, as sorted strings."""
    value_sets = df.agg(
        *[collect_set(column).cast("array<string>") for column in columns]
    ).first()
    return sorted(set().union(*value_sets))


def is_in_partitions(expression: str, partitions: Iterable[str]) -> Column:
    """Build an ``expression IN (partitions)`` predicate. Avoids ``isin``, which makes one JVM call per value."""
    literals = ", ".join(map(sql_text, partitions))
    return expr(f"{expression} IN ({literals})") if literals else lit(False)


def _parse_partition_value(folder_name: str) -> str:
    return unquote(folder_name.partition("=")[2])
