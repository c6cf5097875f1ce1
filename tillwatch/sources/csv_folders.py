"""Monthly CSV directories: the format used to export a layer to other teams and to read it back."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, split_part, substring_index, when
from pyspark.sql.types import StructType

from tillwatch.functions.times import month_key
from tillwatch.operators.literals import create_literal_table
from tillwatch.schemas import DOUBLE, get_columns_of_type
from tillwatch.session import run_concurrently
from tillwatch.sources.folders import Directory
from tillwatch.sources.warehouse import distinct_values

# A delivery's files are exactly one directory below the root and end in .csv.
MONTHLY_FILES_GLOB = "*/*.csv"
# Spark skips files whose names start with "_" or ".", even when they are requested explicitly.
HIDDEN_MONTHLY_FILES_GLOB = "*/[_.]*.csv"
# Compressed files are read only if they follow the export's part-file naming.
COMPRESSED_PARTS_GLOB = "part-*.csv.gz"
PARTITION_COLUMN = "month"

# Values may contain line breaks, so files are not splittable on read. This limit keeps each near 200 MB.
ROWS_PER_FILE = 1_000_000

# RFC 4180: quotes are doubled, backslash and NUL are ordinary characters, and surrounding whitespace is preserved.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {
    **CSV_DIALECT,
    "header": "true",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
_READ_OPTIONS = {
    **CSV_DIALECT,
    "header": "true",
    "multiLine": "true",
    "mode": "FAILFAST",
    "columnPruning": "false",
    "unescapedQuoteHandling": "RAISE_ERROR",
    "timestampNTZFormat": "yyyy-MM-dd[ ]['T']HH:mm:ss[.SSSSSS]['Z']",
}


@dataclass(frozen=True)
class MonthlyCsvDataset:
    """A CSV dataset with one directory per month under ``root``. Every file has a header and all ``schema`` columns.

    Values round-trip exactly, except that empty strings are read back as null. ``single_file`` writes each month as
    one file, using a single task; use it only for consumers that require it and for months of modest size.

    Directories are named like ``month=2024_03``, so all can be written in one pass. With ``plain_names`` they are
    named like ``2024_03`` and each month needs a separate job, which works best on a table partitioned by month.

    ``compressed`` writes gzipped ``.csv.gz`` files. Reads accept both formats regardless of this setting.
    """

    root: str
    schema: StructType
    month_column: str
    single_file: bool = False
    plain_names: bool = False
    compressed: bool = False

    def write(self, df: DataFrame) -> None:
        """Overwrite the directories of the months present in ``df``."""
        if self.plain_names:
            Directory(df.sparkSession, self.root).create()
            months = distinct_values(df, self.month_column)
            dfs_by_month = {
                month: df.filter(col(self.month_column) == month) for month in months
            }
            run_concurrently(
                df.sparkSession,
                *[partial(self._write_month, *item) for item in dfs_by_month.items()],
            )
            return
        output_df = df.selectExpr(
            *self.schema.names, f"{self.month_column} AS {PARTITION_COLUMN}"
        )
        writer = self._writer(
            output_df.repartition(PARTITION_COLUMN) if self.single_file else output_df
        )
        writer.option("partitionOverwriteMode", "dynamic").partitionBy(
            PARTITION_COLUMN
        ).csv(self.root)

    def write_empty(self, spark: SparkSession, months: Iterable[str]) -> None:
        """Overwrite ``months`` with header-only files, signaling to consumers that their rows were deleted."""
        for month in months:
            self._write_month(month, create_literal_table(spark, [], self.schema))

    def read(self, spark: SparkSession, with_folder_name: bool = False) -> DataFrame:
        """Read all months, applying the declared schema by position. Non-finite amounts become null.

        Multiline values are allowed, so an unbalanced quote could consume subsequent records. The read therefore
        fails on malformed records, as well as on files that Spark would skip as hidden. Use
        :mod:`tillwatch.sources.csv_lines` to read deliveries that may contain either, line by line.

        If the schema has no month column, it is derived from the directory name (``month=2024_03`` or ``2024_03``).
        """
        if hidden := list_hidden_monthly_files(spark, self.root):
            raise ValueError(
                f"Spark cannot open {', '.join(hidden)} under {self.root}. Drop the first character."
            )
        reader = spark.read.format("csv").schema(self.schema).options(**_READ_OPTIONS)
        df = read_monthly_files(
            reader, self.root, f"*/{{*.csv,{COMPRESSED_PARTS_GLOB}}}"
        )
        folder_name = split_part("_metadata.file_path", lit("/"), lit(-2))
        columns = {
            name: finite_or_null(col(name))
            for name in get_columns_of_type(self.schema, DOUBLE)
        }
        if self.month_column not in self.schema.names:
            columns[self.month_column] = substring_index(folder_name, "=", -1)
        return df.withColumns(
            columns | ({"folder_name": folder_name} if with_folder_name else {})
        )

    def _write_month(self, month: str, df: DataFrame) -> None:
        folder_name = (
            month_key(month)
            if self.plain_names
            else f"{PARTITION_COLUMN}={month_key(month)}"
        )
        df = df.selectExpr(*self.schema.names)
        self._writer(df.repartition(1) if self.single_file else df).csv(
            f"{self.root}/{folder_name}"
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        max_records = 0 if self.single_file else ROWS_PER_FILE
        options = _WRITE_OPTIONS | (_GZIP_OPTIONS if self.compressed else {})
        return df.write.options(**options, maxRecordsPerFile=max_records).mode(
            "overwrite"
        )


def finite_or_null(column: Column) -> Column:
    """Replace infinite and NaN values in ``column`` with null."""
    return when(F.abs(column) < float("inf"), column)


def list_hidden_monthly_files(spark: SparkSession, root: str) -> list[str]:
    """List the CSV files one directory below ``root`` that Spark would silently skip."""
    paths = Directory(spark, root).matching(HIDDEN_MONTHLY_FILES_GLOB)
    # A name like ``_a=b.csv`` looks like a partition, so Spark does not treat it as hidden.
    return [path for path in paths if "/." in path or "=" not in path.partition("/")[2]]


def read_monthly_files(
    reader: DataFrameReader, root: str, file_glob: str = MONTHLY_FILES_GLOB
) -> DataFrame:
    """Read the CSV files one directory below ``root`` without opening any other files."""
    try:
        return reader.load(f"{root}/{file_glob}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    # A root with no matching files yields an empty DataFrame; a missing root still raises here.
    return reader.option("recursiveFileLookup", "true").load(root).filter(lit(False))
