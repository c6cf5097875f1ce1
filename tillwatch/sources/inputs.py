"""Input table definitions. Each is a Parquet file or directory, named after the table, in one data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwatch import schemas


@dataclass(frozen=True)
class InputTable:
    """A named input and its declared schema."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``, which may be any path or URI that Spark can read."""
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read_path(self, spark: SparkSession, path: str) -> DataFrame:
        """Read Parquet data from ``path`` using this table's schema."""
        return spark.read.schema(self.schema).parquet(path)

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from ``data_dir``."""
        return self.read_path(spark, self.path(data_dir))


RAW = InputTable("raw_transactions", schemas.RAW_FEED)
CSV_LINES = InputTable("raw_csv_lines", schemas.CSV_LINE)
POSTED = InputTable("posted_transactions", schemas.POSTED)
AMENDMENTS = InputTable("amended_transactions", schemas.AMENDMENT)
REVIEWS = InputTable("fraud_reviews", schemas.REVIEW)
TRANSFERS = InputTable("payee_transfers", schemas.TRANSFER)
ACCOUNTS = InputTable("account_pool", schemas.ACCOUNT)
INTAKE = InputTable("account_intake", schemas.ACCOUNT_INTAKE)
MERCHANT_RULES = InputTable("merchant_rules", schemas.MERCHANT_RULE)
CURRENCIES = InputTable("country_currencies", schemas.COUNTRY_CURRENCY)
CITIES = InputTable("home_cities", schemas.CITY)

ALL_INPUTS = (
    RAW,
    CSV_LINES,
    POSTED,
    AMENDMENTS,
    REVIEWS,
    TRANSFERS,
    ACCOUNTS,
    INTAKE,
    MERCHANT_RULES,
    CURRENCIES,
    CITIES,
)
