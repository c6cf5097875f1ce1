"""Batch jobs that read the input tables in a data directory and write their results to storage.

Each job runs in a new warehouse in the cluster's shared directory and returns rows read back from its output.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillwatch.cleansing.standardise import summarise_rejects
from tillwatch.functions.times import calendar_columns
from tillwatch.functions.transactions import has_time
from tillwatch.plans import reload, stages
from tillwatch.plans.amendments import PostedBook
from tillwatch.plans.journal import write_journal
from tillwatch.plans.layers import (
    GOLD_LAYER,
    RAW_LAYER,
    SILVER_LAYER,
    Layers,
    get_csv_folders,
)
from tillwatch.plans.medallion import MedallionPipeline
from tillwatch.plans.versions import VersionHistory
from tillwatch.rules.labels import LABEL_SUMMARY_COLUMNS, curate
from tillwatch.schemas import TIMESTAMP_NTZ
from tillwatch.session import checkpoint, generate_scratch_path
from tillwatch.sources.csv_lines import (
    read_lines_from_directories,
    read_lines_from_table,
)
from tillwatch.sources.inputs import AMENDMENTS, CSV_LINES, POSTED, RAW
from tillwatch.sources.warehouse import Warehouse

SECOND_LOAD_FROM = datetime(2024, 12, 1)


def raw_land_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw feed partitioned by delivery month and return a summary of each month."""
    layers = Layers(Warehouse.scratch(spark, "land"))
    stages.land_raw(layers, RAW.read(spark, data_dir))
    return stages.summarise_deliveries(layers.raw.read())


def raw_export_csv(
    spark: SparkSession, data_dir: str, single_file: bool = False
) -> DataFrame:
    """Export the raw feed as one CSV folder per delivery month and read it back."""
    csv_dataset = get_csv_folders(
        RAW_LAYER, generate_scratch_path(spark, "raw_csv"), single_file
    )
    csv_dataset.write(stages.with_delivery_month(RAW.read(spark, data_dir)))
    return csv_dataset.read(spark)


def captured_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse monthly CSV files stored as a table of lines into the raw schema, quarantining malformed lines."""
    return stages.ingest_csv(
        Warehouse.scratch(spark, "ingest"),
        read_lines_from_table(CSV_LINES.read(spark, data_dir)),
    )


def silver_cleanse(
    spark: SparkSession,
    data_dir: str,
    csv_root: str | None = None,
    is_export: bool = False,
) -> DataFrame:
    """Cast, standardise and deduplicate the raw feed by ID, then store and export it by month.

    If ``csv_root`` is set, raw rows are read from its monthly CSV folders instead of the table. Files are parsed line
    by line and malformed lines are quarantined. Set ``is_export`` if this library wrote the folders; multiline values
    are then supported, and a malformed record raises an error.
    """
    layers = Layers.exported(Warehouse.scratch(spark, "silver"))
    if csv_root is None:
        raw_df = RAW.read(spark, data_dir)
    elif is_export:
        raw_df = get_csv_folders(RAW_LAYER, csv_root).read(spark)
    else:
        raw_df = stages.ingest_csv(
            layers.warehouse, read_lines_from_directories(spark, csv_root)
        )
    stages.build_silver(layers, raw_df)
    return layers.silver.read()


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every raw row rejected during cleansing with its reason, so that no row is dropped silently."""
    return summarise_rejects(
        stages.store_rejects(
            Warehouse.scratch(spark, "rejects"), RAW.read(spark, data_dir)
        )
    )


def gold_curate(
    spark: SparkSession, data_dir: str, csv_root: str | None = None
) -> DataFrame:
    """Add fraud and monitoring labels to the posted transactions, then store and export them by month.

    If ``csv_root`` is set, cleansed rows are read from its monthly CSV folders instead of the table.
    """
    cleansed_df = (
        get_csv_folders(SILVER_LAYER, csv_root).read(spark)
        if csv_root
        else POSTED.read(spark, data_dir)
    )
    layers = Layers.exported(Warehouse.scratch(spark, "gold"))
    stages.build_gold(layers, cleansed_df)
    return layers.gold.read()


def gold_single_month(
    spark: SparkSession, data_dir: str, month: str = "2024_03"
) -> DataFrame:
    """Store the posted transactions by month, then label one month without reading or writing the others."""
    layers = Layers.exported(Warehouse.scratch(spark, "month"))
    posted_df = POSTED.read(spark, data_dir).filter(has_time())
    layers.silver.table.overwrite(posted_df.withColumns(calendar_columns("txn_time")))
    stages.relabel_months(layers, [month])
    return layers.gold.read([month]).select(*LABEL_SUMMARY_COLUMNS)


def curated_export_csv(
    spark: SparkSession, data_dir: str, single_file: bool = False
) -> DataFrame:
    """Export the labelled transactions as one CSV folder per month and read them back with the gold schema."""
    csv_dataset = get_csv_folders(
        GOLD_LAYER, generate_scratch_path(spark, "curated_csv"), single_file
    )
    csv_dataset.write(curate(POSTED.read(spark, data_dir)))
    return csv_dataset.read(spark)


def medallion_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land, cleanse and label the raw feed, storing and exporting every layer, and return the curated layer."""
    layers = Layers.exported(Warehouse.scratch(spark, "medallion"))
    MedallionPipeline(layers, RAW.path(data_dir)).run()
    return layers.gold.read()


def late_rows_month_reload(
    spark: SparkSession, data_dir: str, since: datetime = SECOND_LOAD_FROM
) -> DataFrame:
    """Load rows that landed before ``since``, apply the rest incrementally, and report the changes per month."""
    layers = Layers(Warehouse.scratch(spark, "reload"))
    raw_df = RAW.read(spark, data_dir)
    in_delivery = col("landed_at") >= lit(since.isoformat()).cast(TIMESTAMP_NTZ)

    stages.build_silver(layers, raw_df.filter(~in_delivery))
    stages.build_gold(layers, layers.silver.read())
    before_df = checkpoint(reload.compute_monthly_totals(layers.gold.read()))
    changed_months = reload.apply_delivery(layers, raw_df.filter(in_delivery))
    return reload.build_reload_report(
        before_df, reload.compute_monthly_totals(layers.gold.read()), changed_months
    )


def amendment_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the posted transactions by month and merge corrections, late inserts and voids into them."""
    book = PostedBook(Warehouse.scratch(spark, "amend"))
    book.load(POSTED.read(spark, data_dir))
    book.amend(AMENDMENTS.read(spark, data_dir))
    return book.read()


def amendment_relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every alert raised, changed or cleared by the amendments, including on nearby unamended transactions."""
    layers = Layers(Warehouse.scratch(spark, "relabel"))
    book = PostedBook(layers.warehouse)
    book.load(POSTED.read(spark, data_dir))
    stages.build_gold(layers, book.read())
    return book.amend_and_relabel(AMENDMENTS.read(spark, data_dir), layers.gold)


def transaction_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every effective version of each transaction with its validity period (SCD Type 2)."""
    history = VersionHistory(Warehouse.scratch(spark, "versions"))
    history.load(POSTED.read(spark, data_dir))
    history.amend(AMENDMENTS.read(spark, data_dir))
    return history.read()


def chronological_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign global and per-month sequence numbers in chronological order and write a sorted journal."""
    return write_journal(
        POSTED.read(spark, data_dir), generate_scratch_path(spark, "journal")
    )
