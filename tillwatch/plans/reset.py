"""Reset a warehouse before a rebuild."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillwatch.accounts.master import MASTER_TABLE
from tillwatch.operators.literals import create_literal_table
from tillwatch.plans.amendments import POSTED_TABLE
from tillwatch.plans.layers import Layers
from tillwatch.plans.stages import LINE_QUARANTINE, QUARANTINE, REJECTS
from tillwatch.plans.versions import VERSIONS_TABLE
from tillwatch.schemas import BOOLEAN, LONG, STRING, schema
from tillwatch.sources.warehouse import Warehouse

RESET_REPORT_SCHEMA = schema(table_name=STRING, row_count=LONG, dropped=BOOLEAN)


def reset_layers(layers: Layers) -> list[str]:
    """Clear all batch job output, including that of earlier processes, and return the dropped table names."""
    return layers.reset(
        side_tables=(
            MASTER_TABLE,
            POSTED_TABLE,
            VERSIONS_TABLE,
            QUARANTINE,
            REJECTS,
            LINE_QUARANTINE,
        )
    )


def reset_with_report(warehouse: Warehouse) -> DataFrame:
    """Drop the warehouse's managed tables and report each table's prior row count and whether it was dropped."""
    spark = warehouse.spark
    table_names = [
        name
        for name, table_type in warehouse.list_tables().items()
        if table_type != "VIEW"
    ]
    tagged_dfs = [
        spark.table(warehouse.qualified(name)).select(lit(name).alias("table_name"))
        for name in table_names
    ]
    row_counts = (
        dict(
            reduce(DataFrame.union, tagged_dfs).groupBy("table_name").count().collect()
        )
        if table_names
        else {}
    )

    warehouse.reset()
    remaining_tables = warehouse.list_tables()
    report_rows = [
        (name, row_counts.get(name, 0), name not in remaining_tables)
        for name in table_names
    ]
    return create_literal_table(spark, report_rows, RESET_REPORT_SCHEMA)
