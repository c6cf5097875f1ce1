"""File-to-file pipeline for teams that exchange data only as monthly CSV folders."""

from tillwatch.plans import stages
from tillwatch.plans.layers import GOLD_LAYER, SILVER_LAYER, Layers
from tillwatch.rules.rulebook import DEFAULT_THRESHOLDS, Thresholds
from tillwatch.sources.csv_folders import MonthlyCsvDataset
from tillwatch.sources.csv_lines import read_lines_from_directories
from tillwatch.sources.warehouse import Warehouse


def run_folder_chain(
    warehouse: Warehouse,
    raw_root: str,
    cleansed_root: str,
    curated_root: str,
    single_file: bool = False,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> MonthlyCsvDataset:
    """Cleanse and label raw CSV files into monthly folders (e.g. ``2024_03``) and return the curated dataset.

    Each stage reads the previous layer's completed CSV output, so empty strings reach the rules as null.
    Both layers are also stored as tables. Malformed lines and rows without a valid timestamp are quarantined.
    A rerun overwrites the folders for the months it processes.
    """
    if len({root.rstrip("/") for root in (raw_root, cleansed_root, curated_root)}) < 3:
        raise ValueError(
            "Each layer needs a root of its own, because its monthly folders are replaced."
        )
    spark = warehouse.spark
    export_roots = {SILVER_LAYER.name: cleansed_root, GOLD_LAYER.name: curated_root}
    layers = Layers(warehouse, export_roots, single_file, plain_names=True)
    stages.build_silver(
        layers,
        stages.ingest_csv(warehouse, read_lines_from_directories(spark, raw_root)),
    )
    stages.build_gold(layers, layers.silver.export.read(spark), thresholds)
    return layers.gold.export
