"""Tests for the compression codec used for table data files."""

import pyarrow.parquet as pq
import pytest

from tests.support.books import write_tables
from tests.support.results import list_data_files, collect_sorted
from tests.support.rows import raw, settings
from tillwatch.plans.layers import Layers
from tillwatch.plans.medallion import MedallionPipeline
from tillwatch.sources.inputs import RAW


@pytest.mark.parametrize(
    ("chosen", "codec"),
    [({}, "ZSTD"), ({"spark.sql.parquet.compression.codec": "gzip"}, "GZIP")],
)
def test_layers_use_zstd_unless_session_overrides_codec(
    spark, warehouse, tmp_path, chosen, codec
):
    layers = Layers(warehouse)
    with settings(spark, chosen):
        MedallionPipeline(
            layers, RAW.path(write_tables(tmp_path, raw_transactions=[raw("a")]))
        ).run()
    for layer in (layers.raw, layers.silver, layers.gold):
        [file] = sum(list_data_files(layer.table.location).values(), [])
        assert pq.read_metadata(file).row_group(0).column(0).compression == codec
        assert collect_sorted(layer.read(), "transaction_id") == [("a",)]
