"""Tests for running an operator from the command line."""

from tests.llm.support import read_parquet_rows
from tillwatch.llm.__main__ import main


def test_job_writes_one_row_per_document(spark, small_book, tmp_path):
    main(["licence_scan", small_book, str(tmp_path / "scan.parquet")])
    assert len(read_parquet_rows(str(tmp_path), "scan")) == len(
        read_parquet_rows(small_book, "documents")
    )
