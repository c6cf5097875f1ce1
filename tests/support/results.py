"""Helpers for inspecting query results, physical plans and data files."""

import math
from pathlib import Path

import duckdb

from tillwatch.sources.inputs import ALL_INPUTS

SPARK_TYPE_NAMES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(data_dir):
    """Return an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for table in ALL_INPUTS:
        connection.read_parquet(table.path(data_dir)).create_view(table.name)
    return connection


def collect_sorted(df, *columns):
    """Collect the rows as sorted tuples, nulls first."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(
        zip(*[column.to_pylist() for column in arrow_table.columns], strict=True)
    )


def collect_by_key(df, key, *columns):
    """Collect ``columns`` into a dict keyed by ``key``, which must be unique."""
    rows = collect_sorted(df, key, *columns)
    assert len({row[0] for row in rows}) == len(rows), f"{key} repeats"
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}


def sort_rows(rows):
    def sort_key(row):
        floats_last = sorted(row, key=lambda value: isinstance(value, float))
        return [
            (
                type(value).__name__,
                round(value, 4) if isinstance(value, float) else value,
            )
            for value in floats_last
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_matches_sql(df, data_dir, sql):
    """Assert that ``df`` matches the DuckDB query's schema and rows, within floating-point tolerance."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        types = [
            SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
            for dtype in result.types
        ]
        expected_dtypes = list(zip(result.columns, types, strict=True))
        expected = sort_rows(result.fetchall())
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    actual = collect_sorted(df)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for got, wanted in zip(actual, expected, strict=True):
        assert all(map(_values_match, got, wanted)), f"{got} != {wanted}"


def physical_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def local_path(directory):
    return Path(str(directory).removeprefix("file:"))


def list_data_files(directory):
    """List the data files under ``directory`` by partition value or parent directory name, excluding ``_pending``."""
    files = {}
    for path in sorted(local_path(directory).rglob("part-*")):
        if "_pending" not in path.parts:
            files.setdefault(path.parent.name.split("=")[-1], []).append(path)
    return files


def rewritten(before, after):
    """Return the subdirectories whose files differ between two ``list_data_files`` results."""
    return sorted(
        name
        for name in before.keys() | after.keys()
        if before.get(name) != after.get(name)
    )


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return got == wanted
