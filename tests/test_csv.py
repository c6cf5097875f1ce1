"""Tests for monthly CSV datasets and untrusted CSV line parsing. The malformed lines are synthetic test data."""

import csv
import io
from itertools import product

import pytest
from hypothesis import Phase, given, strategies
from hypothesis import settings as hypothesis_settings
from pyspark.errors import AnalysisException

from tests.support.results import (
    collect_by_key,
    list_data_files,
    rewritten,
    collect_sorted,
)
from tests.support.rows import at, settings, table
from tillwatch import schemas
from tillwatch.plans.folder_chain import run_folder_chain
from tillwatch.plans.layers import RAW_LAYER, Layers, get_csv_folders
from tillwatch.plans.queries import silver_cleanse
from tillwatch.plans.stages import LINE_QUARANTINE, QUARANTINE, ingest_csv
from tillwatch.schemas import DOUBLE, LONG, STRING, TIMESTAMP_NTZ, schema
from tillwatch.sources.csv_folders import MonthlyCsvDataset
from tillwatch.sources.csv_lines import (
    read_lines_from_directories,
    read_lines_from_table,
    get_malformed_lines,
    parse_lines,
)
from tillwatch.sources.inputs import CSV_LINES

NOTES_SCHEMA = schema(
    first=STRING,
    number=LONG,
    amount=DOUBLE,
    time=TIMESTAMP_NTZ,
    year_month=STRING,
    last=STRING,
)
LINES_SCHEMA = schema(file_path=STRING, line_text=STRING)
SPECIAL_CHARS = ["a", " ", "\t", ",", '"', "\\", "#", "'", "\xa0", "\ufeff", "\0", "🛒"]


def make_note(number, month, text="x", amount=1.0):
    return (text, number, amount, at("10:00:00.000250"), month, text)


def csv_line(*leading_fields, quoting=csv.QUOTE_MINIMAL, last="GBP"):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="", quoting=quoting).writerow(
        [*leading_fields, *["x"] * (14 - len(leading_fields)), last]
    )
    return buffer.getvalue()


def test_special_characters_round_trip(spark, tmp_path):
    texts = [
        "".join(chars)
        for size in (1, 2, 3)
        for chars in product([*SPECIAL_CHARS, "\n", "\r"], repeat=size)
    ]
    df = table(
        spark,
        NOTES_SCHEMA,
        [
            make_note(i, "2024_01", text)
            for i, text in enumerate([*texts, None, "N/A", "007"])
        ],
    )
    dataset = MonthlyCsvDataset(str(tmp_path), NOTES_SCHEMA, "year_month")
    dataset.write(df)
    assert set(collect_sorted(dataset.read(spark))) ^ set(collect_sorted(df)) == set()


@hypothesis_settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@given(
    strategies.lists(
        strategies.tuples(
            strategies.text(), strategies.floats(allow_nan=False, allow_infinity=False)
        ),
        min_size=30,
    )
)
def test_arbitrary_values_round_trip_with_empty_strings_as_null(
    spark, tmp_path_factory, values
):
    dataset = MonthlyCsvDataset(
        str(tmp_path_factory.mktemp("csv")), NOTES_SCHEMA, "year_month"
    )
    dataset.write(
        table(
            spark,
            NOTES_SCHEMA,
            [make_note(i, "2024_01", *value) for i, value in enumerate(values)],
        )
    )
    expected = {i: (text or None, amount) for i, (text, amount) in enumerate(values)}
    assert collect_by_key(dataset.read(spark), "number", "last", "amount") == expected


def test_writes_single_file_per_month_and_overwrites_only_target_partition(
    spark, tmp_path
):
    dataset = MonthlyCsvDataset(
        str(tmp_path), NOTES_SCHEMA, "year_month", single_file=True
    )
    dataset.write(
        table(
            spark, NOTES_SCHEMA, [make_note(i, f"2024_0{i % 2 + 1}") for i in range(40)]
        ).repartition(4)
    )
    files_before = list_data_files(tmp_path)
    assert {month: len(files) for month, files in files_before.items()} == {
        "2024_01": 1,
        "2024_02": 1,
    }
    assert files_before["2024_01"][0].read_text().splitlines()[0] == ",".join(
        NOTES_SCHEMA.names
    )

    dataset.write(table(spark, NOTES_SCHEMA, [make_note(99, "2024_02")]))
    assert rewritten(files_before, list_data_files(tmp_path)) == ["2024_02"]
    dataset.write_empty(spark, ["2024_01"])
    assert collect_sorted(dataset.read(spark), "number") == [(99,)]


def test_reads_non_hive_directories_with_iso_timestamps(spark, tmp_path):
    (tmp_path / "2024_03").mkdir()
    (tmp_path / "2024_03" / "a.csv").write_bytes(
        b"Number,Timestamp\r\n1,2024-03-05T10:00:00.250Z\r\n2,2024-03-05 10:00:00\r\n"
    )
    df = MonthlyCsvDataset(
        str(tmp_path), schema(number=LONG, time=TIMESTAMP_NTZ), "month"
    ).read(spark)
    assert collect_sorted(df) == [
        (1, at("10:00:00.250"), "2024_03"),
        (2, at("10:00:00"), "2024_03"),
    ]


def test_read_raises_on_missing_root(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        MonthlyCsvDataset(str(tmp_path / "missing"), NOTES_SCHEMA, "year_month").read(
            spark
        )


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_parse_lines_preserves_special_characters(spark, quoting):
    texts = [
        "".join(chars)
        for size in range(4)
        for chars in product(SPECIAL_CHARS, repeat=size)
    ]
    lines_df = table(
        spark,
        LINES_SCHEMA,
        [
            (str(i), csv_line(text, quoting=quoting, last=text))
            for i, text in enumerate(texts)
        ],
    )
    expected = {(str(i), text or None, text or None) for i, text in enumerate(texts)}
    assert (
        set(
            collect_sorted(
                parse_lines(lines_df), "file_path", "transaction_id", "currency"
            )
        )
        ^ expected
        == set()
    )


def test_invalid_numbers_become_null_without_dropping_rows(spark):
    expected = {
        " 12 ": (12, 12.0),
        "-7": (-7, -7.0),
        "1.5": (None, 1.5),
        "+2e2": (None, 200.0),
        "9223372036854775808": (None, 9223372036854775808.0),
        **dict.fromkeys(
            ["", "ten", "1e999", "NaN", "Infinity", "0x10", "1f", "\t1", "1,000", "١"],
            (None, None),
        ),
    }
    lines_df = table(
        spark,
        LINES_SCHEMA,
        [(text, csv_line("id", text, "time", "type", "1", text)) for text in expected],
    )
    assert (
        collect_by_key(parse_lines(lines_df), "file_path", "account_number", "amount")
        == expected
    )


def test_malformed_lines_are_quarantined_without_affecting_valid_lines(
    spark, warehouse
):
    malformed_lines = [
        ("a", "too,few"),
        ("b", csv_line("too many") + ","),
        ("c", '"unclosed' + csv_line("quote")),
    ]
    parsed_df = ingest_csv(
        warehouse,
        table(spark, LINES_SCHEMA, [*malformed_lines, ("c", csv_line("sound"))]),
    )
    assert collect_sorted(parsed_df, "transaction_id") == [("sound",)]
    assert collect_sorted(warehouse.table(LINE_QUARANTINE).read()) == malformed_lines


def test_file_and_table_sources_parse_identically(spark, crowded_book, tmp_path):
    captured_df = CSV_LINES.read(spark, crowded_book).replace(
        "2024_01/b.csv", "2024_01/b +%c.csv"
    )
    for file_path, _, text in collect_sorted(captured_df):
        (tmp_path / file_path).parent.mkdir(parents=True, exist_ok=True)
        with (tmp_path / file_path).open("a", encoding="utf-8") as file:
            file.write(text + "\n")
    file_lines_df = read_lines_from_directories(spark, str(tmp_path))
    table_lines_df = read_lines_from_table(captured_df)
    assert collect_sorted(parse_lines(file_lines_df)) == collect_sorted(
        parse_lines(table_lines_df)
    )
    assert (
        collect_sorted(get_malformed_lines(file_lines_df))
        == collect_sorted(get_malformed_lines(table_lines_df))
        != []
    )


def payment_line(
    transaction_id,
    txn_time="2024-03-05 10:00:00",
    amount="10",
    name="Shop",
    country="uk",
):
    return f"{transaction_id},1,{txn_time},Payment,100,{amount},90,completed,Chip,Food,pos,{name},Town,{country},GBP"


def write_file(root, path, *lines, header="header"):
    (root / path).parent.mkdir(parents=True, exist_ok=True)
    (root / path).write_text("\n".join([header, *lines, ""]), encoding="utf-8")
    return str(root)


def test_ingest_preserves_valid_lines_and_reports_malformed_lines_and_hidden_files(
    spark, warehouse, tmp_path
):
    merchant_names = {
        "noncharacters": "G\uffffB\ufffe1P",
        "after a blank header": "Shop",
    }
    write_file(
        tmp_path,
        "2024_03/a.csv",
        payment_line("noncharacters", name=merchant_names["noncharacters"]),
        "too,short",
    )
    write_file(
        tmp_path, "2024_03/b.csv", payment_line("after a blank header"), header=""
    )
    write_file(tmp_path, "2024_03/_late.csv", payment_line("hidden"))
    parsed_df = ingest_csv(warehouse, read_lines_from_directories(spark, str(tmp_path)))
    assert (
        collect_by_key(parsed_df, "transaction_id", "merchant_name") == merchant_names
    )
    assert collect_by_key(
        warehouse.table(LINE_QUARANTINE).read(), "file_path", "line_text"
    ) == {
        "2024_03/_late.csv": None,
        "2024_03/a.csv": "too,short",
    }


def test_drops_only_header_when_file_is_split_across_partitions(spark, tmp_path):
    lines = [payment_line(f"{i:04d}") for i in range(2000)]
    root = write_file(tmp_path, "2024_03/a.csv", *lines, header=lines[0])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        assert collect_sorted(
            read_lines_from_directories(spark, root), "line_text"
        ) == list(zip(lines))


def test_silver_cleanse_isolates_unclosed_quote_and_nulls_non_finite_amounts(
    spark, tmp_path
):
    lines = [
        payment_line("a", name='"Shop'),
        payment_line("b", amount="NaN"),
        payment_line("c", amount="1e999"),
    ]
    root = write_file(
        tmp_path, "2024_03/a.csv", *lines, "d,1,2024-03-05 10:00:00", payment_line("e")
    )
    assert collect_by_key(
        silver_cleanse(spark, "", root), "transaction_id", "amount"
    ) == {"b": None, "c": None, "e": 10.0}


@pytest.mark.parametrize(
    "spoilt", [payment_line("a", name='"Shop'), "a,1,2024-03-05 10:00:00"]
)
def test_export_reader_fails_on_malformed_record(spark, tmp_path, spoilt):
    root = write_file(
        tmp_path,
        "2024_03/a.csv",
        spoilt,
        payment_line("b"),
        payment_line("c", name='"Shop, Inc"'),
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        get_csv_folders(RAW_LAYER, root).read(spark).select("transaction_id").collect()


def test_export_reader_nulls_non_finite_amounts_and_fails_on_hidden_file(
    spark, tmp_path
):
    dataset = get_csv_folders(
        RAW_LAYER,
        write_file(tmp_path, "2024_03/a.csv", payment_line("a", amount="NaN")),
    )
    assert collect_sorted(dataset.read(spark), "amount") == [(None,)]
    write_file(tmp_path, "2024_03/_late.csv", payment_line("b"))
    with pytest.raises(ValueError, match="2024_03/_late.csv"):
        dataset.read(spark)


def test_folder_chain_writes_non_hive_directories_and_overwrites_on_rerun(
    spark, warehouse, tmp_path
):
    april_line = payment_line("b", "2024-04-01 10:00:00", country="  ")
    roots = [
        str(tmp_path / layer_name) for layer_name in ("raw", "cleansed", "curated")
    ]
    for amount in ("10", "2500"):
        write_file(
            tmp_path,
            "raw/2024_03/a.csv",
            payment_line("a", amount=amount),
            april_line,
            payment_line("c", "?"),
            "?",
        )
        curated_df = run_folder_chain(warehouse, *roots, single_file=True).read(
            spark, with_folder_name=True
        )

    assert collect_by_key(
        curated_df, "transaction_id", "folder_name", "fraud_type", "monitor_type"
    ) == {
        "a": ("2024_03", "high_amount", None),
        "b": ("2024_04", None, None),
    }
    for layer_name, columns in [
        ("cleansed", schemas.SILVER.names),
        ("curated", schemas.GOLD.names),
    ]:
        files = sorted((tmp_path / layer_name).glob("*/*.csv"))
        assert [file.parent.name for file in files] == ["2024_03", "2024_04"]
        assert {file.read_text().splitlines()[0] for file in files} == {
            ",".join(columns)
        }
    assert (
        Layers(warehouse).gold.months()
        == Layers(warehouse).silver.months()
        == ["2024_03", "2024_04"]
    )
    assert [
        warehouse.table(spec).read().count() for spec in (LINE_QUARANTINE, QUARANTINE)
    ] == [1, 1]
    with pytest.raises(ValueError, match="root of its own"):
        run_folder_chain(warehouse, roots[0], roots[0], roots[2])
