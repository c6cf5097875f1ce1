"""Tests for the CLI commands. Each call uses a fresh catalog namespace to simulate separate scheduler runs."""

import pyarrow.parquet as pq
import pytest

from tests.support.books import write_tables
from tests.support.results import collect_by_key, list_data_files, collect_sorted
from tests.support.rows import amendment, at, posted, raw, make_raw_df, table
from tillwatch import schemas
from tillwatch.accounts.master import read_master
from tillwatch.catalogue import discover_queries
from tillwatch.cli import main
from tillwatch.cli.commands import STREAMS
from tillwatch.plans.layers import Layers
from tillwatch.plans.stages import LINE_QUARANTINE
from tillwatch.session import generate_unique_name
from tillwatch.sources.inputs import AMENDMENTS, INTAKE, POSTED, RAW
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming.job import LandingDirectory

FEED = [
    raw("large", amount=2500.0),
    raw("small", "2024-04-01 10:00:00"),
    raw("timeless", "junk"),
]


@pytest.fixture
def inputs(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("inputs"),
        raw_transactions=FEED,
        account_intake=[
            {"intake_id": 1, "account_number": 1, "current_balance": 300.0},
            {"intake_id": 2, "account_number": 1, "current_balance": 400.0},
        ],
        posted_transactions=[posted("a", "10:00:00"), posted("b", "11:00:00")],
        amended_transactions=[amendment(1, "a", "10:00:00", amount=3000.0)],
    )


@pytest.fixture
def command(spark, tmp_path):
    def run_command(*args):
        return main(
            [
                *map(str, args),
                "--root",
                str(tmp_path / "bank"),
                "--namespace",
                generate_unique_name("test"),
            ]
        )

    return run_command


@pytest.fixture
def reopened(spark, tmp_path):
    return lambda: Layers(
        Warehouse(spark, generate_unique_name("test"), str(tmp_path / "bank"))
    )


def read_fraud_types(layers):
    return collect_by_key(layers.gold.read(), "transaction_id", "fraud_type")


def test_layers_reconcile_after_full_run_and_incremental_delivery(
    spark, command, reopened, inputs, tmp_path
):
    export_dir = tmp_path / "for analysts"
    assert (
        command(
            "run",
            RAW.path(inputs),
            "--export",
            f"curated={export_dir}",
            "--single-file",
        )
        == 0
    )
    assert {
        month: len(files) for month, files in list_data_files(export_dir).items()
    } == {"2024_03": 1, "2024_04": 1}

    write_tables(
        inputs,
        raw_transactions=[
            raw("large", "2024-04-02 10:00:00"),
            raw("new", amount=2000.0),
        ],
    )
    assert command("deliver", RAW.path(inputs), "--no-export") == 0
    assert read_fraud_types(reopened()) == {
        "large": "",
        "small": "",
        "new": "high_amount",
    }

    assert command("reconcile", "--output", tmp_path / "balance") == 0
    reconciliation_df = spark.read.parquet(str(tmp_path / "balance"))
    assert collect_by_key(reconciliation_df, "year_month", "raw_rows", "gold_rows") == {
        "2024_03": (2, 1),
        "2024_04": (2, 2),
        "unknown": (1, 0),
    }


def test_stages_run_individually_from_csv_with_threshold_overrides(
    command, reopened, inputs, tmp_path, capsys
):
    assert command("land", RAW.path(inputs)) == 0
    assert command("cleanse", "--csv", tmp_path / "bank/csv/raw") == 0
    assert command("reconcile") == 1
    assert (
        command(
            "label",
            "--csv",
            tmp_path / "bank/csv/cleansed",
            "--threshold",
            "high_amount=5",
        )
        == 0
    )
    assert (
        command("label", "--month", "2024_03", "--threshold", "high_amount=9000") == 0
    )
    assert read_fraud_types(reopened()) == {"large": "", "small": "high_amount"}

    assert command("report", "label_totals", "--month", "2024_04") == 0
    stdout = capsys.readouterr().out
    assert "high_amount" in stdout and "2024_03" not in stdout

    assert command("reset") == 0
    assert read_fraud_types(reopened()) == {}


def test_untrusted_files_are_cleansed_line_by_line(command, reopened, tmp_path):
    (tmp_path / "drop/2024_03").mkdir(parents=True)
    valid_line = ",".join(str(FEED[0][name]) for name in schemas.RAW.names)
    # The malformed line is synthetic test data.
    (tmp_path / "drop/2024_03/a.csv").write_text(f'header\n"broken\n{valid_line}\n')
    assert command("cleanse", "--csv-lines", tmp_path / "drop", "--no-export") == 0
    assert collect_sorted(reopened().silver.read(), "transaction_id") == [("large",)]
    assert collect_sorted(reopened().warehouse.table(LINE_QUARANTINE).read()) == [
        ("2024_03/a.csv", '"broken')
    ]
    assert command("reset") == 0
    assert collect_sorted(reopened().warehouse.table(LINE_QUARANTINE).read()) == []


def test_accounts_are_built_merged_and_reset(command, reopened, inputs):
    assert command("accounts", INTAKE.path(inputs)) == 0
    assert collect_sorted(read_master(reopened().warehouse), "current_balance") == [
        (300.0,)
    ]
    assert command("accounts", INTAKE.path(inputs), "--merge") == 0
    assert collect_sorted(read_master(reopened().warehouse), "current_balance") == [
        (400.0,)
    ]
    assert command("reset") == 0
    assert collect_sorted(read_master(reopened().warehouse)) == []


def test_amend_requires_posted_transactions_and_dedicated_warehouse(
    command, reopened, inputs
):
    with pytest.raises(SystemExit, match="--posted"):
        command("amend", AMENDMENTS.path(inputs))
    assert (
        command(
            "amend",
            AMENDMENTS.path(inputs),
            "--posted",
            POSTED.path(inputs),
            "--no-export",
        )
        == 0
    )
    assert read_fraud_types(reopened()) == {"a": "high_amount", "b": ""}

    assert command("run", RAW.path(inputs), "--no-export") == 0
    with pytest.raises(SystemExit, match="needs its own"):
        command("amend", AMENDMENTS.path(inputs))


def test_folders_command_writes_non_hive_month_directories(command, tmp_path):
    (tmp_path / "drop/2024_04").mkdir(parents=True)
    line = "a,1,2024-03-05 10:00:00,Payment,3000,2500,500,completed,Chip,Food,pos,Shop,Town,uk,GBP"
    (tmp_path / "drop/2024_04/a.csv").write_text(f"header\n{line}\n")
    assert (
        command(
            "folders",
            tmp_path / "drop",
            tmp_path / "cleansed",
            tmp_path / "curated",
            "--single-file",
        )
        == 0
    )
    [file] = (tmp_path / "curated/2024_03").glob("*.csv")
    assert "high_amount" in file.read_text()


def test_stream_processes_available_data_and_stops(spark, command, reopened, tmp_path):
    LandingDirectory(str(tmp_path / "inbox"), schemas.RAW_FEED).deliver(
        make_raw_df(spark, *FEED)
    )
    assert command("stream", "cleansing", "--inbox", tmp_path / "inbox") == 0
    assert collect_sorted(reopened().silver.read(), "transaction_id") == [
        ("large",),
        ("small",),
    ]


@pytest.mark.parametrize("job", STREAMS)
def test_stream_runs_with_only_declared_columns(spark, command, tmp_path, job):
    row = posted(
        "a",
        "10:00:00",
        amount=2500.0,
        country="USA",
        opened_on=at("10:00:00").date(),
        confirmed_fraud=True,
    )
    options = []
    for i, input_schema in enumerate(STREAMS[job].reads):
        landing_dir = LandingDirectory(str(tmp_path / f"inbox{i}"), input_schema)
        landing_dir.deliver(
            table(
                spark,
                input_schema,
                [FEED[0] if schemas.RAW["txn_time"] in input_schema.fields else row],
            )
        )
        options += ["--inbox", landing_dir.folder]
    assert command("stream", job, *options, "--no-export") == 0
    assert any(
        pq.read_metadata(file).num_rows
        for files in list_data_files(tmp_path / "bank").values()
        for file in files
    )


def test_failed_stage_exits_nonzero_and_is_recorded_in_history(
    command, tmp_path, capsys
):
    (tmp_path / "feed.parquet").write_text("not Parquet")
    assert command("run", tmp_path / "feed.parquet") == 1
    assert command("history") == 0
    assert "land|failed" in capsys.readouterr().out


def test_named_queries_are_listed_and_run(spark, inputs, tmp_path, capsys):
    assert main(["queries"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_queries()
    )
    assert (
        main(
            [
                "query",
                "time_band_mix",
                inputs,
                "--output",
                str(tmp_path / "mix"),
                "--output-format",
                "json",
            ]
        )
        == 0
    )
    assert collect_sorted(
        spark.read.json(str(tmp_path / "mix")), "time_band", "txn_count"
    ) == [("DAY", 2)]


@pytest.mark.parametrize(
    "arguments",
    [
        ["run", "feed", "--rebuild-accounts"],
        ["label", "--threshold", "high_amount=much"],
        ["label", "--threshold", "unheard_of=1"],
        ["label", "--month", "2024-03"],
        ["land", "feed", "--export", "bronze=folder"],
        ["stream", "review_matches", "--inbox", "only one"],
    ],
)
def test_rejects_invalid_arguments(command, arguments):
    with pytest.raises(SystemExit, match="2"):
        command(*arguments)
