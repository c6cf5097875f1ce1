"""The commands' arguments. A command's help is the docstring of its function."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from os.path import abspath

from tillwatch.catalogue import discover_queries
from tillwatch.cli import commands
from tillwatch.functions.times import month_key
from tillwatch.plans.layers import ALL_LAYERS
from tillwatch.rules.rulebook import Thresholds
from tillwatch.session import is_relative_path


def parse_arguments(arguments: Sequence[str] | None = None) -> Namespace:
    """The chosen ``command`` and its options. Wrong usage ends the process before Spark is started."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if (
        options.command is commands.run
        and options.rebuild_accounts
        and not options.intake
    ):
        parser.error("--rebuild-accounts needs --intake")
    if options.command is commands.stream:
        needed = [schema.names for schema in commands.STREAMS[options.job].reads]
        if len(options.inbox) != len(needed):
            parser.error(
                f"{options.job} needs one --inbox for each of these sets of columns: {needed}"
            )
    return options


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillwatch", description="Card transaction monitoring on Spark."
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    stored = _warehouse_options()
    rules = _rule_options()
    result = _result_options()

    def command(
        function: Callable[[Namespace], None], *shared: ArgumentParser
    ) -> ArgumentParser:
        added = subparsers.add_parser(
            function.__name__,
            parents=shared,
            help=function.__doc__,
            description=function.__doc__,
        )
        added.set_defaults(command=function)
        return added

    run = command(commands.run, stored, rules)
    run.add_argument("feed", help="Parquet files of the raw feed")
    run.add_argument(
        "--reset", action="store_true", help="first drop the warehouse's tables"
    )
    run.add_argument(
        "--rebuild-accounts",
        action="store_true",
        help="then rebuild the account master",
    )
    run.add_argument(
        "--intake", metavar="PATH", help="Parquet files of candidate accounts"
    )

    command(commands.history, stored, result)

    accounts = command(commands.accounts, stored)
    accounts.add_argument("intake", help="Parquet files of candidate accounts")
    accounts.add_argument(
        "--merge",
        action="store_true",
        help="merge into the master instead of replacing it",
    )

    command(commands.land, stored).add_argument(
        "feed", help="Parquet files of the raw feed"
    )

    raw_source = command(commands.cleanse, stored).add_mutually_exclusive_group()
    raw_source.add_argument(
        "--csv",
        metavar="ROOT",
        help="read an export of the raw layer instead of its table",
    )
    raw_source.add_argument(
        "--csv-lines",
        metavar="ROOT",
        help="read a delivered drop, quarantining malformed lines",
    )

    cleansed_source = command(
        commands.label, stored, rules
    ).add_mutually_exclusive_group()
    cleansed_source.add_argument(
        "--csv",
        metavar="ROOT",
        help="read monthly CSV folders instead of the cleansed table",
    )
    cleansed_source.add_argument(
        "--month",
        action="append",
        type=month_key,
        help="label only this month, as 2024_03",
    )

    folders = command(commands.folders, stored, rules)
    for layer in ALL_LAYERS:
        folders.add_argument(
            layer.name,
            type=_absolute,
            help=f"the root of the {layer.name} monthly folders",
        )

    deliver = command(commands.deliver, stored, rules)
    deliver.add_argument("feed", help="Parquet files of the further raw rows")
    deliver.add_argument(
        "--id",
        help="the name by which a repeat of this delivery is known (default: from its files)",
    )

    amend = command(commands.amend, stored, rules, result)
    amend.add_argument(
        "amendments", help="Parquet files of corrections, late additions and voids"
    )
    amend.add_argument(
        "--posted",
        metavar="PATH",
        help="first load and label the book from these posted transactions",
    )

    stream = command(commands.stream, stored, rules)
    stream.add_argument("job", choices=commands.STREAMS)
    stream.add_argument(
        "--inbox",
        action="append",
        required=True,
        metavar="FOLDER",
        help="where Parquet files arrive",
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '5 minutes' or the like",
    )

    report = command(commands.report, stored, result)
    report.add_argument("name", choices=commands.REPORTS)
    report.add_argument(
        "--month",
        action="append",
        type=month_key,
        help="read only this month, as 2024_03",
    )

    command(commands.reconcile, stored, result)
    command(commands.reset, stored)

    query = command(commands.query, result)
    query.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="a name that 'queries' lists",
    )
    query.add_argument("data", help="the folder that holds the input tables")
    command(commands.queries)
    return parser


def _warehouse_options() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument(
        "--root",
        required=True,
        type=_absolute,
        help="the path or URI of the warehouse's folder",
    )
    options.add_argument(
        "--namespace",
        default="tillwatch",
        help="its catalog namespace (default: %(default)s)",
    )
    options.add_argument(
        "--table-format", default="parquet", help="parquet (the default) or orc"
    )
    options.add_argument(
        "--single-file", action="store_true", help="export one CSV file per month"
    )
    options.add_argument(
        "--plain-names",
        action="store_true",
        help="name exported folders 2024_03, not month=2024_03",
    )
    options.add_argument(
        "--no-gzip",
        action="store_true",
        help="keep the CSV folders beside the tables uncompressed",
    )
    options.add_argument(
        "--by-day",
        action="store_true",
        help="store new layers by day, for frequent small changes",
    )
    exports = options.add_mutually_exclusive_group()
    exports.add_argument(
        "--no-export", action="store_true", help="write tables only, and no CSV folders"
    )
    _add_key_value_option(
        exports,
        "--export",
        {layer.name: str for layer in ALL_LAYERS},
        "a layer's CSV root",
    )
    return options


def _rule_options() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    _add_key_value_option(
        options,
        "--threshold",
        {field.name: field.type for field in fields(Thresholds)},
        "a rule's limit",
    )
    return options


def _result_options() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument(
        "--output",
        metavar="PATH",
        help="write the result to this new folder instead of showing it",
    )
    options.add_argument(
        "--output-format", default="parquet", help="its format (default: %(default)s)"
    )
    return options


def _absolute(path: str) -> str:
    return abspath(path) if is_relative_path(path) else path


def _add_key_value_option(
    options: ArgumentParser, flag: str, types: Mapping[str, type], meaning: str
) -> None:
    """Add a repeatable ``flag NAME=VALUE``, whose names and value types are those of ``types``."""

    def assignment(text: str) -> tuple[str, object]:
        name, _, value = text.partition("=")
        if name not in types or not value:
            raise ArgumentTypeError(
                f"expected NAME=VALUE with one of the names {', '.join(types)}"
            )
        return name, types[name](value)

    description = f"set {meaning}; the names are {', '.join(types)}"
    options.add_argument(
        flag,
        type=assignment,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=description,
    )
