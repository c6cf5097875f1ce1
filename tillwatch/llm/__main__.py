"""Run one training-data operator over a folder of tables, and store its result as Parquet."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from tillwatch.llm import queries
from tillwatch.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    jobs = {
        name: job
        for name, job in functions
        if job.__module__ == queries.__name__ and not name.startswith("_")
    }
    parser = ArgumentParser(prog="python -m tillwatch.llm", description=__doc__)
    parser.add_argument("job", choices=jobs)
    parser.add_argument("data", help="the folder that holds the input tables")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    jobs[args.job](build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
