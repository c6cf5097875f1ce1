"""Command-line interface with one subcommand per job, for scheduled or manual runs.

Cluster settings, the shared directory and all storage credentials come from the Spark configuration.
"""

import logging
from collections.abc import Sequence

from tillwatch.accounts.master import InvalidMasterError
from tillwatch.cli.arguments import parse_arguments
from tillwatch.plans.medallion import StageFailed
from tillwatch.quality.reconciliation import ReconciliationError

log = logging.getLogger("tillwatch")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit code is 1 for a failed stage or data quality check, and 2 for a usage error."""
    options = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.command(options)
    except StageFailed:
        log.exception("The chain stopped.")
        return 1
    except (InvalidMasterError, ReconciliationError) as error:
        log.error("%s", error)
        return 1
    return 0
