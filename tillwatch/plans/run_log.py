"""Track pipeline stage status in a run log stored alongside the layers, readable by any process."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, desc, when

from tillwatch.operators.literals import create_literal_table
from tillwatch.schemas import LONG, STRING, TIMESTAMP_NTZ, schema
from tillwatch.sources.warehouse import TableSpec, Warehouse

FINISHED = "finished"
FAILED = "failed"
SUPERSEDING = "superseding"

# Use an external table so the log survives a reset of the layers.
RUN_LOG = TableSpec(
    "run_log",
    schema(
        run_no=LONG,
        inputs=STRING,
        stage=STRING,
        status=STRING,
        detail=STRING,
        logged_at=TIMESTAMP_NTZ,
    ),
    external=True,
    rebalance=False,
)


def read_run_log(warehouse: Warehouse) -> DataFrame:
    """Read the run log, which has a row for every finished or failed stage across all runs."""
    return warehouse.table(RUN_LOG).read()


class Run:
    """A pipeline run. Resumes the latest run if ``inputs`` match and ``last_stage`` is unfinished, else starts a new one."""

    def __init__(self, warehouse: Warehouse, inputs: str, last_stage: str):
        self._log = warehouse.table(RUN_LOG)
        self._inputs = inputs
        latest_run = (
            self._log.read()
            .groupBy("run_no", "inputs")
            .agg(
                collect_set(when(col("status") == FINISHED, col("stage"))).alias(
                    "finished"
                )
            )
            .orderBy(desc("run_no"))
            .first()
        )
        is_incomplete = latest_run is not None and last_stage not in latest_run.finished
        if is_incomplete and latest_run.inputs == inputs:
            self.number = latest_run.run_no
            self.finished = frozenset(latest_run.finished)
            return
        self.number = latest_run.run_no + 1 if latest_run else 1
        self.finished = frozenset()
        if is_incomplete:
            # This run will overwrite the incomplete run's output, so that run must never be resumed.
            self.record("", SUPERSEDING)

    def record(self, stage: str, status: str, detail: str = "") -> None:
        """Append a log entry for this run."""
        entry = (
            self.number,
            self._inputs,
            stage,
            status,
            detail,
            datetime.now(UTC).replace(tzinfo=None),
        )
        self._log.append(create_literal_table(self._log.spark, [entry], RUN_LOG.schema))
