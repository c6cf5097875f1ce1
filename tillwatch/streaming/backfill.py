"""Backfill a streaming job by replaying rows from stored tables in batches ordered by arrival time."""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillwatch.session import run_concurrently
from tillwatch.streaming.job import LandingDirectory, StreamJob


@dataclass(frozen=True)
class BackfillSource:
    """Historical rows and the non-null date or timestamp column that records their arrival."""

    rows: DataFrame
    arrival_column: str = "landed_at"

    def deliveries(self, count: int) -> list[DataFrame]:
        """Split the rows into ``count`` arrival-time intervals of equal length."""
        arrival = col(self.arrival_column)
        min_arrival, max_arrival = self.rows.agg(F.min(arrival), F.max(arrival)).first()
        if min_arrival is None:
            return [self.rows] * count

        def is_before_cutoff(interval: int) -> Column:
            cutoff = min_arrival + (max_arrival - min_arrival) * interval / count
            return arrival < lit(cutoff.isoformat()).cast(
                self.rows.schema[self.arrival_column].dataType
            )

        cutoff_conditions = [
            lit(False),
            *map(is_before_cutoff, range(1, count)),
            lit(True),
        ]
        return [
            self.rows.filter(before_end & ~before_start)
            for before_start, before_end in pairwise(cutoff_conditions)
        ]


def backfill(
    job: StreamJob, *sources: BackfillSource, num_deliveries: int = 3
) -> DataFrame:
    """Run ``job`` over ``sources``, one per input stream, and return its output.

    After each delivery the job resumes from its checkpoint, processes the new files and stops, just as
    in a scheduled run.
    """
    landing_dirs = [
        LandingDirectory(job.warehouse.path("inbox", job.name, str(index)), schema)
        for index, schema in enumerate(job.reads)
    ]
    for delivery_dfs in zip(
        *[source.deliveries(num_deliveries) for source in sources], strict=True
    ):
        writes = [
            partial(landing_dir.deliver, df)
            for landing_dir, df in zip(landing_dirs, delivery_dfs, strict=True)
        ]
        run_concurrently(job.warehouse.spark, *writes)
        job.catch_up(*landing_dirs)
    return job.read()
