"""Entry point for the end-to-end medallion pipeline: reset, account master, land, cleanse, label.

Each stage reads the previous stage's stored output and overwrites its own. After a failure, rerunning with
the same inputs skips completed stages and produces the same result as an uninterrupted run.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from tillwatch.accounts.master import build_master, write_master
from tillwatch.plans.layers import Layers
from tillwatch.plans.reset import reset_layers
from tillwatch.plans.run_log import FAILED, FINISHED, Run
from tillwatch.plans.stages import build_gold, build_silver, land_raw
from tillwatch.rules.rulebook import DEFAULT_THRESHOLDS, Thresholds
from tillwatch.sources.inputs import INTAKE, RAW

log = logging.getLogger(__name__)


class StageFailed(RuntimeError):
    """Raised when a pipeline stage fails. Downstream stages are not run."""

    def __init__(self, run_no: int, stage: str):
        super().__init__(
            f"Run {run_no} failed in the stage '{stage}'. Start it again to resume there."
        )
        self.stage = stage


@dataclass(frozen=True)
class RunReport:
    """The stages skipped because an earlier attempt completed them, and the outcome of each stage that ran."""

    run_no: int
    skipped: list[str]
    outcomes: dict[str, str]


@dataclass(frozen=True)
class MedallionPipeline:
    """A resumable pipeline run over the feed at ``feed_path``.

    ``reset`` first drops the warehouse's managed tables. ``rebuild_accounts`` then rebuilds the account
    master from the candidate records at ``intake_path``.
    """

    layers: Layers
    feed_path: str
    intake_path: str | None = None
    reset: bool = False
    rebuild_accounts: bool = False
    thresholds: Thresholds = DEFAULT_THRESHOLDS

    def __post_init__(self) -> None:
        if self.rebuild_accounts and not self.intake_path:
            raise ValueError(
                "Rebuilding the account master needs the path of the account intake."
            )

    def run(self) -> RunReport:
        """Run the pending stages in order. Raises :class:`StageFailed` on the first error."""
        stages = self._stages()
        run = Run(
            self.layers.warehouse, self._describe_inputs(), last_stage=list(stages)[-1]
        )
        skipped = [name for name in stages if name in run.finished]
        if skipped:
            log.info("Resuming run %d after the stages %s.", run.number, skipped)
        outcomes = {}
        for name, run_stage in stages.items():
            if name in skipped:
                continue
            try:
                outcomes[name] = run_stage()
            except Exception as error:
                run.record(name, FAILED, str(error))
                raise StageFailed(run.number, name) from error
            run.record(name, FINISHED, outcomes[name])
        return RunReport(run.number, skipped, outcomes)

    def reset_tables(self) -> str:
        """Drop the managed tables to remove all data from previous feeds."""
        return f"dropped {reset_layers(self.layers)}"

    def build_accounts(self) -> str:
        """Rebuild the account master."""
        intake_df = INTAKE.read_path(self.layers.spark, self.intake_path)
        return f"{write_master(self.layers.warehouse, build_master(intake_df)).count()} accounts"

    def land(self) -> str:
        """Ingest the feed into the raw layer."""
        return f"months {land_raw(self.layers, RAW.read_path(self.layers.spark, self.feed_path))}"

    def cleanse(self) -> str:
        """Build the cleansed layer from the stored raw layer."""
        report = build_silver(self.layers, self.layers.raw.read())
        return f"months {report.months}, {report.quarantined_rows} rows quarantined"

    def label(self) -> str:
        """Build the curated layer from the stored cleansed layer."""
        return f"months {build_gold(self.layers, self.layers.silver.read(), self.thresholds)}"

    def _stages(self) -> dict[str, Callable[[], str]]:
        stages = {}
        if self.reset:
            stages["reset"] = self.reset_tables
        if self.rebuild_accounts:
            stages["accounts"] = self.build_accounts
        return stages | {
            "land": self.land,
            "cleanse": self.cleanse,
            "label": self.label,
        }

    def _describe_inputs(self) -> str:
        """Return a fingerprint of the enabled stages, export settings and input file paths, sizes and mtimes."""
        paths = (
            [self.feed_path, self.intake_path]
            if self.rebuild_accounts
            else [self.feed_path]
        )
        files_df = (
            self.layers.spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(paths)
        )
        digest = files_df.agg(
            F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
        ).first()[0]
        export_settings = (
            sorted(self.layers.export_roots.items()),
            self.layers.single_file,
        )
        if self.layers.compressed:
            export_settings += (sorted(self.layers.compressed),)
        return f"stages {'>'.join(self._stages())}, exports {export_settings}, files {digest}"
