"""CLI command handlers. Each resolves its inputs and outputs from the parsed options and calls the library."""

import logging
from argparse import Namespace

from pyspark.sql import DataFrame

from tillwatch.accounts import master
from tillwatch.catalogue import discover_queries
from tillwatch.plans import stages
from tillwatch.plans.amendments import PostedBook
from tillwatch.plans.folder_chain import run_folder_chain
from tillwatch.plans.layers import RAW_LAYER, SILVER_LAYER, Layers, get_csv_folders
from tillwatch.plans.medallion import MedallionPipeline
from tillwatch.plans.reload import apply_delivery
from tillwatch.plans.reset import reset_layers
from tillwatch.plans.run_log import read_run_log
from tillwatch.quality.reconciliation import reconcile_layers
from tillwatch.reports import alerts, worklists
from tillwatch.rules.rulebook import Thresholds
from tillwatch.session import build_session
from tillwatch.sources.csv_lines import read_lines_from_directories
from tillwatch.sources.inputs import AMENDMENTS, INTAKE, POSTED, RAW
from tillwatch.sources.merge import compute_delivery_fingerprint
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming.feeds import (
    DeduplicationStream,
    StatelessAlertStream,
    ReviewJoinStream,
)
from tillwatch.streaming.job import LandingDirectory, StreamJob
from tillwatch.streaming.layers import CleansingStream, EndToEndStream, LabellingStream
from tillwatch.streaming.sessions import ForeignSessionStream
from tillwatch.streaming.totals import (
    DeclineWindowStream,
    LateRowRoutingStream,
    LatestBalanceStream,
)

log = logging.getLogger(__name__)

STREAMS = {
    job.name: job
    for job in (
        EndToEndStream,
        CleansingStream,
        LabellingStream,
        StatelessAlertStream,
        DeduplicationStream,
        ReviewJoinStream,
        DeclineWindowStream,
        ForeignSessionStream,
        LatestBalanceStream,
        LateRowRoutingStream,
    )
}

# Reports that depend only on the gold layer.
REPORTS = {
    "label_totals": alerts.label_totals,
    "flag_rates": alerts.flag_rates,
    "exposure_cube": alerts.exposure_cube,
    "merchant_fraud_rates": alerts.merchant_fraud_rates,
    "riskiest_accounts": worklists.riskiest_accounts,
    "alert_cases": worklists.alert_cases,
    "audit_sample": worklists.stratified_sample,
}


def run(options: Namespace) -> None:
    """Ingest, cleanse and label a feed. Rerunning the same command after a failure resumes at the failed stage."""
    pipeline = MedallionPipeline(
        _build_layers(options),
        options.feed,
        options.intake,
        options.reset,
        options.rebuild_accounts,
        _thresholds(options),
    )
    log.info("Finished run %d.", pipeline.run().run_no)


def history(options: Namespace) -> None:
    """List the completed and failed stages of previous runs, newest first."""
    _write_or_show(
        read_run_log(_build_layers(options).warehouse)
        .drop("inputs")
        .orderBy("logged_at", ascending=False),
        options,
    )


def accounts(options: Namespace) -> None:
    """Build or upsert the account master and show a preview."""
    warehouse = _build_layers(options).warehouse
    intake_df = INTAKE.read_path(warehouse.spark, options.intake)
    if options.merge:
        master.upsert_master(warehouse, intake_df).groupBy("outcome").count().show()
    else:
        master.write_master(warehouse, master.build_master(intake_df))
    master.preview_accounts(master.read_master(warehouse)).show()


def land(options: Namespace) -> None:
    """Ingest a feed into the raw layer, overwriting the arrival months it covers."""
    layers = _build_layers(options)
    stages.land_raw(layers, RAW.read_path(layers.spark, options.feed))


def cleanse(options: Namespace) -> None:
    """Rebuild the silver (cleansed) layer."""
    layers = _build_layers(options)
    if options.csv:
        raw_df = get_csv_folders(RAW_LAYER, options.csv).read(layers.spark)
    elif options.csv_lines:
        raw_df = stages.ingest_csv(
            layers.warehouse,
            read_lines_from_directories(layers.spark, options.csv_lines),
        )
    else:
        raw_df = layers.raw.read()
    stages.build_silver(layers, raw_df)


def label(options: Namespace) -> None:
    """Rebuild the gold (curated) layer, in full or for selected months."""
    layers = _build_layers(options)
    if options.month:
        stages.relabel_months(layers, options.month, _thresholds(options))
        return
    silver_df = (
        get_csv_folders(SILVER_LAYER, options.csv).read(layers.spark)
        if options.csv
        else layers.silver.read()
    )
    stages.build_gold(layers, silver_df, _thresholds(options))


def folders(options: Namespace) -> None:
    """Cleanse and label a CSV delivery, writing to monthly folders such as 2024_03."""
    roots = options.raw, options.cleansed, options.curated
    run_folder_chain(
        _build_layers(options).warehouse,
        *roots,
        options.single_file,
        _thresholds(options),
    )


def deliver(options: Namespace) -> None:
    """Incrementally load new raw rows into all three layers, rewriting only the affected months."""
    layers = _build_layers(options)
    delivery_df = RAW.read_path(layers.spark, options.feed)
    delivery_id = options.id or compute_delivery_fingerprint(delivery_df)
    stages.land_delivery(layers, delivery_df, delivery_id)
    apply_delivery(layers, delivery_df, _thresholds(options), delivery_id)


def amend(options: Namespace) -> None:
    """Apply amendments to posted transactions, update their labels and list the changed alerts."""
    layers = _build_layers(options)
    thresholds = _thresholds(options)
    if layers.silver.table.partitions():
        raise SystemExit(
            "This warehouse labels the raw feed. A book of posted transactions needs its own."
        )
    posted_book = PostedBook(layers.warehouse)
    if options.posted:
        posted_book.load(POSTED.read_path(layers.spark, options.posted))
        stages.build_gold(layers, posted_book.read(), thresholds)
    elif not posted_book.table.partitions():
        raise SystemExit(
            "This warehouse holds no posted transactions to amend. Load them with --posted."
        )
    amendments_df = AMENDMENTS.read_path(layers.spark, options.amendments)
    _write_or_show(
        posted_book.amend_and_relabel(amendments_df, layers.gold, thresholds), options
    )


def stream(options: Namespace) -> None:
    """Run a streaming job from its checkpoint until it has processed all available data or is stopped."""
    job = _build_stream_job(options)
    sources = [
        LandingDirectory(path, schema)
        for path, schema in zip(options.inbox, job.reads, strict=True)
    ]
    job.start(*sources, every=options.every).awaitTermination()


def report(options: Namespace) -> None:
    """Run a report on the stored gold (curated) layer without relabelling."""
    _write_or_show(
        REPORTS[options.name](_build_layers(options).gold.read(options.month)), options
    )


def reconcile(options: Namespace) -> None:
    """Store rejected raw rows and reconcile the layers, failing if any raw row is unaccounted for."""
    layers = _build_layers(options)
    raw_df = layers.raw.read()
    rejected_df = stages.store_rejects(layers.warehouse, raw_df)
    _write_or_show(
        reconcile_layers(raw_df, layers.silver.read(), layers.gold.read(), rejected_df),
        options,
    )


def reset(options: Namespace) -> None:
    """Drop the warehouse's managed tables and clear its layers."""
    log.info(
        "Emptied the layers and dropped the tables %s.",
        reset_layers(_build_layers(options)),
    )


def query(options: Namespace) -> None:
    """Run a named query over a directory of input tables."""
    _write_or_show(
        discover_queries()[options.name](build_session(), options.data), options
    )


def queries(_: Namespace) -> None:
    """List the available queries."""
    for name, query_fn in discover_queries().items():
        print(f"{name:28} {query_fn.__doc__.splitlines()[0]}")


def _build_layers(options: Namespace) -> Layers:
    warehouse = Warehouse(
        build_session(), options.namespace, options.root, options.table_format
    )
    if options.no_export:
        layers = Layers(warehouse)
    else:
        roots = dict(options.export)
        layers = Layers.exported(
            warehouse,
            options.single_file,
            options.plain_names,
            not options.no_gzip,
            **roots,
        )
    return layers.by_day() if options.by_day else layers


def _build_stream_job(options: Namespace) -> StreamJob:
    layers = _build_layers(options)
    thresholds = _thresholds(options)
    match options.job:
        case CleansingStream.name:
            return CleansingStream(layers)
        case EndToEndStream.name | LabellingStream.name as name:
            return STREAMS[name](layers, thresholds)
        case StatelessAlertStream.name:
            return StatelessAlertStream(
                layers.warehouse, master.read_master(layers.warehouse), thresholds
            )
        case name:
            return STREAMS[name](layers.warehouse)


def _thresholds(options: Namespace) -> Thresholds:
    return Thresholds(**dict(options.threshold))


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.option("header", "true").save(options.output, options.output_format)
    else:
        df.show(truncate=60)
