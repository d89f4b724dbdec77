"""Run the funnel jobs from a shell or a scheduler. Exit status 1 means that the data contract failed."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from importlib import import_module
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from funnelmill import tables
from funnelmill.analytics.targets import aggregate_targets_by_slice
from funnelmill.incremental import current, daily_update, erasure, refresh
from funnelmill.plans import delivery, replay
from funnelmill.plans.contract import ContractBroken
from funnelmill.plans.daily_run import STAGE_NAMES, DailyRun
from funnelmill.plans.queries import pivoted_targets
from funnelmill.quality.quarantine import clean_with_quarantine
from funnelmill.rules import CORRECTED, STANDARD, Rules
from funnelmill.session import build_session
from funnelmill.sources import datasets
from funnelmill.sources.jdbc import Database
from funnelmill.sources.scratch import scratch_scope
from funnelmill.sources.warehouse import Warehouse
from funnelmill.streaming import intake, reports

log = logging.getLogger(__name__)

_QUERY_MODULES = (
    "plans.queries",
    "incremental.queries",
    "quality.queries",
    "analytics.queries",
    "learning.queries",
    "streaming.queries",
    "steps.storage",
    "steps.rows",
    "steps.values",
    "steps.aggregates",
    "steps.checks",
)

_STREAMS = (
    "raw-funnel",
    "clean-funnel",
    "upsert-leads",
    "hourly-intake",
    "contract-gate",
    "daily-metrics",
    "top-campaigns",
    "target-alerts",
    "contact-sessions",
)


def find_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions by name. Each takes a Spark session and a data directory."""
    modules = [import_module(f"funnelmill.{name}") for name in _QUERY_MODULES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(
        spark, args.warehouse, dict(args.layer), dict(args.table_name), args.register
    )


def _build_rules(args: argparse.Namespace) -> Rules:
    return replace(args.rules, time_formats=tuple(args.time_format))


def _create_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the warehouse layers and their tables if they do not exist."""
    _build_warehouse(spark, args).create(*tables.LAYER_TABLES)


def _daily_run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load, clean and validate the two CSV inputs, then publish the three reports."""
    run = DailyRun(
        _build_warehouse(spark, args),
        args.funnel,
        args.targets,
        _build_rules(args),
        args.run_id or uuid4().hex,
    )
    log.info("Starting run %s", run.run_id)
    run.run(args.stop_after)


def _quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Quarantine invalid rows and rebuild the clean funnel so a failed run with corrected rules can resume."""
    warehouse = _build_warehouse(spark, args)
    clean_with_quarantine(warehouse, warehouse.read(tables.RAW_FUNNEL))


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the published reports to CSV files or a database, overwriting any previous export."""
    report_dfs = {
        table: _build_warehouse(spark, args).published(table)
        for table in tables.REPORTS
    }
    if args.csv:
        delivery.export_reports(spark, report_dfs, args.csv)
        return
    lines = (
        args.jdbc_properties.read_text(encoding="utf-8").splitlines()
        if args.jdbc_properties
        else []
    )
    properties = dict(
        line.split("=", 1)
        for line in lines
        if line.strip() and not line.startswith("#")
    )
    database = Database(spark, args.jdbc, properties, dict(args.table))
    for table, df in report_dfs.items():
        database.reload(table, df)


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge raw Parquet exports into the current funnel."""
    current.merge_exports(
        _build_warehouse(spark, args),
        spark.read.parquet(args.exports),
        _build_rules(args),
    )


def _start_updates(spark: SparkSession, args: argparse.Namespace) -> None:
    """Initialize the leads and corrected reports from the full export as a baseline for daily updates."""
    targets_df = pivoted_targets(spark, args.data, CORRECTED)
    daily_update.start_updates(
        _build_warehouse(spark, args),
        datasets.FUNNEL.read(spark, args.data),
        targets_df,
    )


def _update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate one update export and, if it passes, merge it and refresh the three reports."""
    daily_update.apply_update(
        _build_warehouse(spark, args), spark.read.parquet(args.export), args.date
    )


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase the listed contacts from the raw and clean funnel and rebuild the reports."""
    erasure.erase(
        _build_warehouse(spark, args), spark.read.text(args.addresses).toDF("email")
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the corrected daily report from the update exports."""
    warehouse = _build_warehouse(spark, args)
    targets_df = pivoted_targets(spark, args.data, CORRECTED)
    if args.start:
        refresh.initialize_report(
            warehouse, datasets.FUNNEL.read(spark, args.data), targets_df
        )
    refresh.refresh_report(
        warehouse, datasets.FUNNEL_UPDATES.read(spark, args.data), targets_df
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill one month of the corrected daily report from the latest leads."""
    leads_df = current.get_latest_leads(
        datasets.read_all_exports(spark, args.data), CORRECTED
    )
    refresh.backfill_month(
        _build_warehouse(spark, args),
        args.month,
        leads_df,
        pivoted_targets(spark, args.data, CORRECTED),
    )


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the daily job on every archived export, oldest first."""
    archive_dfs = datasets.FUNNEL_ARCHIVE.read(
        spark, args.data
    ), datasets.TARGETS_ARCHIVE.read(spark, args.data)
    replay.replay_exports(
        _build_warehouse(spark, args), *archive_dfs, _build_rules(args)
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream new files from the data folder into a table, resuming from the last checkpoint."""
    warehouse = _build_warehouse(spark, args)
    data_dir = args.data
    trigger_interval = args.every
    source = {
        "raw-funnel": datasets.FUNNEL_ARCHIVE,
        "upsert-leads": datasets.FUNNEL_UPDATES,
        "contract-gate": datasets.FUNNEL_UPDATES,
    }.get(args.name, datasets.FUNNEL)
    read_options = (
        {"maxBytesPerTrigger": args.batch_mb * 2**20} if args.batch_mb else {}
    )
    stream_df = source.stream(spark, data_dir, **read_options)
    match args.name:
        case "raw-funnel":
            query = intake.land_records(warehouse, stream_df, trigger_interval)
        case "clean-funnel" | "upsert-leads":
            query = intake.merge_leads(
                warehouse, stream_df, source.name, trigger_interval
            )
        case "hourly-intake":
            query = intake.start_hourly_intake_stream(
                warehouse, stream_df, trigger_interval
            )
        case "contract-gate":
            query = intake.gate_exports(warehouse, stream_df, trigger_interval)
        case "daily-metrics":
            query = reports.start_daily_metrics_stream(
                warehouse,
                stream_df,
                pivoted_targets(spark, data_dir, CORRECTED),
                trigger_interval,
            )
        case "top-campaigns":
            query = reports.start_top_campaigns_stream(
                warehouse, stream_df, trigger_interval
            )
        case "target-alerts":
            targets_df = aggregate_targets_by_slice(
                datasets.TARGETS.read(spark, data_dir)
            )
            query = reports.start_target_alerts_stream(
                warehouse, stream_df, targets_df, trigger_interval
            )
        case _:
            query = reports.start_contact_sessions_stream(
                warehouse, stream_df, trigger_interval
            )
    query.awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one query over a data folder and show the result or write it as Parquet."""
    result_df = find_queries()[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    warehouse_parser, data_parser, rules_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="folder that holds the layers"
    )
    warehouse_parser.add_argument(
        "--layer",
        type=_pair,
        action="append",
        default=[],
        help="rename a layer: raw=bronze",
    )
    warehouse_parser.add_argument(
        "--table-name",
        type=_pair,
        action="append",
        default=[],
        help="rename a table: old=new",
    )
    warehouse_parser.add_argument(
        "--register",
        action="store_true",
        help="keep the tables listed in the Spark catalog",
    )
    rules_parser.add_argument(
        "--time-format",
        action="append",
        default=[],
        help="also read times like 'dd/MM/yyyy HH:mm'",
    )
    data_parser.add_argument(
        "--data", required=True, help="folder that holds the input datasets"
    )
    rules_parser.add_argument(
        "--corrected",
        dest="rules",
        action="store_const",
        const=CORRECTED,
        default=STANDARD,
        help="switch on all corrections of the standard rules",
    )

    parser = argparse.ArgumentParser(prog="funnelmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(action=handler)
        return subparser

    add_command("create-tables", _create_tables, warehouse_parser)

    run_parser = add_command("daily-run", _daily_run, warehouse_parser, rules_parser)
    run_parser.add_argument(
        "--funnel",
        required=True,
        help="CSV file, folder or pattern of the funnel export",
    )
    run_parser.add_argument(
        "--targets", required=True, help="CSV file of the monthly targets"
    )
    run_parser.add_argument(
        "--run-id", help="give the id of a stopped run to resume it"
    )
    run_parser.add_argument(
        "--stop-after", choices=STAGE_NAMES, default=STAGE_NAMES[-1]
    )

    add_command("quarantine", _quarantine, warehouse_parser)

    export_parser = add_command("export", _export, warehouse_parser)
    destination_group = export_parser.add_mutually_exclusive_group(required=True)
    destination_group.add_argument(
        "--csv", help="folder that gets one folder per report"
    )
    destination_group.add_argument("--jdbc", help="JDBC URL of the database")
    export_parser.add_argument(
        "--jdbc-properties",
        type=Path,
        help="file of NAME=VALUE lines, such as user and password",
    )
    export_parser.add_argument(
        "--table",
        type=_pair,
        action="append",
        default=[],
        help="report=name in the database",
    )

    add_command("merge", _merge, warehouse_parser, rules_parser).add_argument(
        "exports", help="Parquet file or folder"
    )
    add_command("start-updates", _start_updates, warehouse_parser, data_parser)
    update_parser = add_command("update", _update, warehouse_parser)
    update_parser.add_argument(
        "export", help="Parquet file or folder with the raw rows of one export"
    )
    update_parser.add_argument(
        "--date",
        type=date.fromisoformat,
        required=True,
        help="day of the export, yyyy-MM-dd",
    )
    add_command("erase", _erase, warehouse_parser).add_argument(
        "addresses", help="text file with one address per line"
    )
    refresh_parser = add_command("refresh", _refresh, warehouse_parser, data_parser)
    refresh_parser.add_argument(
        "--start",
        action="store_true",
        help="first publish the report for the full export",
    )
    add_command("backfill", _backfill, warehouse_parser, data_parser).add_argument(
        "month", help="yyyy-MM"
    )
    add_command("replay", _replay, warehouse_parser, data_parser, rules_parser)

    stream_parser = add_command("stream", _stream, warehouse_parser, data_parser)
    stream_parser.add_argument("name", choices=_STREAMS)
    stream_parser.add_argument(
        "--every",
        help="keep running and look for new files this often, such as '5 minutes'",
    )
    stream_parser.add_argument(
        "--batch-mb",
        type=int,
        help="work off a backlog in batches of about this many megabytes",
    )

    query_parser = add_command("query", _query, data_parser)
    queries = find_queries()
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name:33} {function.__doc__.splitlines()[0]}"
        for name, function in queries.items()
    )
    query_parser.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    query_parser.add_argument("--output", help="new folder for the result as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("funnelmill").setLevel(logging.INFO)
    try:
        with scratch_scope():
            args.action(build_session(), args)
    except ContractBroken as exc:
        log.error("%s. Nothing was delivered.", exc)
        return 1
    return 0
