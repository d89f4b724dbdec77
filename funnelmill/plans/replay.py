"""Run the daily job on the latest archived export, or replay all exports in date order."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from funnelmill import tables
from funnelmill.model import BIGINT, DATE, STRING, Field, Table
from funnelmill.operators.rows import sum_by_keys
from funnelmill.plans.contract import ContractBroken
from funnelmill.plans.daily_run import DailyRun
from funnelmill.rules import STANDARD, Rules
from funnelmill.session import run_concurrently
from funnelmill.sources.csv_archive import (
    export_dates,
    read_latest_export,
    restore_files,
)
from funnelmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REPLAY_LOG = Table(
    "delivery",
    "replay_log",
    "The state of the warehouse after each run of the last replay.",
    (
        Field("export_date", DATE, "The export that the run loaded."),
        Field(
            "validation_status", STRING, "PASS or FAIL, as the data contract decided."
        ),
        Field("raw_rows", BIGINT, "Rows of the raw funnel."),
        Field("clean_rows", BIGINT, "Rows of the clean funnel."),
        Field("daily_rows", BIGINT, "Rows of the daily report."),
        Field("top_leads", BIGINT, "Leads in the ranking of campaign and grade pairs."),
        Field("top_hr_leads", BIGINT, "Leads in the HR ranking."),
    ),
)


def create_latest_run(
    warehouse: Warehouse,
    funnel_archive: DataFrame,
    targets_archive: DataFrame,
    rules: Rules = STANDARD,
) -> DailyRun:
    """Create a run for the latest archived export without starting it. Missed days are not backfilled."""
    restore_tasks = [
        lambda: restore_files(read_latest_export(funnel_archive)),
        lambda: restore_files(targets_archive),
    ]
    return DailyRun(warehouse, *run_concurrently(warehouse.spark, restore_tasks), rules)


def replay_exports(
    warehouse: Warehouse,
    funnel_archive: DataFrame,
    targets_archive: DataFrame,
    rules: Rules = STANDARD,
) -> None:
    """Run the daily job once per archived export, oldest first, and record each run in ``REPLAY_LOG``.

    An export that violates the data contract is logged and leaves the reports unchanged; the replay continues.
    """
    dates = export_dates(funnel_archive)
    exports = [
        targets_archive,
        *(
            funnel_archive.filter(col("export_date") == export_date)
            for export_date in dates
        ),
    ]
    targets_csv, *funnel_csvs = run_concurrently(
        warehouse.spark, [partial(restore_files, df) for df in exports]
    )
    warehouse.reload(REPLAY_LOG, REPLAY_LOG.empty(warehouse.spark))
    for export_date, funnel_csv in zip(dates, funnel_csvs):
        status = "PASS"
        try:
            DailyRun(warehouse, funnel_csv, targets_csv, rules).run()
        except ContractBroken as exc:
            log.error("The export of %s was not delivered. %s", export_date, exc)
            status = "FAIL"
        warehouse.append(
            REPLAY_LOG, _build_replay_log_entry(warehouse, export_date, status)
        )


def _build_replay_log_entry(
    warehouse: Warehouse, export_date: date, status: str
) -> DataFrame:
    metrics = {
        "raw_rows": (tables.RAW_FUNNEL, lit(1)),
        "clean_rows": (tables.CLEAN_FUNNEL, lit(1)),
        "daily_rows": (tables.DAILY_METRICS, lit(1)),
        "top_leads": (tables.TOP_CAMPAIGNS, col("leads")),
        "top_hr_leads": (tables.TOP_HR_CAMPAIGNS, col("leads_hr")),
    }
    totals = sum_by_keys(
        (
            warehouse.published(table).select(expr.alias(name))
            for name, (table, expr) in metrics.items()
        ),
        [],
    )
    return totals.withColumns(
        {"export_date": lit(export_date), "validation_status": lit(status)}
    )
