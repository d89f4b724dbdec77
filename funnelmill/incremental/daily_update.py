"""Incremental daily job: validate one update export, merge it and refresh the reports.

It uses the corrected rules, because only the corrected daily report supports a partial refresh.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from funnelmill import tables
from funnelmill.incremental.current import (
    CURRENT_FUNNEL,
    PendingMerge,
    get_latest_leads,
    merge_exports,
)
from funnelmill.incremental.refresh import restate_days
from funnelmill.incremental.tallies import (
    CAMPAIGN_COUNTS,
    correct_rankings,
    count_rankings,
)
from funnelmill.model import BIGINT, STRING, Field, Table
from funnelmill.operators.rows import sum_by_keys
from funnelmill.plans import contract, daily_report, delivery
from funnelmill.rules import CORRECTED
from funnelmill.session import run_concurrently
from funnelmill.sources.files import StoredPath
from funnelmill.sources.scratch import materialize, scratch_scope
from funnelmill.sources.warehouse import Warehouse

_REPORT_SUMS = ("leads", "mqls", "sals", "emails_unicos", "leads_mtd")

REJECTED_EXPORTS = Table(
    "raw",
    "rejected_exports",
    "The rows of the update exports that broke the data contract.",
    (tables.SEQ, tables.EXPORT_DATE, *tables.RAW_FUNNEL.fields),
    partitioning=tables.BY_EXPORT,
)

UPDATE_LOG = Table(
    "delivery",
    "update_log",
    "The state of the warehouse after each update export.",
    (
        tables.EXPORT_DATE,
        Field(
            "validation_status", STRING, "PASS or FAIL, as the data contract decided."
        ),
        Field("inserted", BIGINT, "Merged leads whose id was new."),
        Field("replaced", BIGINT, "Merged leads whose id was stored already."),
        Field("clean_rows", BIGINT, "Rows of the current funnel."),
        Field("daily_rows", BIGINT, "Rows of the daily report."),
        *(
            Field(name, BIGINT, "Sum of this column of the daily report.")
            for name in _REPORT_SUMS
        ),
        Field("top_leads", BIGINT, "Leads in the ranking of campaign and grade pairs."),
        Field("top_hr_leads", BIGINT, "Leads in the HR ranking."),
    ),
    partitioning=tables.BY_EXPORT,
)


def start_updates(
    warehouse: Warehouse, raw_funnel_df: DataFrame, monthly_targets_df: DataFrame
) -> None:
    """Write the leads of a full export, the monthly targets and the three reports, without contract validation."""
    warehouse.reload(
        CURRENT_FUNNEL, get_latest_leads(raw_funnel_df, CORRECTED, wide=True)
    )
    warehouse.replace(tables.MONTHLY_TARGETS, monthly_targets_df)
    run_concurrently(
        warehouse.spark,
        _build_full_refresh_actions(warehouse, warehouse.read(CURRENT_FUNNEL)),
    )
    _sync_marker_path(warehouse).write_text(_serialize_revisions(warehouse))


@scratch_scope()
def apply_update(warehouse: Warehouse, export: DataFrame, day: date) -> None:
    """Merge the raw export for ``day``, refresh the reports and write an ``UPDATE_LOG`` entry.

    An interrupted run can be rerun to completion. Leads it had already merged are then logged as replaced.
    The reports are updated incrementally from the merge's changes. They are fully recomputed if the funnel,
    the daily report or the campaign counts have been written since the last complete run.

    Raises:
        ContractBroken: The export failed validation. Its rows go to ``REJECTED_EXPORTS`` and are not merged.
    """
    export = materialize(export.withColumn("export_date", lit(day)))
    leads_df = get_latest_leads(export, CORRECTED)
    try:
        contract.enforce_contract(contract.contract_report(leads_df, CORRECTED))
    except contract.ContractBroken:
        warehouse.rewrite_partitions(REJECTED_EXPORTS, [str(day)], export)
        _write_update_log(warehouse, day, "FAIL", 0, 0)
        raise

    reports_in_sync = _sync_marker_path(warehouse).read_text() == _serialize_revisions(
        warehouse
    )
    merge_counts = {}

    def refresh_reports(merge: PendingMerge) -> None:
        if reports_in_sync:
            targets_df = warehouse.read(tables.MONTHLY_TARGETS)
            refresh_daily_report = partial(
                restate_days, warehouse, merge.touches, merge.result, targets_df, merge
            )
            refresh_rankings = partial(correct_rankings, warehouse, merge.changes)
        else:
            refresh_daily_report, refresh_rankings = _build_full_refresh_actions(
                warehouse, merge.result
            )
        run_concurrently(warehouse.spark, [refresh_daily_report, refresh_rankings])
        merge_counts.update(inserted=merge.new_ids, replaced=merge.known_ids)

    merge_exports(
        warehouse,
        export,
        CORRECTED,
        before_writing=refresh_reports,
        recalled=delivery.REPORTED_COLUMNS,
    )
    _sync_marker_path(warehouse).write_text(_serialize_revisions(warehouse))
    _write_update_log(warehouse, day, "PASS", **merge_counts)


def _build_full_refresh_actions(
    warehouse: Warehouse, leads_df: DataFrame
) -> list[Callable[[], None]]:
    """Return callables that fully recompute and publish the daily report and rankings from ``leads_df``."""
    report_df = daily_report.daily_metrics(
        leads_df, warehouse.read(tables.MONTHLY_TARGETS), CORRECTED
    )
    refresh_daily_report = partial(
        delivery.publish_daily_report, warehouse, report_df, CORRECTED
    )
    return [refresh_daily_report, partial(count_rankings, warehouse, leads_df)]


def _sync_marker_path(warehouse: Warehouse) -> StoredPath:
    """Return the path of the marker storing :func:`_serialize_revisions` as of the last report sync with the funnel."""
    return StoredPath(warehouse.spark, f"{warehouse.path(CURRENT_FUNNEL)}/_reported")


def _serialize_revisions(warehouse: Warehouse) -> str:
    synced_tables = CURRENT_FUNNEL, tables.DAILY_METRICS, CAMPAIGN_COUNTS
    return str(
        {warehouse.name(table): warehouse.revision(table) for table in synced_tables}
    )


def _write_update_log(
    warehouse: Warehouse, day: date, status: str, inserted: int, replaced: int
) -> None:
    metric_dfs = [
        warehouse.row_addends(CURRENT_FUNNEL).toDF("clean_rows"),
        warehouse.read(tables.DAILY_METRICS).selectExpr(
            "1 AS daily_rows", *_REPORT_SUMS
        ),
        warehouse.read(tables.TOP_CAMPAIGNS).selectExpr("leads AS top_leads"),
        warehouse.read(tables.TOP_HR_CAMPAIGNS).selectExpr("leads_hr AS top_hr_leads"),
    ]
    run_metadata = {
        "export_date": day,
        "validation_status": status,
        "inserted": inserted,
        "replaced": replaced,
    }
    log_entry_df = sum_by_keys(metric_dfs, []).withColumns(
        {name: lit(value) for name, value in run_metadata.items()}
    )
    warehouse.rewrite_partitions(UPDATE_LOG, [str(day)], log_entry_df)
