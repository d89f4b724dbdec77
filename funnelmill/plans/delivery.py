"""Build the three reports and publish them to the warehouse, CSV files or an external database."""

from collections.abc import Mapping
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from funnelmill import tables
from funnelmill.model import Table, to_spark_schema
from funnelmill.operators.ranking import ranking_order
from funnelmill.operators.rows import sum_by_keys
from funnelmill.plans import daily_report, rankings
from funnelmill.plans.cleaning import clean_funnel, clean_targets
from funnelmill.rules import STANDARD, Rules
from funnelmill.session import run_concurrently
from funnelmill.sources import csv_files
from funnelmill.sources.files import StoredPath
from funnelmill.sources.jdbc import Database
from funnelmill.sources.scratch import materialize, scratch_scope
from funnelmill.sources.warehouse import Warehouse
from funnelmill.tables import DAILY_METRICS, TOP_CAMPAIGNS, TOP_HR_CAMPAIGNS

Reports = Mapping[Table, DataFrame]

# Raw funnel columns that the reports depend on.
REPORTED_COLUMNS = ("seq", *daily_report.FUNNEL_COLUMNS, rankings.CAMPAIGN)

_RANKING_ORDER = {
    TOP_CAMPAIGNS: (rankings.COUNTS, rankings.PAIR),
    TOP_HR_CAMPAIGNS: (["leads_hr"], [rankings.CAMPAIGN]),
}


def build_reports(
    raw_funnel: DataFrame, raw_targets: DataFrame, rules: Rules = STANDARD
) -> Reports:
    """Build the three reports from raw data without contract validation. The funnel is read and cleaned once."""
    funnel = materialize(clean_funnel(raw_funnel.select(*REPORTED_COLUMNS), rules))
    return build_reports_from_clean(
        funnel,
        daily_report.pivot_monthly_targets(clean_targets(raw_targets, rules), rules),
        rules,
    )


def build_reports_from_clean(
    funnel: DataFrame, monthly_targets: DataFrame, rules: Rules = STANDARD
) -> Reports:
    """Build the three reports from a materialized clean funnel."""
    return {
        DAILY_METRICS: daily_report.daily_metrics(funnel, monthly_targets, rules),
        **build_rankings(funnel, rules),
    }


def build_rankings(funnel: DataFrame, rules: Rules = STANDARD) -> Reports:
    """Build both rankings from a single aggregation of a materialized clean funnel."""
    ranked_lead_type = when(
        col("lead_type") == rules.ranked_lead_type, col("lead_type")
    ).alias("lead_type")
    counts = materialize(rankings.campaign_counts(funnel, ranked_lead_type))
    return {
        TOP_CAMPAIGNS: rankings.top_campaigns(
            sum_by_keys([counts.drop("lead_type")], rankings.PAIR), rules
        ),
        TOP_HR_CAMPAIGNS: rankings.top_campaigns_of_lead_type(
            counts, rules, counted=True
        ),
    }


def store_clean_funnel(
    warehouse: Warehouse, rules: Rules = STANDARD, cleaned: DataFrame | None = None
) -> None:
    """Rebuild the clean funnel table from the raw table. Pass ``cleaned`` to reuse rows already cleaned from it."""
    if cleaned is None:
        cleaned = clean_funnel(warehouse.read(tables.RAW_FUNNEL), rules, wide=True)
    warehouse.replace(tables.CLEAN_FUNNEL, cleaned)
    _lineage_marker_path(warehouse).write_text(_funnel_state(warehouse, rules))


def is_clean_funnel_current(warehouse: Warehouse, rules: Rules) -> bool:
    """Return whether the clean funnel was built from the raw table with ``rules`` and neither was written to since."""
    return _lineage_marker_path(warehouse).read_text() == _funnel_state(
        warehouse, rules
    )


def _lineage_marker_path(warehouse: Warehouse) -> StoredPath:
    """Return the path of the marker file where :func:`store_clean_funnel` records the :func:`_funnel_state`."""
    return StoredPath(warehouse.spark, f"{warehouse.path(tables.CLEAN_FUNNEL)}/_origin")


def _funnel_state(warehouse: Warehouse, rules: Rules) -> str:
    funnel_tables = tables.RAW_FUNNEL, tables.CLEAN_FUNNEL
    return str(
        [
            {
                warehouse.name(table): warehouse.revision(table)
                for table in funnel_tables
            },
            rules,
        ]
    )


@scratch_scope()
def rebuild_from_raw(
    warehouse: Warehouse, rules: Rules = STANDARD, cleaned: DataFrame | None = None
) -> None:
    """Rebuild the clean layer from the raw tables and publish the three reports without contract validation.

    For ``cleaned``, see :func:`store_clean_funnel`.
    """
    store_clean_funnel(warehouse, rules, cleaned)
    warehouse.replace(
        tables.CLEAN_TARGETS, clean_targets(warehouse.read(tables.RAW_TARGETS), rules)
    )
    warehouse.replace(
        tables.MONTHLY_TARGETS,
        daily_report.pivot_monthly_targets(warehouse.read(tables.CLEAN_TARGETS), rules),
    )
    reports = build_reports_from_clean(
        warehouse.read(tables.CLEAN_FUNNEL),
        warehouse.read(tables.MONTHLY_TARGETS),
        rules,
    )
    publish_reports(warehouse, reports, rules)


def publish_reports(
    warehouse: Warehouse, reports: Reports, rules: Rules = STANDARD
) -> None:
    """Publish reports concurrently, as the daily job does. Each report is written atomically."""

    def publish(table: Table, df: DataFrame) -> None:
        if table == DAILY_METRICS:
            publish_daily_report(warehouse, df, rules)
        else:
            warehouse.reload(table, df)

    run_concurrently(
        warehouse.spark, [partial(publish, table, df) for table, df in reports.items()]
    )


def reported_leads(table: Table) -> Column:
    """Return the lead count column of a report table, or a null literal for any other table."""
    return (
        col("leads_hr" if table == TOP_HR_CAMPAIGNS else "leads")
        if table in tables.REPORTS
        else lit(None)
    )


def totals(table: Table) -> list[Column]:
    """Return aggregate expressions for ``row_count`` and ``total_leads`` (null for non-report tables)."""
    leads_sum = zeroifnull(F.sum(reported_leads(table)))
    total_leads = leads_sum if table in tables.REPORTS else lit(None).cast("bigint")
    return [count("*").alias("row_count"), total_leads.alias("total_leads")]


def publish_daily_report(
    warehouse: Warehouse,
    report: DataFrame,
    rules: Rules = STANDARD,
    run_id: str | None = None,
) -> None:
    """Append the daily report to its table, or reload the table if ``rules.reload_daily_report`` is set.

    Every run appends its full report, including previously published days. Rows from an earlier attempt
    with the same ``run_id`` are replaced in the same write, so retries are idempotent.
    """
    report = report.withColumn("run_id", lit(run_id or uuid4().hex))
    is_current_run = col("run_id").eqNullSafe(run_id)
    if rules.reload_daily_report:
        warehouse.reload(DAILY_METRICS, report)
    elif (
        run_id
        and warehouse.exists(DAILY_METRICS)
        and not warehouse.read(DAILY_METRICS).filter(is_current_run).isEmpty()
    ):
        other_runs_df = warehouse.read(DAILY_METRICS).filter(~is_current_run)
        warehouse.reload(
            DAILY_METRICS, other_runs_df.unionByName(DAILY_METRICS.conform(report))
        )
    else:
        warehouse.append(DAILY_METRICS, report)


def export_reports(spark: SparkSession, reports: Reports, export_dir: str) -> None:
    """Write each report as CSV to ``<export_dir>/<report>``, overwriting any previous export.

    Each ranking is written as a single file in rank order. The daily report is written by parallel tasks.
    """

    def export(table: Table, df: DataFrame) -> None:
        if table in _RANKING_ORDER:
            df = df.repartition(1).sortWithinPartitions(
                *ranking_order(*_RANKING_ORDER[table])
            )
        csv_files.write_export(df.select(*table.columns), f"{export_dir}/{table.name}")

    run_concurrently(
        spark, [partial(export, table, df) for table, df in reports.items()]
    )


def read_exported_report(
    spark: SparkSession, export_dir: str, table: Table
) -> DataFrame:
    """Read a report written by :func:`export_reports`."""
    return csv_files.read_export(
        spark, f"{export_dir}/{table.name}", to_spark_schema(*table.fields)
    )


def publish_to_database(
    database: Database, reports: Reports, rules: Rules = STANDARD
) -> None:
    """Reload the rankings in an external database, and append or reload the daily report according to ``rules``."""
    for table, df in reports.items():
        if table == DAILY_METRICS and not rules.reload_daily_report:
            database.append(table, df)
        else:
            database.reload(table, df)
