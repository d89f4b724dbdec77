"""Query entry points that run the incremental jobs on a data directory, each in a new scratch warehouse."""

from collections.abc import Mapping
from contextlib import suppress
from dataclasses import replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, struct, when

from funnelmill.functions.dates import month_of
from funnelmill.functions.parsing import read_contact
from funnelmill.incremental import daily_update, erasure, history, refresh
from funnelmill.incremental.current import (
    CURRENT_FUNNEL,
    get_latest_leads,
    get_latest_rows,
    merge_exports,
)
from funnelmill.model import Table
from funnelmill.operators.rows import union_by_name
from funnelmill.plans import daily_report
from funnelmill.plans.contract import ContractBroken
from funnelmill.plans.delivery import (
    publish_daily_report,
    rebuild_from_raw,
    reported_leads,
    totals,
)
from funnelmill.plans.queries import cleaned_funnel, pivoted_targets
from funnelmill.rules import CORRECTED
from funnelmill.sources.csv_archive import export_dates
from funnelmill.sources.csv_files import parse_csv_columns
from funnelmill.sources.datasets import (
    FUNNEL,
    FUNNEL_ARCHIVE,
    FUNNEL_UPDATES,
    TARGETS,
    read_all_exports,
)
from funnelmill.sources.scratch import materialize
from funnelmill.sources.warehouse import Warehouse
from funnelmill.tables import (
    DAILY_METRICS,
    LAYER_TABLES,
    MONTHLY_TARGETS,
    RAW_FUNNEL,
    RAW_TARGETS,
    REPORTS,
)


def upsert_clean_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean funnel, upsert the update exports into it, and return the result."""
    warehouse = Warehouse.scratch(spark)
    merge_exports(warehouse, FUNNEL.read(spark, data_dir))
    merge_exports(warehouse, FUNNEL_UPDATES.read(spark, data_dir))
    return warehouse.published(CURRENT_FUNNEL)


def refresh_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the corrected daily report, refresh it with the update exports, and return it."""
    warehouse = Warehouse.scratch(spark)
    targets = pivoted_targets(spark, data_dir, CORRECTED)
    refresh.initialize_report(warehouse, FUNNEL.read(spark, data_dir), targets)
    refresh.refresh_report(warehouse, FUNNEL_UPDATES.read(spark, data_dir), targets)
    return warehouse.published(DAILY_METRICS)


def backfill_daily_metrics(
    spark: SparkSession, data_dir: str, month: str = "2024-02"
) -> DataFrame:
    """Publish the corrected daily report, backfill one month from the current leads, and return the full report."""
    warehouse = Warehouse.scratch(spark)
    targets = pivoted_targets(spark, data_dir, CORRECTED)
    report = daily_report.daily_metrics(
        cleaned_funnel(spark, data_dir, CORRECTED), targets, CORRECTED
    )
    publish_daily_report(warehouse, report, CORRECTED)
    refresh.backfill_month(
        warehouse,
        month,
        get_latest_leads(read_all_exports(spark, data_dir), CORRECTED),
        targets,
    )
    return warehouse.published(DAILY_METRICS)


def lead_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the change history of each lead's grade, account, campaign and stage."""
    warehouse = Warehouse.scratch(spark)
    warehouse.reload(
        history.LEAD_HISTORY, history.lead_history(read_all_exports(spark, data_dir))
    )
    return warehouse.published(history.LEAD_HISTORY)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the late-arriving data in each update export, to show how long reported days can still change."""
    return history.count_late_arrivals(read_all_exports(spark, data_dir))


def diff_funnel_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the inserts, deletes and updates in each archived full export."""
    archive = FUNNEL_ARCHIVE.read(spark, data_dir)
    exports = parse_csv_columns(archive, RAW_FUNNEL.columns).withColumn(
        "seq", struct("file_no", "seq")
    )
    return history.diff_full_exports(exports, export_dates(archive))


def run_incremental_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and merge the update exports in order, and return a log of the warehouse state after each."""
    warehouse = Warehouse.scratch(spark)
    updates = FUNNEL_UPDATES.read(spark, data_dir)
    warehouse.create(daily_update.UPDATE_LOG)
    daily_update.start_updates(
        warehouse,
        FUNNEL.read(spark, data_dir),
        pivoted_targets(spark, data_dir, CORRECTED),
    )
    for export_date in export_dates(updates):
        with suppress(ContractBroken):
            daily_update.apply_update(
                warehouse,
                updates.filter(col("export_date") == export_date),
                export_date,
            )
    return warehouse.published(daily_update.UPDATE_LOG)


def erase_contacts(
    spark: SparkSession, data_dir: str, domain: str = "inbox.test"
) -> DataFrame:
    """Erase all contacts with an email at ``domain``, and return per-table row and lead counts before and after."""
    warehouse = Warehouse.scratch(spark)
    raw = FUNNEL.read(spark, data_dir)
    warehouse.replace(RAW_FUNNEL, raw)
    warehouse.replace(RAW_TARGETS, TARGETS.read(spark, data_dir))
    rebuild_from_raw(warehouse, CORRECTED)

    def get_stats(table: Table, suffix: str) -> DataFrame:
        counts = warehouse.read(table).agg(lit(warehouse.name(table)), *totals(table))
        return counts.toDF("table_name", f"rows_{suffix}", f"leads_{suffix}")

    before = materialize(
        union_by_name(get_stats(table, "before") for table in erasure.ERASURE_TABLES)
    )
    erasure.erase(warehouse, raw.filter(read_contact("email").endswith(f"@{domain}")))
    stats = before.join(
        union_by_name(get_stats(table, "after") for table in erasure.ERASURE_TABLES),
        "table_name",
    )
    return stats.select(
        "table_name", "rows_before", "rows_after", "leads_before", "leads_after"
    )


def query_warehouse_by_name(
    spark: SparkSession,
    data_dir: str,
    layer_names: Mapping[str, str] | None = None,
    table_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build reports from the full export, then the current leads, querying each table's counts via SQL after each run.

    By default, table names get the prefix ``mkt_`` and layers get unique names to avoid overwriting catalog entries.
    """
    tables = (*LAYER_TABLES, MONTHLY_TARGETS)
    suffix = uuid4().hex[:12]
    warehouse = replace(
        Warehouse.scratch(spark),
        layer_names=layer_names
        or {table.layer: f"{table.layer}_{suffix}" for table in tables},
        table_names=table_names
        or {table.name: f"mkt_{table.name}" for table in tables},
        in_catalog=True,
    )

    def read_tagged_rows(table: Table) -> DataFrame:
        month = (
            month_of(col(daily_report.DAY))
            if table == DAILY_METRICS
            else lit(None).cast("string")
        )
        df = spark.sql("SELECT * FROM IDENTIFIER(?)", [warehouse.name(table)])
        return df.select(lit(tables.index(table)), month, reported_leads(table)).toDF(
            "table", "mes_ano", "leads"
        )

    def get_stats(run_no: int) -> DataFrame:
        counts = (
            union_by_name(map(read_tagged_rows, tables))
            .groupBy("table", "mes_ano")
            .agg(*totals(DAILY_METRICS))
        )
        table_name = get(
            lit([warehouse.short_name(table) for table in tables]), "table"
        ).alias("table_name")
        leads = when(
            col("table").isin(*map(tables.index, REPORTS)), col("total_leads")
        ).alias("total_leads")
        return counts.select(
            lit(run_no).alias("run_no"), table_name, "mes_ano", "row_count", leads
        )

    latest_rows = get_latest_rows(read_all_exports(spark, data_dir), wide=True).drop(
        "export_date"
    )
    run_stats = []
    for run_no, raw in enumerate([FUNNEL.read(spark, data_dir), latest_rows], 1):
        warehouse.replace(RAW_FUNNEL, raw)
        warehouse.replace(RAW_TARGETS, TARGETS.read(spark, data_dir))
        rebuild_from_raw(warehouse)
        run_stats.append(materialize(get_stats(run_no)))
    return union_by_name(run_stats)
