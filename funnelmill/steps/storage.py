"""Table read and write steps. Each query returns the data it reads back."""

from pyspark.sql import DataFrame, SparkSession

from funnelmill import tables
from funnelmill.model import Table
from funnelmill.plans import daily_report, delivery, rankings
from funnelmill.plans.queries import cleaned_funnel, pivoted_targets, unpublished_report
from funnelmill.sources.csv_archive import restore_files
from funnelmill.sources.csv_files import read_csv
from funnelmill.sources.datasets import FUNNEL, FUNNEL_ARCHIVE
from funnelmill.sources.scratch import materialize, scratch_folder
from funnelmill.sources.warehouse import Warehouse


def _create_warehouse_with_table(spark: SparkSession, table: Table) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    warehouse.create(table)
    return warehouse


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the funnel columns from the CSV files of all archived exports."""
    return read_csv(
        spark,
        restore_files(FUNNEL_ARCHIVE.read(spark, data_dir)),
        tables.RAW_FUNNEL.columns,
    )


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rows and columns of the stored raw funnel."""
    return FUNNEL.read_as_stored(spark, data_dir)


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the clean funnel's data and schema with only the reported columns."""
    warehouse = _create_warehouse_with_table(spark, tables.CLEAN_FUNNEL)
    warehouse.replace(
        tables.CLEAN_FUNNEL,
        cleaned_funnel(spark, data_dir).select(*daily_report.FUNNEL_COLUMNS),
    )
    return warehouse.read(tables.CLEAN_FUNNEL)


def table_create_as(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate the existing monthly targets table from its query."""
    warehouse = _create_warehouse_with_table(spark, tables.MONTHLY_TARGETS)
    warehouse.replace(tables.MONTHLY_TARGETS, pivoted_targets(spark, data_dir))
    return warehouse.read(tables.MONTHLY_TARGETS)


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the daily report twice, which duplicates every row."""
    warehouse = _create_warehouse_with_table(spark, tables.DAILY_METRICS)
    report_df = materialize(unpublished_report(spark, data_dir))
    delivery.publish_daily_report(warehouse, report_df)
    delivery.publish_daily_report(warehouse, report_df)
    return warehouse.published(tables.DAILY_METRICS)


def table_truncate_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate and reload the HR ranking twice, which leaves only one run's rows."""
    warehouse = _create_warehouse_with_table(spark, tables.TOP_HR_CAMPAIGNS)
    ranking_df = materialize(
        rankings.top_campaigns_of_lead_type(cleaned_funnel(spark, data_dir))
    )
    warehouse.reload(tables.TOP_HR_CAMPAIGNS, ranking_df)
    warehouse.reload(tables.TOP_HR_CAMPAIGNS, ranking_df)
    return warehouse.published(tables.TOP_HR_CAMPAIGNS)


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the daily report to CSV and read it back."""
    export_dir = scratch_folder(spark, "export").location
    delivery.export_reports(
        spark, {tables.DAILY_METRICS: unpublished_report(spark, data_dir)}, export_dir
    )
    return delivery.read_exported_report(spark, export_dir, tables.DAILY_METRICS)
