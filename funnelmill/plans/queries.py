"""Queries that run the daily job and its individual stages against a data directory.

Queries that write tables use a new scratch warehouse and return the data read back from it.
"""

from contextlib import nullcontext, suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from funnelmill import tables
from funnelmill.model import Table
from funnelmill.operators.inference import describe_types, with_inferred_types
from funnelmill.operators.rows import union_by_name
from funnelmill.plans import (
    cleaning,
    contract,
    daily_report,
    delivery,
    rankings,
    replay,
)
from funnelmill.plans.daily_run import DailyRun
from funnelmill.plans.landing import land_csv
from funnelmill.rules import CORRECTED, STANDARD, Rules
from funnelmill.session import run_concurrently
from funnelmill.sources.csv_archive import read_latest_export, restore_files
from funnelmill.sources.datasets import FUNNEL, FUNNEL_ARCHIVE, TARGETS, TARGETS_ARCHIVE
from funnelmill.sources.scratch import materialize, scratch_folder
from funnelmill.sources.warehouse import Warehouse


def cleaned_funnel(
    spark: SparkSession, data_dir: str, rules: Rules = STANDARD
) -> DataFrame:
    """Compute the clean funnel without writing a table."""
    return cleaning.clean_funnel(FUNNEL.read(spark, data_dir), rules).drop("seq")


def cleaned_targets(
    spark: SparkSession, data_dir: str, rules: Rules = STANDARD
) -> DataFrame:
    """Compute the clean targets without writing a table."""
    return cleaning.clean_targets(TARGETS.read(spark, data_dir), rules)


def pivoted_targets(
    spark: SparkSession, data_dir: str, rules: Rules = STANDARD
) -> DataFrame:
    """Compute the monthly targets without writing a table."""
    return daily_report.pivot_monthly_targets(
        cleaned_targets(spark, data_dir, rules), rules
    )


def unpublished_report(
    spark: SparkSession, data_dir: str, rules: Rules = STANDARD
) -> DataFrame:
    """Compute the daily report without publishing it."""
    funnel = cleaned_funnel(spark, data_dir, rules)
    targets = pivoted_targets(spark, data_dir, rules)
    return daily_report.daily_metrics(funnel, targets, rules)


def _overwrite_and_read(table: Table, df: DataFrame) -> DataFrame:
    warehouse = Warehouse.scratch(df.sparkSession)
    warehouse.replace(table, df)
    return warehouse.published(table)


def _reload_and_read(table: Table, df: DataFrame) -> DataFrame:
    warehouse = Warehouse.scratch(df.sparkSession)
    warehouse.reload(table, df)
    return warehouse.published(table)


def _create_latest_run(spark: SparkSession, data_dir: str, rules: Rules) -> DailyRun:
    archives = FUNNEL_ARCHIVE.read(spark, data_dir), TARGETS_ARCHIVE.read(
        spark, data_dir
    )
    return replay.create_latest_run(Warehouse.scratch(spark), *archives, rules)


def run_daily_etl(
    spark: SparkSession, data_dir: str, rules: Rules = STANDARD
) -> DataFrame:
    """Run the daily job on the latest export and return the daily report (empty if contract validation fails)."""
    run = _create_latest_run(spark, data_dir, rules)
    with suppress(contract.ContractBroken):
        run.run()
    return run.warehouse.published(tables.DAILY_METRICS)


def run_daily_etl_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job with all corrections enabled."""
    return run_daily_etl(spark, data_dir, CORRECTED)


def replay_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on every export in date order and return the warehouse state after each run."""
    warehouse = Warehouse.scratch(spark)
    archives = FUNNEL_ARCHIVE.read(spark, data_dir), TARGETS_ARCHIVE.read(
        spark, data_dir
    )
    replay.replay_exports(warehouse, *archives)
    return warehouse.published(replay.REPLAY_LOG)


def resume_daily_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a run right after it appends the daily report, resume it, and return each table's row count."""
    run = _create_latest_run(spark, data_dir, STANDARD)
    with suppress(contract.ContractBroken):
        run.run(stop_after="publish_daily_metrics")
    with suppress(contract.ContractBroken):
        run.run()

    def count_rows(table: Table) -> DataFrame:
        df = (
            run.warehouse.read(table)
            if run.warehouse.exists(table)
            else table.empty(spark)
        )
        return df.agg(
            lit(run.warehouse.name(table)).alias("table_name"),
            count("*").alias("row_count"),
        )

    return union_by_name(
        map(count_rows, (*tables.LAYER_TABLES, tables.MONTHLY_TARGETS))
    )


def create_layer_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the layer tables, load the raw ones, rerun the creation, and return column and row counts per table."""
    warehouse = Warehouse.scratch(spark)
    warehouse.create(*tables.LAYER_TABLES)
    warehouse.append(tables.RAW_FUNNEL, FUNNEL.read(spark, data_dir))
    warehouse.append(tables.RAW_TARGETS, TARGETS.read(spark, data_dir))
    warehouse.create(*tables.LAYER_TABLES)

    def describe_table(table: Table) -> DataFrame:
        df = warehouse.published(table)
        return df.agg(
            lit(warehouse.layer(table)).alias("layer"),
            lit(table.name).alias("table_name"),
            lit(len(df.columns)).alias("column_count"),
            count("*").alias("row_count"),
        )

    return union_by_name(map(describe_table, tables.LAYER_TABLES))


def load_raw_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV files of the latest funnel export into the raw layer."""
    warehouse = Warehouse.scratch(spark)
    land_csv(
        warehouse,
        tables.RAW_FUNNEL,
        restore_files(read_latest_export(FUNNEL_ARCHIVE.read(spark, data_dir))),
    )
    return warehouse.read(tables.RAW_FUNNEL).select(tables.RAW_FUNNEL.columns)


def load_raw_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the targets CSV file into the raw layer without cleaning it."""
    warehouse = Warehouse.scratch(spark)
    land_csv(
        warehouse,
        tables.RAW_TARGETS,
        restore_files(TARGETS_ARCHIVE.read(spark, data_dir)),
    )
    return warehouse.read(tables.RAW_TARGETS).select(tables.RAW_TARGETS.columns)


def load_clean_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean funnel: typed, deduplicated by id, and with timestamps in the local time zone."""
    return _overwrite_and_read(
        tables.CLEAN_FUNNEL,
        cleaning.clean_funnel(FUNNEL.read_as_stored(spark, data_dir), wide=True),
    )


def load_clean_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean targets, dropping exact duplicates and casting months, values and dates."""
    return _overwrite_and_read(
        tables.CLEAN_TARGETS,
        cleaning.clean_targets(TARGETS.read_as_stored(spark, data_dir)),
    )


def clean_funnel_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the funnel, preserving nulls and treating unknown conversion flags as not converted."""
    return cleaning.clean_funnel(
        FUNNEL.read(spark, data_dir), CORRECTED, wide=True
    ).drop("seq")


def clean_funnel_by_convention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated funnel, deriving each column's type from its name."""
    return _overwrite_and_read(
        tables.CLEAN_FUNNEL,
        cleaning.clean_by_convention(FUNNEL.read_as_stored(spark, data_dir)),
    )


def clean_targets_by_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated targets with inferred types, and describe their columns."""
    inferred_df = cleaning.clean_by_inference(TARGETS.read_as_stored(spark, data_dir))
    return describe_types(_overwrite_and_read(tables.CLEAN_TARGETS, inferred_df))


def infer_funnel_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all raw funnel rows with inferred types, and describe their columns."""
    return describe_types(
        _overwrite_and_read(
            tables.RAW_FUNNEL,
            with_inferred_types(FUNNEL.read_as_stored(spark, data_dir)),
        )
    )


def validate_clean_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the clean funnel against the data contract; log and return the result even if it fails."""
    report = materialize(contract.contract_report(cleaned_funnel(spark, data_dir)))
    contract.log_report(report.first())
    return report


def declared_column_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the column tests declared on the clean funnel and the daily report."""
    required_columns = {
        *daily_report.FUNNEL_COLUMNS,
        *(field.name for field in tables.CLEAN_FUNNEL.fields if field.tests),
    }
    funnel = materialize(
        cleaned_funnel(spark, data_dir).select(sorted(required_columns))
    )
    report = daily_report.daily_metrics(funnel, pivoted_targets(spark, data_dir))
    dfs_by_table = {tables.CLEAN_FUNNEL: funnel, tables.DAILY_METRICS: report}
    return union_by_name(
        contract.run_column_tests(table, df) for table, df in dfs_by_table.items()
    )


def monthly_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the email targets pivoted into lead, MQL and SAL columns by account, month and grade."""
    return _overwrite_and_read(tables.MONTHLY_TARGETS, pivoted_targets(spark, data_dir))


def daily_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts by account, grade, lead type and country, before targets are joined."""
    return daily_report.daily_aggregates(cleaned_funnel(spark, data_dir))


def daily_metrics(
    spark: SparkSession, data_dir: str, rules: Rules = STANDARD
) -> DataFrame:
    """Publish the daily report without contract validation and return it sorted by day, account and grade."""
    warehouse = Warehouse.scratch(spark)
    delivery.publish_daily_report(
        warehouse, unpublished_report(spark, data_dir, rules), rules
    )
    return daily_report.sort_report(warehouse.published(tables.DAILY_METRICS))


def daily_metrics_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily report using each account's own target and the actual number of days in the month."""
    return daily_metrics(spark, data_dir, CORRECTED)


def campaign_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every campaign and grade pair with its global ranks by leads, MQLs and SALs."""
    return rankings.campaign_ranks(
        rankings.campaign_counts(cleaned_funnel(spark, data_dir))
    )


def top_campaigns_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five campaign and grade pairs with the most leads."""
    counts = rankings.campaign_counts(cleaned_funnel(spark, data_dir))
    return _reload_and_read(tables.TOP_CAMPAIGNS, rankings.top_campaigns(counts))


def top_campaigns_hr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five campaigns with the most leads of type HR."""
    ranking = rankings.top_campaigns_of_lead_type(cleaned_funnel(spark, data_dir))
    return _reload_and_read(tables.TOP_HR_CAMPAIGNS, ranking)


def _report_totals(table: Table, df: DataFrame) -> DataFrame:
    return df.agg(lit(table.name).alias("report"), *delivery.totals(table))


def export_reports_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the three reports as CSV and return the header, row count and total leads of each export."""
    export_dir = scratch_folder(spark, "export").location
    reports = delivery.build_reports(
        FUNNEL.read(spark, data_dir), TARGETS.read(spark, data_dir)
    )
    delivery.export_reports(spark, reports, export_dir)

    def summarize_export(table: Table) -> DataFrame:
        header = ",".join(
            spark.read.csv(f"{export_dir}/{table.name}", header=True).columns
        )
        totals = _report_totals(
            table, delivery.read_exported_report(spark, export_dir, table)
        )
        return totals.select(
            "report", lit(header).alias("header"), "row_count", "total_leads"
        )

    return union_by_name(map(summarize_export, reports))
