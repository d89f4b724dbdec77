"""Query wrappers that run the streaming jobs against a data directory.

Each processes all available input into a new temporary warehouse and returns the final table.
"""

from pyspark.sql import DataFrame, SparkSession

from funnelmill.analytics.targets import aggregate_targets_by_slice
from funnelmill.incremental.current import CURRENT_FUNNEL, merge_exports
from funnelmill.plans.queries import pivoted_targets
from funnelmill.rules import CORRECTED
from funnelmill.sources.datasets import FUNNEL, FUNNEL_ARCHIVE, FUNNEL_UPDATES, TARGETS
from funnelmill.sources.warehouse import Warehouse
from funnelmill.streaming import intake, reports
from funnelmill.tables import DAILY_METRICS, TOP_CAMPAIGNS


def stream_raw_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw records from all archived exports as they arrive."""
    warehouse = Warehouse.scratch(spark)
    intake.land_records(
        warehouse, FUNNEL_ARCHIVE.stream(spark, data_dir)
    ).awaitTermination()
    return warehouse.published(intake.FUNNEL_FEED)


def stream_clean_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming funnel rows and cast their columns."""
    warehouse = Warehouse.scratch(spark)
    intake.merge_leads(
        warehouse, FUNNEL.stream(spark, data_dir), FUNNEL.name
    ).awaitTermination()
    return warehouse.published(CURRENT_FUNNEL).drop("export_date")


def stream_upsert_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clean funnel, then upsert new and updated conversions from the update stream."""
    warehouse = Warehouse.scratch(spark)
    merge_exports(warehouse, FUNNEL.read(spark, data_dir))
    intake.merge_leads(
        warehouse, FUNNEL_UPDATES.stream(spark, data_dir), FUNNEL_UPDATES.name
    ).awaitTermination()
    return warehouse.published(CURRENT_FUNNEL)


def stream_hourly_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw records by hour and account to reveal outages and spikes in invalid rows."""
    warehouse = Warehouse.scratch(spark)
    intake.start_hourly_intake_stream(
        warehouse, FUNNEL.stream(spark, data_dir)
    ).awaitTermination()
    return warehouse.published(intake.HOURLY_INTAKE)


def stream_contract_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each incoming update export against the data contract, and release those that pass."""
    warehouse = Warehouse.scratch(spark)
    intake.gate_exports(
        warehouse, FUNNEL_UPDATES.stream(spark, data_dir)
    ).awaitTermination()
    return warehouse.published(intake.EXPORT_STATUS)


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the corrected daily report incrementally as leads arrive."""
    warehouse = Warehouse.scratch(spark)
    targets = pivoted_targets(spark, data_dir, CORRECTED)
    reports.start_daily_metrics_stream(
        warehouse, FUNNEL.stream(spark, data_dir), targets
    ).awaitTermination()
    return warehouse.published(DAILY_METRICS)


def stream_top_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the ranking of campaign and grade pairs as leads arrive."""
    warehouse = Warehouse.scratch(spark)
    reports.start_top_campaigns_stream(
        warehouse, FUNNEL.stream(spark, data_dir)
    ).awaitTermination()
    return warehouse.published(TOP_CAMPAIGNS)


def stream_target_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record when each monthly target is reached."""
    warehouse = Warehouse.scratch(spark)
    targets = aggregate_targets_by_slice(TARGETS.read(spark, data_dir))
    reports.start_target_alerts_stream(
        warehouse, FUNNEL.stream(spark, data_dir), targets
    ).awaitTermination()
    return warehouse.published(reports.TARGET_ALERTS)


def stream_contact_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each contact's conversions as they arrive."""
    warehouse = Warehouse.scratch(spark)
    reports.start_contact_sessions_stream(
        warehouse, FUNNEL.stream(spark, data_dir)
    ).awaitTermination()
    return warehouse.published(reports.CONTACT_SESSIONS)
