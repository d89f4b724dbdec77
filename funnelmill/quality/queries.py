"""Queries that run the data quality audits against a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from funnelmill.plans import cleaning, daily_report
from funnelmill.plans.queries import cleaned_funnel, pivoted_targets, unpublished_report
from funnelmill.quality import raw_funnel
from funnelmill.quality.consistency import consistency_checks
from funnelmill.quality.corrections import compare_reports
from funnelmill.quality.drift import detect_schema_drift
from funnelmill.quality.quarantine import QUARANTINE, clean_with_quarantine
from funnelmill.quality.targets import find_target_violations
from funnelmill.quality.times import recovered_times
from funnelmill.rules import CORRECTED, Rules
from funnelmill.sources.datasets import FUNNEL, FUNNEL_ARCHIVE, TARGETS
from funnelmill.sources.scratch import materialize
from funnelmill.sources.warehouse import Warehouse
from funnelmill.tables import CLEAN_FUNNEL, RAW_FUNNEL

# Minute-precision timestamp formats, as written by spreadsheets. Ambiguous slash-separated dates parse month first.
MINUTE_FORMATS = ("yyyy-MM-dd HH:mm", "MM/dd/yyyy HH:mm", "dd/MM/yyyy HH:mm")


def quarantine_funnel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw funnel into clean and quarantine tables, and return the rejected rows."""
    warehouse = Warehouse.scratch(spark)
    clean_with_quarantine(warehouse, FUNNEL.read(spark, data_dir))
    return warehouse.read(QUARANTINE).select("seq", "id", "reason")


def contract_violations_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data contract violations in the raw funnel by account and channel."""
    return raw_funnel.violations_by_source(FUNNEL.read(spark, data_dir))


def funnel_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw funnel column, including the values that cleaning cannot parse."""
    return raw_funnel.profile_columns(FUNNEL.read(spark, data_dir))


def duplicate_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate ids and the data lost by keeping only the first row per id."""
    return raw_funnel.find_id_conflicts(FUNNEL.read(spark, data_dir))


def funnel_consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count leads with inconsistent stages, timestamps, grades or months."""
    return consistency_checks(cleaned_funnel(spark, data_dir, CORRECTED))


def validate_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target rows that would be dropped, misdated or double-counted."""
    return find_target_violations(TARGETS.read(spark, data_dir))


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw rows, clean rows and reported leads per month, showing how much the standard report overcounts."""
    clean_df = materialize(
        cleaned_funnel(spark, data_dir).select(*daily_report.FUNNEL_COLUMNS)
    )
    report = daily_report.daily_metrics(clean_df, pivoted_targets(spark, data_dir))
    return raw_funnel.reconcile(FUNNEL.read(spark, data_dir), clean_df, report)


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each account's monthly leads, MQLs and SALs between the standard and corrected reports."""
    return compare_reports(
        unpublished_report(spark, data_dir),
        unpublished_report(spark, data_dir, CORRECTED),
    )


def csv_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the headers and records of the archived exports against the raw funnel schema."""
    return detect_schema_drift(FUNNEL_ARCHIVE.read(spark, data_dir), RAW_FUNNEL.columns)


def recover_unreadable_times(
    spark: SparkSession, data_dir: str, formats: Sequence[str] = MINUTE_FORMATS
) -> DataFrame:
    """Write the clean funnel using extra timestamp formats, and report recovered and still unparseable values."""
    warehouse = Warehouse.scratch(spark)
    rules = Rules(time_formats=tuple(formats))
    raw_df = FUNNEL.read_as_stored(spark, data_dir)
    warehouse.replace(CLEAN_FUNNEL, cleaning.clean_funnel(raw_df, rules, wide=True))
    return recovered_times(raw_df, warehouse.read(CLEAN_FUNNEL), rules)
