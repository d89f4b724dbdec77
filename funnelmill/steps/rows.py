"""Filtering, projection, deduplication and sorting steps."""

from pyspark.sql import DataFrame, SparkSession

from funnelmill.operators import ranking
from funnelmill.operators.columns import find_matching_columns
from funnelmill.operators.rows import drop_duplicate_rows, drop_missing_keys
from funnelmill.plans import cleaning, daily_report, rankings
from funnelmill.plans.queries import cleaned_funnel, daily_aggregates
from funnelmill.rules import STANDARD
from funnelmill.sources.datasets import FUNNEL, TARGETS


def filter_valid_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows whose id is neither null nor empty."""
    return drop_missing_keys(FUNNEL.read(spark, data_dir), "id")


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean rows that have the id and last touch required for reporting."""
    return daily_report.filter_reportable(cleaned_funnel(spark, data_dir)).select(
        *daily_report.FUNNEL_COLUMNS
    )


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean rows eligible for the HR ranking."""
    return rankings.filter_ranked_lead_type(cleaned_funnel(spark, data_dir)).select(
        "id", "lead_type", rankings.CAMPAIGN
    )


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each id with its reporting day and segment."""
    return cleaned_funnel(spark, data_dir).select("id", *daily_report.report_keys())


def select_by_name_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the raw columns that match the timestamp or flag naming conventions."""
    raw_df = FUNNEL.read(spark, data_dir)
    return raw_df.select(
        "seq",
        *find_matching_columns(raw_df, cleaning.TIMESTAMP_COLUMN_PATTERN),
        *find_matching_columns(raw_df, cleaning.FLAG_COLUMN_PATTERN)
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw funnel, keeping the first row for each id."""
    return cleaning.deduplicate_by_id(FUNNEL.read(spark, data_dir), wide=True)


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicate rows from the raw targets."""
    return drop_duplicate_rows(TARGETS.read(spark, data_dir))


def sort_multi_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the daily aggregates by day, account and grade."""
    return daily_report.sort_report(daily_aggregates(spark, data_dir))


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top campaign and grade pairs, before ranks are assigned."""
    counts_df = rankings.campaign_counts(cleaned_funnel(spark, data_dir))
    return ranking.top_k(
        counts_df, rankings.COUNTS, rankings.PAIR, STANDARD.ranking_size
    )
