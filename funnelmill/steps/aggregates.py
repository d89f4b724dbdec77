"""Aggregation, join, running total and ranking steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from funnelmill.functions.measures import per_day
from funnelmill.operators.ranking import with_ranks
from funnelmill.plans import daily_report, rankings
from funnelmill.plans.queries import (
    cleaned_funnel,
    cleaned_targets,
    daily_aggregates,
    pivoted_targets,
)


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count leads by day and segment."""
    return daily_aggregates(spark, data_dir).select(*daily_report.GROUP, "leads")


def group_count_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count leads, MQLs and SALs by campaign and grade."""
    return rankings.campaign_counts(cleaned_funnel(spark, data_dir))


def group_count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct email addresses by day and segment."""
    return daily_aggregates(spark, data_dir).select(
        *daily_report.GROUP, "emails_unicos"
    )


def group_max_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest conversion time by day and segment."""
    return daily_aggregates(spark, data_dir).select(
        *daily_report.GROUP, "ultimo_horario_conversao"
    )


def pivot_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot targets to one column per stage for all channels, not just the reported one."""
    month = daily_report.target_month_key().alias("mes_ano")
    grouped = cleaned_targets(spark, data_dir).groupBy(
        "conta", "canal_mkt", month, "perfil"
    )
    return grouped.agg(*daily_report.stage_targets())


def join_targets_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join daily aggregates to monthly targets, repeating a day and segment for each matching target."""
    joined_df = daily_report.join_targets(
        daily_aggregates(spark, data_dir), pivoted_targets(spark, data_dir)
    )
    return joined_df.select(
        *daily_report.AGGREGATE_COLUMNS,
        "mes_ano",
        *daily_report.TARGET_OF_STAGE.values()
    )


def mtd_running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-to-date leads and MQLs for each joined row."""
    mtd_df = daily_report.with_month_to_date(join_targets_left(spark, data_dir))
    return mtd_df.select(*daily_report.GROUP, "leads", "mqls", "leads_mtd", "mqls_mtd")


def mtd_running_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-to-date lead budget for each joined row."""
    mtd_df = daily_report.with_month_to_date(join_targets_left(spark, data_dir))
    budget = per_day(col("target_days"), daily_report.month_length())
    return mtd_df.select(*daily_report.GROUP, "meta_leads", budget.alias("budget_mtd"))


def rank_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three global ranks for each campaign and grade pair."""
    return with_ranks(group_count_if(spark, data_dir), rankings.COUNTS).drop(
        *rankings.COUNTS
    )
