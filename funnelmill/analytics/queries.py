"""Query entry points that run each analysis against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from funnelmill.analytics import (
    attribution,
    campaigns,
    contacts,
    sketches,
    stages,
    targets,
    volume,
)
from funnelmill.analytics.leads import read_leads
from funnelmill.sources.datasets import FUNNEL, TARGETS, read_all_exports
from funnelmill.sources.warehouse import Warehouse


def monthly_target_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare leads, MQLs and SALs with their targets, including targets without leads and leads without targets."""
    slice_targets = targets.aggregate_targets_by_slice(TARGETS.read(spark, data_dir))
    return targets.target_attainment(read_leads(spark, data_dir), slice_targets)


def daily_target_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each lead target by day, with the month-end projection and required daily run rate."""
    slice_targets = targets.aggregate_targets_by_slice(TARGETS.read(spark, data_dir))
    return targets.target_pacing(read_leads(spark, data_dir), slice_targets)


def funnel_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals and subtotals by month, account, grade and country, including non-additive measures."""
    return volume.funnel_rollup(read_leads(spark, data_dir))


def unique_emails_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, trailing-week and month-to-date distinct email counts per account."""
    return volume.unique_emails_to_date(read_leads(spark, data_dir))


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spikes and drops in each account's daily lead volume."""
    return volume.detect_volume_anomalies(read_leads(spark, data_dir))


def cohort_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each monthly cohort's conversion rates within 1, 7, 30 and 90 days."""
    return stages.cohort_conversion(read_leads(spark, data_dir))


def stage_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize lead-to-MQL and MQL-to-SAL durations by account and grade."""
    return stages.stage_velocity(read_leads(spark, data_dir))


def open_mql_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the MQLs awaiting sales acceptance per account at the end of each day."""
    return stages.mql_backlog(read_leads(spark, data_dir))


def top_campaigns_per_account_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five campaigns per account and month."""
    return campaigns.top_per_account_month(read_leads(spark, data_dir))


def campaign_mql_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each campaign's actual MQLs with those expected from its grade mix."""
    return campaigns.mql_lift(read_leads(spark, data_dir))


def first_vs_last_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare first-touch and last-touch attribution to show which campaigns start journeys."""
    return campaigns.first_vs_last_touch(read_leads(spark, data_dir))


def channel_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lead volume and conversion rate for each first-touch to last-touch channel transition."""
    return campaigns.channel_transitions(read_leads(spark, data_dir))


def campaign_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find campaign pairs with overlapping audiences, which may indicate redundant mailings."""
    return campaigns.audience_overlap(read_leads(spark, data_dir))


def campaign_feeder_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use PageRank to score campaigns by the leads they send to other campaigns, directly or transitively."""
    return campaigns.campaign_pagerank(read_leads(spark, data_dir, wide=True))


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each MQL evenly across the contact's campaign touches in the preceding 30 days."""
    return attribution.linear_attribution(read_leads(spark, data_dir))


def markov_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute conversions to channels by their Markov removal effect."""
    return attribution.markov_attribution(read_leads(spark, data_dir))


def contact_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate conversions to one row per contact."""
    return contacts.contact_profiles(read_leads(spark, data_dir))


def new_vs_returning_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and lapsed contacts per account and month."""
    return contacts.new_vs_returning(read_leads(spark, data_dir))


def contact_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster emails that belong to the same person, based on conversions re-sent with a different email."""
    return contacts.identity_clusters(read_all_exports(spark, data_dir))


def approx_unique_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a HyperLogLog sketch per campaign and day, and merge them to estimate distinct emails at four grains."""
    warehouse = Warehouse.scratch(spark)
    warehouse.reload(
        sketches.EMAIL_SKETCHES, sketches.email_sketches(read_leads(spark, data_dir))
    )
    return sketches.estimate_unique_emails(warehouse.read(sketches.EMAIL_SKETCHES))


def approx_stage_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of stage durations per campaign."""
    return sketches.estimate_stage_velocity(read_leads(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter ids, emails, campaigns and forms in the raw feed."""
    return sketches.find_heavy_hitters(FUNNEL.read(spark, data_dir))
