"""Campaign rankings based on last-touch attribution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from funnelmill.operators.ranking import top_k, with_ranks
from funnelmill.plans.daily_report import stage_counts
from funnelmill.rules import STANDARD, Rules
from funnelmill.tables import TOP_CAMPAIGNS, TOP_HR_CAMPAIGNS

CAMPAIGN = "campaign_last_touch"
PAIR = (CAMPAIGN, "icp_score")
COUNTS = ("leads", "mqls", "sals")


def campaign_counts(funnel: DataFrame, *extra_keys: Column) -> DataFrame:
    """Count leads, MQLs and SALs in a clean funnel, grouped by campaign, grade and any ``extra_keys``."""
    return (
        funnel.filter(isnotnull(CAMPAIGN))
        .groupBy(*PAIR, *extra_keys)
        .agg(*stage_counts())
    )


def campaign_ranks(counts: DataFrame) -> DataFrame:
    """Add global ranks by leads, MQLs and SALs to the output of :func:`campaign_counts`."""
    return TOP_CAMPAIGNS.typed(with_ranks(counts, COUNTS))


def top_campaigns(counts: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Return the top campaign and grade pairs by leads, MQLs and SALs. A campaign may appear with several grades."""
    return top_k(campaign_ranks(counts), COUNTS, PAIR, rules.ranking_size)


def filter_ranked_lead_type(funnel: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Return the clean rows matching ``rules.ranked_lead_type``. The match is case- and whitespace-sensitive."""
    return funnel.filter(col("lead_type") == rules.ranked_lead_type)


def top_campaigns_of_lead_type(
    funnel: DataFrame, rules: Rules = STANDARD, counted: bool = False
) -> DataFrame:
    """Return the top campaigns by leads of the ranked lead type. Set ``counted`` to sum pre-aggregated ``leads``."""
    lead_count = F.sum("leads") if counted else count("id")
    filtered_df = filter_ranked_lead_type(funnel, rules).filter(isnotnull(CAMPAIGN))
    return top_campaigns_from_counts(
        filtered_df.groupBy(CAMPAIGN).agg(lead_count.alias("leads_hr")), rules
    )


def top_campaigns_from_counts(counts: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Return the top campaigns in ``counts`` by ``leads_hr``, the per-campaign count of the ranked lead type."""
    return top_k(
        TOP_HR_CAMPAIGNS.typed(counts), ["leads_hr"], [CAMPAIGN], rules.ranking_size
    )
