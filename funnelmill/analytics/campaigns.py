"""Campaign and channel performance: rankings, lift, transitions and audience overlap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, row_number

from funnelmill.analytics.leads import filter_dated_leads
from funnelmill.functions.measures import ratio
from funnelmill.operators.joins import broadcast_if_small, join_null_safe
from funnelmill.operators.overlap import find_overlapping_sets
from funnelmill.operators.pagerank import pagerank
from funnelmill.operators.ranking import ranking_order
from funnelmill.plans.daily_report import stage_counts
from funnelmill.plans.rankings import COUNTS
from funnelmill.rules import CORRECTED
from funnelmill.sources.scratch import materialize


def top_per_account_month(
    leads: DataFrame, top_n: int = CORRECTED.ranking_size
) -> DataFrame:
    """Return the top campaigns per account and month, with their share of the group's leads that have a campaign.

    Totals are joined rather than computed over a window, so each task shuffles only its local top-N rows.
    """
    keys = ["mes_ano", "account"]
    ranked_type_count = count_if(col("lead_type") == CORRECTED.ranked_lead_type).alias(
        "leads_hr"
    )
    counts = materialize(
        filter_dated_leads(leads, "campaign")
        .groupBy(*keys, "campaign")
        .agg(*stage_counts(), ranked_type_count)
    )
    rank = row_number().over(
        Window.partitionBy(*keys).orderBy(*ranking_order(COUNTS, ["campaign"]))
    )
    top_campaigns = counts.withColumn("place", rank).filter(col("place") <= top_n)
    totals = counts.groupBy(*keys).agg(F.sum("leads").alias("all_leads"))
    lead_share = ratio("leads", "all_leads").alias("lead_share")
    return join_null_safe(top_campaigns, totals, keys).select(
        *keys, "place", "campaign", *COUNTS, "leads_hr", lead_share
    )


def mql_lift(leads: DataFrame) -> DataFrame:
    """Compute each campaign's lift: actual MQLs over those expected from its grade mix at overall per-grade rates."""
    grade_counts = materialize(
        leads.groupBy("campaign", "icp_score").agg(*stage_counts())
    )
    grade_rates = grade_counts.groupBy("icp_score").agg(
        ratio(F.sum("mqls"), F.sum("leads")).alias("grade_rate")
    )
    with_rates = join_null_safe(
        grade_counts.filter("campaign IS NOT NULL"),
        broadcast_if_small(grade_rates),
        ["icp_score"],
    )
    campaigns = with_rates.groupBy("campaign").agg(
        F.sum("leads").alias("leads"),
        F.sum("mqls").alias("mqls"),
        ratio(F.sum("mqls"), F.sum("leads")).alias("mql_rate"),
        F.sum(expr("leads * grade_rate")).alias("expected_mqls"),
    )
    return campaigns.withColumn("lift", ratio("mqls", "expected_mqls"))


def first_vs_last_touch(leads: DataFrame) -> DataFrame:
    """Count each campaign's first-touch and last-touch leads, MQLs and SALs, and the leads where it is both touches."""
    touches = leads.selectExpr(
        "stack(2, 'first', campaign_first_touch, 'last', campaign_last_touch) AS (touch, campaign)",
        "true AS leads",
        "converted_to_mql AS mqls",
        "converted_to_sal AS sals",
        "campaign_first_touch = campaign_last_touch AS is_both",
    )
    count_exprs = [
        expr(f"count_if(touch = '{touch}' AND {metric}) AS {touch}_{metric}")
        for touch in ("first", "last")
        for metric in COUNTS
    ]
    both_touches_count = expr("count_if(touch = 'last' AND is_both) AS both_leads")
    return (
        touches.filter("campaign IS NOT NULL")
        .groupBy("campaign")
        .agg(*count_exprs, both_touches_count)
    )


def channel_transitions(leads: DataFrame) -> DataFrame:
    """Return each first-touch to last-touch channel pair, with its MQL rate and share of the first channel's leads."""
    transitions = leads.groupBy("channel_first_touch", "channel_last_touch").agg(
        *stage_counts()
    )
    first_touch_total = F.sum("leads").over(Window.partitionBy("channel_first_touch"))
    return transitions.withColumns(
        {
            "share_of_first": ratio("leads", first_touch_total),
            "mql_rate": ratio("mqls", "leads"),
        }
    )


def audience_overlap(leads: DataFrame) -> DataFrame:
    """Find campaign pairs that share at least two contacts, with exact audience sizes and Jaccard similarity."""
    pairs = find_overlapping_sets(
        leads.dropna(subset=["campaign", "contact"]), "campaign", "contact"
    )
    return pairs.selectExpr(
        "set_a AS campaign_a",
        "set_b AS campaign_b",
        "size_a AS contacts_a",
        "size_b AS contacts_b",
        "shared AS shared_contacts",
        "shared / (size_a + size_b - shared) AS jaccard",
    )


def campaign_pagerank(leads: DataFrame) -> DataFrame:
    """Compute campaign PageRank, treating each lead as an edge from its last-touch to its first-touch campaign."""
    cross_campaign_leads = leads.filter("campaign_first_touch != campaign_last_touch")
    edges = cross_campaign_leads.select(
        "campaign_last_touch", "campaign_first_touch", lit(1).cast("bigint")
    )
    return pagerank(edges.toDF("source", "target", "weight")).toDF(
        "campaign", "fed_leads", "score"
    )
