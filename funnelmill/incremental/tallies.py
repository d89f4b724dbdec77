"""Pre-aggregated counts for both campaign rankings, stored so a merge can update them without scanning the funnel."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from funnelmill import tables
from funnelmill.model import BIGINT, Field, Table
from funnelmill.operators.rows import sum_by_keys
from funnelmill.plans import delivery, rankings
from funnelmill.rules import CORRECTED
from funnelmill.sources.warehouse import Warehouse

CAMPAIGN_COUNTS = Table(
    "clean",
    "campaign_tallies",
    "The leads of the current funnel by campaign and grade.",
    (
        *tables.CLEAN_FUNNEL.pick(*rankings.PAIR),
        Field("leads", BIGINT, "Leads of the pair."),
        Field("mqls", BIGINT, "Those that became MQLs."),
        Field("sals", BIGINT, "Those that became SALs."),
        Field("leads_hr", BIGINT, "Those of the ranked lead type."),
    ),
)


def count_rankings(warehouse: Warehouse, leads: DataFrame) -> None:
    """Rebuild the campaign counts from all clean ``leads`` and publish both rankings."""
    _publish_rankings(warehouse, _build_count_deltas(leads, 1))


def correct_rankings(warehouse: Warehouse, changes: DataFrame) -> None:
    """Apply a merge's signed ``changes`` to the stored counts and publish both rankings.

    ``changes`` must contain exactly the changes that have not yet been applied to the counts.
    """
    _publish_rankings(
        warehouse,
        warehouse.read(CAMPAIGN_COUNTS),
        _build_count_deltas(changes, col("sign")),
    )


def _build_count_deltas(leads: DataFrame, sign: Column | int) -> DataFrame:
    conditions = {
        "leads": isnotnull("id"),
        "mqls": col("converted_to_mql"),
        "sals": col("converted_to_sal"),
        "leads_hr": col("lead_type") == CORRECTED.ranked_lead_type,
    }
    deltas = [
        when(condition, sign).otherwise(0).alias(name)
        for name, condition in conditions.items()
    ]
    return leads.filter(isnotnull(rankings.CAMPAIGN)).select(*rankings.PAIR, *deltas)


def _publish_rankings(warehouse: Warehouse, *partial_counts: DataFrame) -> None:
    warehouse.reload(
        CAMPAIGN_COUNTS, sum_by_keys(partial_counts, rankings.PAIR).filter("leads > 0")
    )
    counts = warehouse.read(CAMPAIGN_COUNTS)
    hr_counts = (
        counts.filter("leads_hr > 0")
        .groupBy(rankings.CAMPAIGN)
        .agg(F.sum("leads_hr").alias("leads_hr"))
    )
    reports = {
        tables.TOP_CAMPAIGNS: rankings.top_campaigns(counts, CORRECTED),
        tables.TOP_HR_CAMPAIGNS: rankings.top_campaigns_from_counts(
            hr_counts, CORRECTED
        ),
    }
    delivery.publish_reports(warehouse, reports, CORRECTED)
