"""Approximate aggregations using bounded-size sketches, where exact results would require a full shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from funnelmill.analytics.leads import filter_dated_leads
from funnelmill.analytics.stages import stage_waits
from funnelmill.functions.dates import MICROS_PER_HOUR, month_of
from funnelmill.model import BIGINT, BINARY, DATE, STRING, Field, Table

# HyperLogLog with 2^13 registers: at most 8 KiB per sketch and a standard error of about 1.2%.
EMAIL_SKETCH_LG_K = 13

# The relative rank error of quantile estimates is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
PERCENTILES = (50, 90, 99)

# A frequent-items sketch of this size has a count error below 0.03% of the rows. With the threshold
# at 0.15%, every value above 0.2% is therefore reported and none below 0.1%.
MAX_TRACKED_KEYS = 10_000
HEAVY_HITTER_MIN_SHARE = 0.0015
HEAVY_HITTER_COLUMNS = ("id", "email", "campaign_last_touch", "identifier_last_touch")

# Per-task sketches are first merged into this many groups, so no single task has to merge them all.
MERGE_GROUPS = 256

EMAIL_SKETCHES = Table(
    "delivery",
    "email_sketches",
    "A mergeable summary of the addresses of each campaign and day.",
    (
        Field("campaign", STRING, "Campaign of the last touch."),
        Field("data_referencia", DATE, "Local day of the last touch."),
        Field("leads", BIGINT, "Exact number of leads with an address."),
        Field("emails", BINARY, "HyperLogLog sketch of their addresses."),
    ),
)


def email_sketches(leads: DataFrame) -> DataFrame:
    """Build the ``EMAIL_SKETCHES`` rows: a lead count and HyperLogLog sketch per campaign and day."""
    # Hash emails first: the sketch ignores empty strings, which must count as a distinct value here.
    sketch = hll_sketch_agg(xxhash64("email"), EMAIL_SKETCH_LG_K).alias("emails")
    by_campaign_day = filter_dated_leads(leads, "campaign", "email").groupBy(
        "campaign", "data_referencia"
    )
    return by_campaign_day.agg(count("*").alias("leads"), sketch)


def estimate_unique_emails(sketches: DataFrame) -> DataFrame:
    """Count leads and estimate distinct emails at four grains: campaign-month, campaign, month and total."""
    merge_exprs = F.sum("leads").alias("leads"), hll_union_agg("emails").alias("emails")
    monthly_sketches = sketches.groupBy(
        "campaign", month_of(col("data_referencia")).alias("mes_ano")
    ).agg(*merge_exprs)
    grain = lit(["campaign_month", "campaign", "month", "total"])[grouping_id()]
    sketch_cube = monthly_sketches.cube("campaign", "mes_ano").agg(
        grain.alias("grain"), *merge_exprs
    )
    estimate = least(hll_sketch_estimate("emails"), "leads").alias("emails_estimate")
    return sketch_cube.select("grain", "campaign", "mes_ano", "leads", estimate)


def estimate_stage_velocity(leads: DataFrame) -> DataFrame:
    """Compute the count and approximate percentiles of stage durations by step and campaign."""
    duration_hours = col("wait") / MICROS_PER_HOUR
    quantiles = percentile_approx(
        duration_hours,
        [percentile / 100 for percentile in PERCENTILES],
        QUANTILE_ACCURACY,
    )
    estimates = [
        quantiles[index].alias(f"p{percentile}_hours")
        for index, percentile in enumerate(PERCENTILES)
    ]
    return (
        stage_waits(leads, "campaign")
        .groupBy("step", "campaign")
        .agg(count("*").alias("waits"), *estimates)
    )


def find_heavy_hitters(
    raw_funnel: DataFrame, columns: Sequence[str] = HEAVY_HITTER_COLUMNS
) -> DataFrame:
    """Find each column's values whose estimated share of rows is at least ``HEAVY_HITTER_MIN_SHARE``.

    Only sketches are shuffled, never input rows.
    """
    unpivoted = raw_funnel.unpivot([], list(columns), "column_name", "value")
    with_merge_group = unpivoted.withColumn(
        "merge_group", spark_partition_id() % MERGE_GROUPS
    )
    partial_sketches = with_merge_group.groupBy("column_name", "merge_group").agg(
        count("*").alias("rows"),
        expr(f"approx_top_k_accumulate(value, {MAX_TRACKED_KEYS}) AS sketch"),
    )
    merged_sketches = partial_sketches.groupBy("column_name").agg(
        F.sum("rows").alias("total_rows"),
        expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_KEYS}) AS sketch"),
    )
    top_k_expr = f"inline(approx_top_k_estimate(sketch, {MAX_TRACKED_KEYS})) AS (key_value, rows_estimate)"
    estimates = merged_sketches.selectExpr(
        "column_name", top_k_expr, "total_rows"
    ).dropna(subset="key_value")
    return estimates.filter(
        col("rows_estimate") >= col("total_rows") * HEAVY_HITTER_MIN_SHARE
    )
