"""Lead volume over time: rollups, distinct email counts and anomaly detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    date_add,
    explode,
    expr,
    grouping_id,
    lag,
    lit,
    median,
    sequence,
    trunc,
    when,
)

from funnelmill.analytics.leads import filter_dated_leads
from funnelmill.functions.measures import ratio
from funnelmill.operators.rows import sum_by_keys
from funnelmill.plans.daily_report import stage_counts
from funnelmill.sources.scratch import materialize

ROLLUP_DIMENSIONS = ("mes_ano", "account", "icp_score", "pais")

WEEK_DAYS = 7

# Each day is compared with the same weekday in this many prior weeks, and flagged as an anomaly at these ratios.
BASELINE_WEEKS = 4
SPIKE_RATIO = 2.0
DROP_RATIO = 0.5


def funnel_rollup(leads: DataFrame) -> DataFrame:
    """Compute counts, exact distinct emails and rates at each rollup ``depth``, from grand total to country."""
    depth = len(ROLLUP_DIMENSIONS) - bit_count(grouping_id())
    # Pre-aggregate by email, because a rollup replicates its input once per level.
    by_email = (
        filter_dated_leads(leads)
        .withColumnRenamed("country", "pais")
        .groupBy(*ROLLUP_DIMENSIONS, "email")
    )
    sum_exprs = (F.sum(metric).alias(metric) for metric in ("leads", "mqls", "sals"))
    rollup_groups = by_email.agg(*stage_counts()).rollup(*ROLLUP_DIMENSIONS)
    subtotals = rollup_groups.agg(
        depth.alias("depth"), *sum_exprs, count_distinct("email").alias("emails_unicos")
    )
    # A rollup of empty input has no grand total row, so merge in a placeholder.
    totals = sum_by_keys(
        [subtotals, leads.sparkSession.range(1).selectExpr("0 AS depth")],
        ["depth", *ROLLUP_DIMENSIONS],
    )
    return totals.withColumns(
        {"mql_rate": ratio("mqls", "leads"), "sal_rate": ratio("sals", "mqls")}
    )


def unique_emails_to_date(leads: DataFrame) -> DataFrame:
    """Compute exact daily, trailing-week and month-to-date distinct email counts per account.

    To avoid collecting sets of emails, each occurrence emits deltas marking when it enters and leaves a count,
    based on that email's previous occurrence. The counts are running sums of those deltas.
    """
    daily_emails = (
        filter_dated_leads(leads)
        .selectExpr("account", "email", "data_referencia AS day")
        .distinct()
    )
    occurrences = daily_emails.withColumn(
        "before", lag("day").over(Window.partitionBy("account", "email").orderBy("day"))
    )
    deltas = occurrences.selectExpr(
        "account",
        "int(email IS NOT NULL) AS counted",
        f"""stack(
            3,
            day, 1, 0, int(before IS NULL OR before < trunc(day, 'month')),
            greatest(day, before + {WEEK_DAYS}), 0, 1, 0,
            day + {WEEK_DAYS}, 0, -1, 0
        ) AS (data_referencia, in_day, in_week, in_month)""",
    )
    daily_deltas = deltas.groupBy("account", "data_referencia").agg(
        F.max("in_day").alias("has_leads"),
        *(
            expr(f"sum(counted * {col_name}) AS {col_name}")
            for col_name in ("in_day", "in_week", "in_month")
        ),
    )
    running_window = Window.partitionBy("account").orderBy("data_referencia")
    mtd_window = Window.partitionBy(
        "account", trunc("data_referencia", "month")
    ).orderBy("data_referencia")
    counts = daily_deltas.withColumns(
        {
            "emails_day": col("in_day"),
            "emails_7d": F.sum("in_week").over(running_window),
            "emails_mtd": F.sum("in_month").over(mtd_window),
        }
    )
    return counts.filter("has_leads = 1").select(
        "account", "data_referencia", "emails_day", "emails_7d", "emails_mtd"
    )


def detect_volume_anomalies(leads: DataFrame) -> DataFrame:
    """Compare each account's daily lead count with the median for the same weekday in the previous four weeks.

    A day is evaluated if the account had leads on all four baseline days, even if the day itself has none.
    """
    daily_counts = materialize(
        filter_dated_leads(leads)
        .groupBy("account", col("data_referencia").alias("day"))
        .count()
    )
    with_week_offsets = daily_counts.withColumn(
        "weeks", explode(sequence(lit(0), lit(BASELINE_WEEKS)))
    )
    prior_count = when(col("weeks") > 0, col("count"))
    with_baseline = with_week_offsets.groupBy(
        "account", date_add("day", col("weeks") * WEEK_DAYS).alias("data_referencia")
    ).agg(
        F.sum(when(col("weeks") == 0, col("count")).otherwise(0)).alias("leads"),
        median(prior_count).alias("baseline"),
        count(prior_count).alias("known_weeks"),
    )
    latest_day = daily_counts.agg(F.max("day")).scalar()
    eligible_days = with_baseline.filter(
        (col("known_weeks") == BASELINE_WEEKS) & (col("data_referencia") <= latest_day)
    )
    baseline_ratio = ratio("leads", "baseline")
    status = (
        when(baseline_ratio >= SPIKE_RATIO, "spike")
        .when(baseline_ratio <= DROP_RATIO, "drop")
        .otherwise("normal")
    )
    return eligible_days.drop("known_weeks").withColumns(
        {"ratio": baseline_ratio, "status": status}
    )
