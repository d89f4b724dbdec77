"""Funnel stage metrics: cohort conversion, velocity and backlog."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from funnelmill.functions.dates import MICROS_PER_HOUR, micros_between, month_of
from funnelmill.functions.measures import ratio
from funnelmill.operators.positions import get_rows_at_positions
from funnelmill.sources.scratch import materialize

HORIZON_DAYS = (1, 7, 30, 90)
EXACT_PERCENTILES = (50, 90)


def _stage_duration_micros(to_stage: str, from_stage: str) -> Column:
    """Return microseconds from entering ``from_stage`` to entering ``to_stage``, or null if the lead did not convert."""
    elapsed = micros_between(
        col(f"{from_stage}_created_date"), col(f"{to_stage}_created_date")
    )
    return when(col(f"converted_to_{to_stage}"), elapsed)


def stage_waits(leads: DataFrame, *keys: str) -> DataFrame:
    """Return ``keys``, ``step`` and ``wait`` (in microseconds) for each non-null, non-negative stage duration."""
    durations = leads.select(
        *keys,
        _stage_duration_micros("mql", "lead").alias("lead_to_mql"),
        _stage_duration_micros("sal", "mql").alias("mql_to_sal"),
    )
    return durations.unpivot(list(keys), None, "step", "wait").filter("wait >= 0")


def stage_velocity(leads: DataFrame) -> DataFrame:
    """Compute the mean and exact nearest-rank p50 and p90 of stage durations by step, account and grade."""
    keys = ["step", "account", "icp_score"]
    durations = stage_waits(leads, "account", "icp_score").withColumn(
        "tie_breaker", monotonically_increasing_id()
    )
    durations = materialize(durations)
    group_stats = durations.groupBy(*keys).agg(
        count("*").alias("group_size"), avg("wait").alias("mean")
    )
    positions = group_stats.withColumn("percent", explode(lit(list(EXACT_PERCENTILES))))
    positions = positions.withColumn(
        "position", expr("(group_size * percent + 99) DIV 100")
    )
    percentile_rows = get_rows_at_positions(
        durations, keys, ["wait", "tie_breaker"], positions
    )
    duration_hours = col("wait") / MICROS_PER_HOUR
    return percentile_rows.groupBy(*keys).agg(
        F.max("group_size").alias("waits"),
        (F.max("mean") / MICROS_PER_HOUR).alias("mean_hours"),
        *(
            F.max(when(col("percent") == p, duration_hours)).alias(f"p{p}_hours")
            for p in EXACT_PERCENTILES
        ),
    )


def cohort_conversion(leads: DataFrame) -> DataFrame:
    """Compute MQL and SAL conversion counts and rates within each horizon, by monthly cohort and grade."""
    durations = leads.filter("lead_created_date IS NOT NULL").select(
        month_of(col("lead_created_date")).alias("cohort_month"),
        "icp_score",
        _stage_duration_micros("mql", "lead").alias("mqls"),
        _stage_duration_micros("sal", "lead").alias("sals"),
    )

    def count_conversions_within(days: int) -> Column:
        horizon_micros = days * 24 * MICROS_PER_HOUR
        count_exprs = [
            count_if(col(stage).between(0, horizon_micros)).alias(stage)
            for stage in ("mqls", "sals")
        ]
        return struct(
            lit(days).alias("horizon_days"), count("*").alias("leads"), *count_exprs
        )

    cohorts = durations.groupBy("cohort_month", "icp_score").agg(
        array(*map(count_conversions_within, HORIZON_DAYS)).alias("horizons")
    )
    counts = cohorts.select("cohort_month", "icp_score", inline("horizons"))
    return counts.withColumns(
        {"mql_rate": ratio("mqls", "leads"), "sal_rate": ratio("sals", "leads")}
    )


def mql_backlog(leads: DataFrame) -> DataFrame:
    """Count MQLs opened and accepted by sales per account and day, with the end-of-day backlog.

    SALs whose acceptance timestamp is null or earlier than their MQL timestamp are excluded entirely.
    """
    mqls = leads.filter(
        "converted_to_mql AND (NOT converted_to_sal OR sal_created_date >= mql_created_date)"
    )
    events = mqls.selectExpr(
        "account",
        """stack(
            2,
            date(mql_created_date), 1, 0,
            if(converted_to_sal, date(sal_created_date), NULL), 0, 1
        ) AS (data_referencia, opened, closed)""",
    )
    by_account_day = events.filter("data_referencia IS NOT NULL").groupBy(
        "account", "data_referencia"
    )
    daily_counts = by_account_day.agg(
        F.sum("opened").alias("opened"), F.sum("closed").alias("closed")
    )
    running_window = Window.partitionBy("account").orderBy("data_referencia")
    return daily_counts.withColumn(
        "backlog", F.sum(expr("opened - closed")).over(running_window)
    )
