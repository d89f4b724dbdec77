"""Attainment and pacing against each slice's monthly targets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    date_add,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    to_date,
    when,
)

from funnelmill.analytics.leads import (
    SLICE_COLUMNS,
    filter_dated_leads,
    filter_leads_with_slice,
    stages_reached,
)
from funnelmill.functions.dates import days_in_month, epoch_micros
from funnelmill.functions.measures import ratio
from funnelmill.operators.positions import get_rows_at_positions
from funnelmill.plans.cleaning import clean_targets
from funnelmill.plans.daily_report import stage_counts, target_month_key
from funnelmill.rules import CORRECTED, STAGES


def aggregate_targets_by_slice(raw_targets: DataFrame) -> DataFrame:
    """Sum the ``target`` per slice and ``stage`` after dropping exact duplicates."""
    cleaned_targets = clean_targets(raw_targets, CORRECTED).select(
        target_month_key(CORRECTED).alias("mes_ano"),
        col("conta").alias("account"),
        col("canal_mkt").alias("channel"),
        col("perfil").alias("icp_score"),
        col("etapa").alias("stage"),
        "meta",
    )
    valid_targets = cleaned_targets.dropna().filter(col("stage").isin(*STAGES))
    return valid_targets.groupBy(*SLICE_COLUMNS, "stage").agg(
        F.sum("meta").alias("target")
    )


def _aggregate_actuals(leads: DataFrame) -> DataFrame:
    counts = (
        filter_leads_with_slice(leads)
        .groupBy(*SLICE_COLUMNS)
        .agg(*stage_counts())
        .toDF(*SLICE_COLUMNS, *STAGES)
    )
    return counts.unpivot(list(SLICE_COLUMNS), list(STAGES), "stage", "actual").filter(
        "actual > 0"
    )


def target_attainment(leads: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute attainment and status for each slice and stage that has a target or at least one lead."""
    actuals_vs_targets = (
        _aggregate_actuals(leads)
        .join(targets, [*SLICE_COLUMNS, "stage"], "full")
        .fillna({"actual": 0})
    )
    status = (
        when(isnull("target"), "no_target")
        .when(expr("actual >= target"), "met")
        .otherwise("missed")
    )
    return actuals_vs_targets.withColumns(
        {"attainment": ratio("actual", "target"), "status": status}
    )


def target_pacing(leads: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute daily pacing for each positive lead target: month-to-date budget, projection and required run rate."""
    month_start = to_date(concat("mes_ano", lit("-01")))
    date_spine = (
        targets.filter("stage = 'LEAD' AND target > 0")
        .withColumn("days", days_in_month(month_start))
        .withColumn("day", explode(sequence(lit(1), "days")))
        .withColumn("data_referencia", date_add(month_start, col("day") - 1))
    )
    daily_counts = (
        filter_dated_leads(leads)
        .groupBy(*SLICE_COLUMNS, "data_referencia")
        .agg(count("*").alias("leads"))
    )
    filled_counts = date_spine.join(
        daily_counts, [*SLICE_COLUMNS, "data_referencia"], "left"
    ).fillna({"leads": 0})
    mtd_counts = filled_counts.withColumn(
        "leads_mtd",
        F.sum("leads").over(Window.partitionBy(*SLICE_COLUMNS).orderBy("day")),
    )
    return mtd_counts.selectExpr(
        "data_referencia",
        "account",
        "channel",
        "icp_score",
        "target",
        "leads",
        "leads_mtd",
        "target * day / days AS budget_mtd",
        "leads_mtd * days / day AS projected_leads",
        "try_divide(greatest(target - leads_mtd, 0), days - day) AS needed_per_day",
    )


def targets_reached(leads: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each positive target that was met, with the id and timestamp of the lead that reached it.

    ``leads`` is scanned several times, so callers should materialize it first.
    """
    keys = [*SLICE_COLUMNS, "stage"]
    met_targets = (
        _aggregate_actuals(leads)
        .join(targets, keys)
        .filter("target BETWEEN 1 AND actual")
    )
    positions = met_targets.withColumns(
        {"position": col("target"), "group_size": col("actual")}
    )
    lead_stages = filter_leads_with_slice(leads).select(
        *SLICE_COLUMNS,
        explode(stages_reached()).alias("stage"),
        epoch_micros(col("last_touch_date")).alias("instant"),
        "seq",
        col("id").alias("reached_by"),
        col("last_touch_date").alias("reached_at"),
    )
    leads_at_target = get_rows_at_positions(
        lead_stages, keys, ["instant", "seq"], positions
    )
    return leads_at_target.select(*keys, "target", "actual", "reached_by", "reached_at")
