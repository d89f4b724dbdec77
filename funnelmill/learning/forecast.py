"""Daily lead forecasts per account and grade.

Most series are too sparse to show weekly seasonality on their own, so the forecast is top-down. The total for
a weekday is its weighted median over all history, which is robust to mailing spikes and outages, and each
series is allocated its weighted share of that total. Weights decay exponentially with age.
"""

from calendar import monthrange
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    floor,
    least,
    lit,
    percentile,
    pmod,
    sequence,
    zeroifnull,
)

from funnelmill.analytics.leads import filter_dated_leads
from funnelmill.operators.joins import join_null_safe
from funnelmill.sources.scratch import materialize

SERIES_KEYS = ("account", "icp_score")

# Only series with a lead within this lookback window are forecast.
ACTIVE_DAYS = 28

HALF_LIFE_DAYS = 14


def forecast_daily_leads(
    leads: DataFrame, start: date, half_life_days: float = HALF_LIFE_DAYS
) -> DataFrame:
    """Return forecast and actual daily leads from ``start`` to month end for each recently active series.

    The forecast uses only leads before ``start``.
    """
    horizon = monthrange(start.year, start.month)[1] - start.day + 1
    with_offset = filter_dated_leads(leads).withColumn(
        "offset", datediff("data_referencia", lit(start))
    )
    daily_counts = materialize(
        with_offset.filter(col("offset") < horizon)
        .groupBy(*SERIES_KEYS, "offset")
        .count()
    )
    history = daily_counts.filter("offset < 0")

    # Weights must be integers because percentile treats them as frequencies.
    weight = floor(2**30 * F.pow(2.0, col("offset") / half_life_days)) + 1
    first_day = history.agg(least(F.min("offset"), lit(-ACTIVE_DAYS)).alias("first"))
    date_spine = first_day.selectExpr(
        "explode(sequence(first, -1)) AS offset", "0L AS count"
    )
    totals = (
        history.select("offset", "count")
        .union(date_spine)
        .groupBy("offset")
        .agg(F.sum("count").alias("count"))
    )
    weekday = pmod("offset", lit(7)).alias("weekday")
    weekday_medians = totals.groupBy(weekday).agg(
        percentile("count", 0.5, weight).alias("usual_total")
    )
    weighted_volume = F.sum(col("count").cast("double") * weight)
    series = history.groupBy(*SERIES_KEYS).agg(
        weighted_volume.alias("volume"), F.max("offset").alias("last")
    )
    active_series = series.filter(col("last") >= -ACTIVE_DAYS)
    shares = active_series.withColumn(
        "share", col("volume") / history.agg(weighted_volume).scalar()
    )

    forecast_days = shares.withColumn(
        "offset", explode(sequence(lit(0), lit(horizon - 1)))
    )
    forecast_inputs = forecast_days.select("*", weekday).join(
        weekday_medians, "weekday"
    )
    return join_null_safe(
        forecast_inputs, daily_counts, [*SERIES_KEYS, "offset"], "left"
    ).select(
        *SERIES_KEYS,
        date_add(lit(start), "offset").alias("data_referencia"),
        zeroifnull("count").alias("actual_leads"),
        (col("share") * col("usual_total")).alias("forecast_leads"),
    )
