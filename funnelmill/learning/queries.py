"""Query entry points that run the models on a data directory.

Models with a time-based holdout are trained on data before ``cutoff``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from funnelmill.analytics.leads import read_leads
from funnelmill.learning import classifiers, forecast, segments

DEFAULT_CUTOFF = date(2024, 3, 1)


def mql_propensity(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the MQL conversion probability of each lead on or after ``cutoff``, to prioritize follow-up."""
    return classifiers.score_mql_propensity(
        read_leads(spark, data_dir, wide=True), cutoff
    )


def icp_grade_model(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict grades for leads with a missing or invalid grade, and for holdout leads as validation."""
    return classifiers.predict_grades(read_leads(spark, data_dir, wide=True), cutoff)


def daily_leads_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return forecast and actual daily leads per account and grade from ``cutoff`` to month end."""
    return forecast.forecast_daily_leads(read_leads(spark, data_dir), cutoff)


def campaign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster campaigns into four planning segments by grade distribution and conversion rate."""
    return segments.campaign_segments(read_leads(spark, data_dir))
