"""Steps that parse, cast or derive a value. Each query shows the input alongside the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, month, to_date, year

from funnelmill.functions import dates, measures, parsing
from funnelmill.operators.inference import with_inferred_types
from funnelmill.plans import contract, daily_report
from funnelmill.plans.cleaning import with_declared_types
from funnelmill.plans.queries import cleaned_funnel, cleaned_targets, daily_aggregates
from funnelmill.sources.datasets import FUNNEL, FUNNEL_UPDATES
from funnelmill.steps.aggregates import join_targets_left
from funnelmill.tables import CLEAN_FUNNEL


def _clean_raw_column(
    spark: SparkSession, data_dir: str, column_name: str
) -> DataFrame:
    raw_df = FUNNEL.read(spark, data_dir).select(
        "seq", col(column_name).alias("text"), column_name
    )
    return with_declared_types(raw_df, CLEAN_FUNNEL)


def cast_present_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all update rows to the funnel's types. Columns not in the model pass through unchanged."""
    return with_declared_types(FUNNEL_UPDATES.read(spark, data_dir), CLEAN_FUNNEL)


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw last touch as UTC wall-clock time. Unparseable values become null."""
    text = col("last_touch_date")
    return FUNNEL.read(spark, data_dir).select(
        "seq", text.alias("text"), parsing.read_utc_time(text).alias("utc_time")
    )


def localize_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each raw last touch to an instant, independent of time zone."""
    return parse_timestamp(spark, data_dir).select(
        "seq", "text", dates.to_instant(col("utc_time")).alias("instant")
    )


def to_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each raw last touch to local time."""
    return _clean_raw_column(spark, data_dir, "last_touch_date")


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw creation month as a date."""
    return _clean_raw_column(spark, data_dir, "created_month")


def cast_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each raw campaign to a clean string, with nulls rendered as literal text."""
    return _clean_raw_column(spark, data_dir, "campaign_last_touch")


def cast_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each raw conversion count to an integer."""
    return _clean_raw_column(spark, data_dir, "qty_conversions")


def cast_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw MQL flag under both the standard rules and strict mode."""
    lenient_df = _clean_raw_column(spark, data_dir, "converted_to_mql")
    return lenient_df.withColumn(
        "strictly", parsing.read_flag(col("text"), strict=True)
    )


def infer_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw funnel columns that contain only numbers to numeric types."""
    return with_inferred_types(FUNNEL.read(spark, data_dir))


def date_of_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the local date of each lead's last touch."""
    return cleaned_funnel(spark, data_dir).select(
        "id", "last_touch_date", to_date("last_touch_date").alias("day")
    )


def time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the local time of day of each lead's last touch."""
    local_time = dates.time_of_day(col("last_touch_date")).alias("clock")
    return cleaned_funnel(spark, data_dir).select("id", "last_touch_date", local_time)


def extract_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year, month number and month key from each lead's last touch date."""
    date_parts = {
        "year": year("day"),
        "month": month("day"),
        "mes_ano": dates.month_of("day"),
    }
    return (
        date_of_timestamp(spark, data_dir).select("id", "day").withColumns(date_parts)
    )


def month_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the month key to each clean target."""
    return cleaned_targets(spark, data_dir).withColumn(
        "mes_ano", daily_report.target_month_key()
    )


def left_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead's type and its truncated form. Long names can collide after truncation."""
    keyed_df = cleaned_funnel(spark, data_dir).select(
        "id", "lead_type", *daily_report.report_keys()
    )
    return keyed_df.select("id", "lead_type", "tipo_lead")


def safe_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion rates by day and segment. A rate is null when its denominator is zero."""
    counts_df = daily_aggregates(spark, data_dir).select(
        *daily_report.GROUP, "leads", "mqls", "sals"
    )
    return counts_df.withColumns(daily_report.conversion_rates())


def daily_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly targets joined to each day and segment, with their prorated daily values."""
    joined_df = join_targets_left(spark, data_dir).select(
        *daily_report.GROUP, *daily_report.TARGET_OF_STAGE.values()
    )
    return joined_df.withColumns(daily_report.daily_targets())


def case_when(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each clean row individually against the data contract."""
    status = measures.pass_or_fail(
        greatest(*contract.lead_violation_conditions().values())
    )
    return cleaned_funnel(spark, data_dir).select(
        "id", status.alias("validation_status")
    )
