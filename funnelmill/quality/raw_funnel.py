"""Data quality audits of the raw funnel that surface issues cleaning would mask."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    length,
    lit,
    min_by,
    when,
    zeroifnull,
)

from funnelmill import model
from funnelmill.functions import parsing
from funnelmill.functions.dates import month_of
from funnelmill.functions.measures import concat_matching_names, pass_or_fail, ratio
from funnelmill.operators.rows import (
    sum_by_keys,
    split_duplicate_candidates,
    union_by_name,
    drop_missing_keys,
)
from funnelmill.plans.cleaning import deduplicate_by_id, with_declared_types
from funnelmill.plans.contract import CHECKS, lead_violation_conditions
from funnelmill.rules import CORRECTED, STANDARD, Rules
from funnelmill.tables import CLEAN_FUNNEL, RAW_FUNNEL


def violations_by_source(raw_df: DataFrame) -> DataFrame:
    """Count data contract violations across all raw rows, grouped by source account and channel.

    A source's duplicate count is its rows with an id minus its deduplicated rows, which avoids a row-level join.
    """
    source_cols = [
        col("account_last_touch").alias("account"),
        col("channel_last_touch").alias("channel"),
    ]
    checks = {
        "null_id_count": ~parsing.is_non_empty(col("id")),
        **lead_violation_conditions(),
    }
    grouped = with_declared_types(raw_df, CLEAN_FUNNEL, CORRECTED).groupBy(*source_cols)
    counts_df = grouped.agg(
        count("*").alias("row_count"),
        *(count_if(c).alias(name) for name, c in checks.items()),
    )
    deduped_counts_df = (
        deduplicate_by_id(raw_df).groupBy(*source_cols).agg(count("*").alias("firsts"))
    )
    totals_df = sum_by_keys([counts_df, deduped_counts_df], ["account", "channel"])
    result_df = totals_df.withColumn(
        "duplicate_id_count", expr("row_count - null_id_count - firsts")
    ).drop("firsts")
    return result_df.withColumn(
        "validation_status", pass_or_fail(greatest(*CHECKS) > 0)
    )


def profile_columns(raw_df: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Return each column's maximum length and its null, empty, exact distinct and unparseable value counts.

    Identical values are pre-aggregated before the shuffle, and each distinct value is parsed only once.
    """
    value = col("value")
    parseable_by_type = {
        model.TIMESTAMP_NTZ: parsing.read_utc_time(value).isNotNull(),
        model.DATE: parsing.read_date(
            value, day_first=rules.day_first_dates
        ).isNotNull(),
        model.INTEGER: parsing.read_integer(value).isNotNull(),
        model.BOOLEAN: parsing.is_valid_boolean(value),
    }
    is_unparseable = when(value.isNull(), False)
    for data_type, is_parseable in parseable_by_type.items():
        columns = [
            field.name for field in CLEAN_FUNNEL.fields if field.type == data_type
        ]
        is_unparseable = is_unparseable.when(
            col("column_name").isin(columns), ~is_parseable
        )

    def count_rows_where(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("count"))))

    counts_df = (
        raw_df.unpivot([], RAW_FUNNEL.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    column_names_df = raw_df.sparkSession.range(1).select(
        explode(lit(RAW_FUNNEL.columns)).alias("column_name")
    )
    return (
        union_by_name([counts_df, column_names_df])
        .groupBy("column_name")
        .agg(
            count_rows_where(value.isNull()).alias("null_count"),
            count_rows_where(value == "").alias("empty_count"),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            count_rows_where(is_unparseable).alias("unreadable_count"),
        )
    )


def find_id_conflicts(raw_df: DataFrame) -> DataFrame:
    """Return each duplicate id with its conflicting columns and the conversions lost to deduplication.

    A hash prefilter drops nearly all unique ids before any rows are shuffled. Exact duplicates are
    pre-aggregated before the shuffle, so a heavily duplicated id does not cause skew.
    """
    candidates_df, _ = split_duplicate_candidates(
        drop_missing_keys(raw_df, "id"), ["id"]
    )
    variants_df = candidates_df.groupBy(*RAW_FUNNEL.columns).agg(
        count("*").alias("copies"), F.min("seq").alias("seq")
    )

    def has_conflict(name: str) -> Column:
        return expr(f"min({name}) != max({name}) OR count({name}) NOT IN (0, count(*))")

    def is_conversion_lost(name: str) -> Column:
        is_converted = parsing.read_flag(col(name), strict=True)
        return F.max(is_converted) & ~min_by(is_converted, "seq")

    summary_df = variants_df.groupBy("id").agg(
        F.sum("copies").alias("copies"),
        F.min("seq").alias("kept_seq"),
        count("*").alias("variants"),
        concat_matching_names(
            {name: has_conflict(name) for name in RAW_FUNNEL.columns if name != "id"}
        ).alias("differing_columns"),
        is_conversion_lost("converted_to_mql").alias("lost_mql"),
        is_conversion_lost("converted_to_sal").alias("lost_sal"),
    )
    return summary_df.filter("copies > 1")


def reconcile(
    raw_df: DataFrame,
    clean_df: DataFrame,
    report_df: DataFrame,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Reconcile monthly counts across the raw funnel, the clean funnel and the daily report."""
    month = month_of(col("last_touch_date")).alias("mes_ano")
    typed_df = with_declared_types(
        raw_df.withColumn("keyed", parsing.is_non_empty(col("id"))), CLEAN_FUNNEL, rules
    )
    # Deduplicate independently of the cleaning step, so that a bug there shows up as a discrepancy.
    deduped_df = (
        typed_df.filter("keyed")
        .groupBy("id")
        .agg(min_by("last_touch_date", "seq").alias("last_touch_date"))
    )
    layer_counts = [
        typed_df.groupBy(month).agg(
            count("*").alias("raw_rows"), count_if("keyed").alias("keyed")
        ),
        deduped_df.groupBy(month).agg(count("*").alias("firsts")),
        clean_df.groupBy(month).agg(count("*").alias("clean_rows")),
        report_df.groupBy(month_of(col("data_referencia")).alias("mes_ano")).agg(
            F.sum("leads").alias("reported_leads")
        ),
    ]
    return sum_by_keys(layer_counts, ["mes_ano"]).select(
        "mes_ano",
        "raw_rows",
        expr("raw_rows - keyed AS missing_id_rows"),
        expr("keyed - firsts AS duplicate_rows"),
        "clean_rows",
        "reported_leads",
        ratio("reported_leads", "clean_rows").alias("overcount_factor"),
    )
