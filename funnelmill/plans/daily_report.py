"""The daily report: funnel counts per day, measured against the monthly targets.

Only :func:`daily_aggregates` reads lead-level data. Target joins and month-to-date sums run on its output,
where each window partition holds one month of one segment.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    dayofmonth,
    lit,
    substring,
    to_date,
    year,
)

from funnelmill.functions.dates import (
    days_in_month,
    first_of_month,
    month_key,
    month_of,
    time_of_day,
)
from funnelmill.functions.measures import per_day, ratio, sum_if
from funnelmill.operators.rows import drop_computed_nulls
from funnelmill.rules import STANDARD, Rules
from funnelmill.tables import DAILY_METRICS

DAY = "data_referencia"
SEGMENT = ("account", "icp_score", "tipo_lead", "pais")
GROUP = (DAY, *SEGMENT)
AGGREGATE_COLUMNS = (
    *GROUP,
    "leads",
    "emails_unicos",
    "mqls",
    "sals",
    "ultimo_horario_conversao",
)

# The funnel columns that the report is computed from.
FUNNEL_COLUMNS = (
    "id",
    "email",
    "last_touch_date",
    "account_last_touch",
    "icp_score",
    "lead_type",
    "country",
    "converted_to_mql",
    "converted_to_sal",
)

TARGET_OF_STAGE = {"LEAD": "meta_leads", "MQL": "meta_mql", "SAL": "meta_sal"}


def stage_counts() -> list[Column]:
    """Return the ``leads``, ``mqls`` and ``sals`` aggregates for clean rows. A SAL need not be an MQL."""
    return [
        count("id").alias("leads"),
        count_if("converted_to_mql").alias("mqls"),
        count_if("converted_to_sal").alias("sals"),
    ]


def target_month_key(rules: Rules = STANDARD) -> Column:
    """Build a clean target's ``yyyy-MM`` key, taking the year from ``data`` but the month from ``mes``."""
    if rules.check_target_months:
        return month_of(first_of_month(year("data"), col("mes")))
    return month_key(year("data"), col("mes"))


def stage_targets() -> list[Column]:
    """Return aggregates that pivot clean targets into one column per stage. Missing stages default to 0."""
    stage, target = col("etapa"), col("meta")
    return [
        sum_if(stage == name, target).alias(column)
        for name, column in TARGET_OF_STAGE.items()
    ]


def pivot_monthly_targets(targets: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Pivot the reported channel's clean targets to one row per account, month and grade."""
    channel_targets = targets.filter(col("canal_mkt") == rules.target_channel)
    group_cols = [
        "conta",
        target_month_key(rules).alias("mes_ano"),
        col("perfil").alias("icp_score"),
    ]
    return channel_targets.groupBy(*group_cols).agg(*stage_targets())


def filter_reportable(funnel: DataFrame) -> DataFrame:
    """Keep clean rows with a non-null id and last touch date, regardless of channel."""
    return drop_computed_nulls(funnel.filter("id IS NOT NULL"), "last_touch_date")


def report_keys(rules: Rules = STANDARD) -> list[Column]:
    """Return the report's grouping keys: the day and segment of a clean row."""
    return [
        to_date("last_touch_date").alias(DAY),
        col("account_last_touch").alias("account"),
        col("icp_score"),
        substring("lead_type", 1, rules.lead_type_length).alias("tipo_lead"),
        col("country").alias("pais"),
    ]


def daily_aggregates(funnel: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Aggregate leads, exact distinct emails, MQLs, SALs and the latest conversion time per day and segment.

    The first shuffle is also keyed by email, which spreads even the largest group across partitions.
    """
    grouped = filter_reportable(funnel).groupBy(*report_keys(rules))
    aggregates = grouped.agg(
        *stage_counts(),
        count_distinct("email").alias("emails_unicos"),
        time_of_day(F.max("last_touch_date")).alias("ultimo_horario_conversao"),
    )
    return DAILY_METRICS.typed(aggregates, *AGGREGATE_COLUMNS)


def join_targets(
    aggregates: DataFrame, targets: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Left join daily aggregates to monthly targets on month and grade.

    Unless the rules also match by account, each daily row fans out to one row per account with a target.
    """
    join_keys = [
        "mes_ano",
        "icp_score",
        *(["account"] if rules.match_targets_by_account else []),
    ]
    target_lookup = targets.withColumnRenamed("conta", "account").select(
        *join_keys, *TARGET_OF_STAGE.values()
    )
    return aggregates.withColumn("mes_ano", month_of(col(DAY))).join(
        target_lookup, join_keys, "left"
    )


def with_month_to_date(df: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Add ``leads_mtd``, ``mqls_mtd`` and ``target_days`` (the monthly lead target times the days counted so far).

    The window uses a range frame, so all rows of one day get the same sums. ``target_days`` stays an
    integer; deferring the division keeps a zero budget exactly zero.
    """
    mtd_window = Window.partitionBy("mes_ano", *SEGMENT).orderBy(DAY)
    mtd_window = mtd_window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    target = col("meta_leads")
    return df.withColumns(
        {
            "leads_mtd": F.sum("leads").over(mtd_window),
            "mqls_mtd": F.sum("mqls").over(mtd_window),
            "target_days": (
                target * dayofmonth(DAY)
                if rules.budget_idle_days
                else F.sum(target).over(mtd_window)
            ),
        }
    )


def month_length(rules: Rules = STANDARD) -> Column:
    """Return the number of days used to prorate a report row's monthly targets."""
    return (
        days_in_month(col(DAY))
        if rules.true_month_length
        else lit(rules.days_per_month)
    )


def daily_targets(rules: Rules = STANDARD) -> dict[str, Column]:
    """Prorate each joined monthly target to a daily target."""
    return {
        f"{name}_diaria": per_day(col(name), month_length(rules))
        for name in TARGET_OF_STAGE.values()
    }


def conversion_rates() -> dict[str, Column]:
    """Return the lead-to-MQL and MQL-to-SAL rates. Despite the ``_pct`` suffix, these are fractions."""
    return {
        "taxa_lead_mql_pct": ratio("mqls", "leads"),
        "taxa_mql_sal_pct": ratio("sals", "mqls"),
    }


def build_daily_report(
    aggregates: DataFrame, targets: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Build the daily report from daily aggregates, which must cover whole months."""
    mtd_df = with_month_to_date(join_targets(aggregates, targets, rules), rules)
    attainment = {
        "leads_vs_meta_mtd_pct": ratio(
            col("leads_mtd") * month_length(rules), "target_days"
        )
    }
    return DAILY_METRICS.typed(
        mtd_df.withColumns(daily_targets(rules) | conversion_rates() | attainment)
    )


def daily_metrics(
    funnel: DataFrame, targets: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Compute the daily report from a clean funnel and the output of :func:`pivot_monthly_targets`."""
    return build_daily_report(daily_aggregates(funnel, rules), targets, rules)


def sort_report(report_df: DataFrame) -> DataFrame:
    """Sort the report by day, account and grade, nulls last."""
    return report_df.orderBy(*map(asc_nulls_last, (DAY, "account", "icp_score")))
