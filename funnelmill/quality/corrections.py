"""Measure the impact of a rule change on the daily report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullif

from funnelmill.functions.dates import month_of
from funnelmill.functions.measures import ratio
from funnelmill.operators.rows import sum_by_keys
from funnelmill.rules import NULL_TEXT

# Measures that report consumers sum by month.
SUMMED_COLUMNS = ("leads", "mqls", "sals")


def compare_reports(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return monthly totals per account and ``measure`` for two daily reports, with after/before as ``factor``.

    Null accounts and the ``NULL_TEXT`` placeholder are grouped as the same account.
    """

    def aggregate_by_month(report: DataFrame, value_column: str) -> DataFrame:
        account = nullif("account", lit(NULL_TEXT)).alias("account")
        grouped = report.groupBy(month_of("data_referencia").alias("mes_ano"), account)
        totals = grouped.agg(
            *(F.sum(column).alias(column) for column in SUMMED_COLUMNS)
        )
        return totals.unpivot(["mes_ano", "account"], None, "measure", value_column)

    comparison_df = sum_by_keys(
        [aggregate_by_month(before, "before"), aggregate_by_month(after, "after")],
        ["mes_ano", "account", "measure"],
    )
    return comparison_df.withColumn("factor", ratio("after", "before"))
