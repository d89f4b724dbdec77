"""Incremental refresh and backfill of a daily report published under the corrected rules.

The standard report cannot be partially restated because it contains each day several times.
"""

import re
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    isnull,
    lit,
    nullif,
    to_date,
    when,
    xxhash64,
)

from funnelmill.functions.dates import month_of, time_of_day
from funnelmill.functions.measures import sum_if
from funnelmill.incremental.current import (
    BY_TOUCH_MONTH,
    CURRENT_FUNNEL,
    PendingMerge,
    get_latest_leads,
    merge_exports,
)
from funnelmill.operators.bitmaps import split_by_bitmap
from funnelmill.operators.joins import join_null_safe
from funnelmill.operators.rows import collect_distinct_periods, union_by_name
from funnelmill.plans import daily_report
from funnelmill.plans.delivery import publish_daily_report
from funnelmill.rules import CORRECTED
from funnelmill.sources.warehouse import Warehouse
from funnelmill.tables import DAILY_METRICS

REPORTED_LEADS = replace(
    CURRENT_FUNNEL,
    name="reported_leads",
    description="The current leads behind the daily report, with only the columns that it needs.",
    fields=CURRENT_FUNNEL.pick(*daily_report.FUNNEL_COLUMNS, "export_date"),
)


def initialize_report(
    warehouse: Warehouse, exports: DataFrame, targets: DataFrame
) -> None:
    """Publish the report for raw ``exports`` and monthly ``targets``, and store its leads for later refreshes."""
    warehouse.reload(REPORTED_LEADS, get_latest_leads(exports, CORRECTED))
    report = daily_report.daily_metrics(
        warehouse.read(REPORTED_LEADS), targets, CORRECTED
    )
    publish_daily_report(warehouse, report, CORRECTED)


def refresh_report(
    warehouse: Warehouse, exports: DataFrame, targets: DataFrame
) -> None:
    """Incrementally update the report with new raw ``exports``, including late-arriving leads of any age."""
    if not warehouse.exists(REPORTED_LEADS):
        raise ValueError("The report has to be started before it can be refreshed.")

    def restate_affected_days(merge: PendingMerge) -> None:
        restate_days(warehouse, merge.touches, merge.result, targets)

    merge_exports(
        warehouse,
        exports,
        CORRECTED,
        REPORTED_LEADS,
        before_writing=restate_affected_days,
    )


def restate_days(
    warehouse: Warehouse,
    touches: DataFrame,
    leads: DataFrame,
    targets: DataFrame,
    merge: PendingMerge | None = None,
) -> None:
    """Recompute the days in ``touches`` from ``leads``, which are partitioned by last-touch month.

    Other days in the affected months keep their published counts and get new month-to-date values. No other
    month is read or written. Pass ``merge`` only if it is the sole merge missing from the report and its changes
    include the report's columns. The changes are then applied as deltas, which avoids shuffling unaffected leads.
    """
    days = collect_distinct_periods(touches, to_date("last_touch_date").cast("string"))
    if not days:
        return
    months = {day.rpartition("-")[0] for day in days}
    warehouse.create(DAILY_METRICS)
    published = warehouse.read_partitions(DAILY_METRICS, months).select(
        *daily_report.AGGREGATE_COLUMNS
    )
    day_filter = col(BY_TOUCH_MONTH.name).isin(months) & to_date(
        "last_touch_date"
    ).isin(days)
    if merge:
        aggregates = _apply_changes_to_aggregates(
            published, merge.kept.filter(day_filter), merge.changes
        )
    else:
        recomputed = daily_report.daily_aggregates(leads.filter(day_filter), CORRECTED)
        aggregates = published.filter(~col(daily_report.DAY).isin(days)).unionByName(
            recomputed
        )
    report = daily_report.build_daily_report(aggregates, targets, CORRECTED)
    warehouse.rewrite_partitions(DAILY_METRICS, months, report)


def _apply_changes_to_aggregates(
    published: DataFrame, unchanged: DataFrame, changes: DataFrame
) -> DataFrame:
    """Apply signed ``changes`` to the ``published`` daily aggregates, adding new leads and retracting replaced ones.

    An unchanged lead is needed only if it shares its group and email with a changed lead, or if its group's latest
    conversion is retracted. Including other unchanged leads, or the same one twice, does not affect the result.
    """
    keys = daily_report.GROUP
    latest_col = "ultimo_horario_conversao"

    def select_with_sign(leads: DataFrame, sign: Column) -> DataFrame:
        columns = (
            "email",
            "last_touch_date",
            "converted_to_mql",
            "converted_to_sal",
            sign.alias("sign"),
        )
        return daily_report.filter_reportable(leads).select(
            *daily_report.report_keys(CORRECTED), *columns
        )

    sign = col("sign")
    last_touch = col("last_touch_date")
    changed = select_with_sign(changes, sign)
    latest_retracted = (
        changed.filter(sign < 0)
        .groupBy(*keys)
        .agg(time_of_day(F.max(last_touch)).alias("lost"))
    )
    stale_groups = join_null_safe(published, latest_retracted, keys).filter(
        col("lost") >= col(latest_col)
    )
    group_email_hash = xxhash64(*keys, "email")
    group_hash = xxhash64(*keys)
    affected_hashes = changed.select(group_email_hash).union(
        stale_groups.select(group_hash)
    )
    hashed = select_with_sign(unchanged, lit(0)).withColumn(
        "hash", explode(array(group_email_hash, group_hash))
    )
    candidates, _ = split_by_bitmap(hashed, col("hash"), affected_hashes)
    # Null out the email of leads needed only for their timestamp, so each task shuffles one row for the group.
    candidates = candidates.withColumn(
        "email", when(col("hash") == group_email_hash, col("email"))
    )

    by_email = changed.union(candidates.drop("hash")).groupBy(*keys, "email")
    exists_after = (F.max(sign) >= 0).cast("int")
    existed_before = (F.min(sign) <= 0).cast("int")
    deltas = by_email.agg(
        F.sum(sign).alias("leads"),
        when(isnull("email"), 0)
        .otherwise(exists_after - existed_before)
        .alias("emails_unicos"),
        sum_if(col("converted_to_mql"), sign).alias("mqls"),
        sum_if(col("converted_to_sal"), sign).alias("sals"),
        F.max(when(sign >= 0, last_touch)).alias("staying"),
        F.max(when(sign < 0, last_touch)).alias("leaving"),
    )
    counts = [
        F.sum(name).alias(name) for name in ("leads", "emails_unicos", "mqls", "sals")
    ]
    retained_latest = nullif(F.max(latest_col), time_of_day(F.max("leaving")))
    new_latest = greatest(retained_latest, time_of_day(F.max("staying"))).alias(
        latest_col
    )
    totals = (
        union_by_name([published, deltas.drop("email")])
        .groupBy(*keys)
        .agg(*counts, new_latest)
    )
    return DAILY_METRICS.typed(
        totals.filter("leads > 0"), *daily_report.AGGREGATE_COLUMNS
    )


def backfill_month(
    warehouse: Warehouse, month: str, leads: DataFrame, targets: DataFrame
) -> None:
    """Recompute the report for ``month`` (``yyyy-MM``) from clean ``leads`` and overwrite only that partition."""
    if not re.fullmatch(r"\d{4}-(0[1-9]|1[0-2])", month):
        raise ValueError(f"A month is written as yyyy-MM, not as {month!r}.")
    month_leads = leads.filter(month_of(col("last_touch_date")) == month)
    warehouse.rewrite_partitions(
        DAILY_METRICS,
        [month],
        daily_report.daily_metrics(month_leads, targets, CORRECTED),
    )
