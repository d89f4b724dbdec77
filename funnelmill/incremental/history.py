"""Track changes between consecutive exports.

Each function first deduplicates every export by id, so a window partitioned by id holds at most one row
per export, regardless of how often the id was re-sent.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    asc_nulls_first,
    col,
    count,
    count_distinct,
    datediff,
    expr,
    get,
    inline,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    to_date,
    when,
)

from funnelmill.functions.measures import concat_matching_names
from funnelmill.model import DATE, BOOLEAN, INTEGER, STRING, Field, Table
from funnelmill.plans.cleaning import deduplicate_by_id, with_declared_types
from funnelmill.rules import CORRECTED
from funnelmill.tables import CLEAN_FUNNEL, RAW_FUNNEL

LEAD_HISTORY = Table(
    "clean",
    "lead_history",
    "The versions of each lead, with the export dates between which they held.",
    (
        Field("id", STRING, "Key of the conversion."),
        Field("version", INTEGER, "Number of the version, from 1."),
        Field("icp_score", STRING, "Ideal-customer-profile grade."),
        Field("account", STRING, "Business unit of the last touch."),
        Field("campaign", STRING, "Campaign of the last touch."),
        Field("is_mql", BOOLEAN, "The lead is an MQL."),
        Field("is_sal", BOOLEAN, "The lead is a SAL."),
        Field(
            "valid_from",
            DATE,
            "The export that opened the version; null for the first load.",
        ),
        Field(
            "valid_to",
            DATE,
            "The export that opened the next version; null for the last one.",
        ),
    ),
)

_TRACKED_COLUMNS = {
    "icp_score": "icp_score",
    "account": "account_last_touch",
    "campaign": "campaign_last_touch",
    "is_mql": "converted_to_mql",
    "is_sal": "converted_to_sal",
}

# Inclusive upper bound of each delay band, in days. Longer delays are labeled "older".
DELAY_BANDS = {"future": -1, "on_time": 1, "week": 7, "month": 31}


def _deduplicate_per_export(exports_df: DataFrame) -> DataFrame:
    return with_declared_types(
        deduplicate_by_id(exports_df, "export_date"), CLEAN_FUNNEL, CORRECTED
    )


def _over_export_window(window_func: Column) -> Column:
    return window_func.over(
        Window.partitionBy("id").orderBy(asc_nulls_first("export_date"))
    )


def lead_history(exports_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 lead history from raw exports. A new version starts only when a tracked column changes."""
    tracked_struct = struct(
        *(col(source_col).alias(name) for name, source_col in _TRACKED_COLUMNS.items())
    )
    snapshots_df = _deduplicate_per_export(exports_df).select(
        "id", "export_date", tracked_struct.alias("tracked")
    )
    with_previous_df = snapshots_df.withColumn(
        "before", _over_export_window(lag("tracked"))
    )
    return with_previous_df.filter("tracked IS DISTINCT FROM before").select(
        "id",
        _over_export_window(row_number()).alias("version"),
        "tracked.*",
        col("export_date").alias("valid_from"),
        _over_export_window(lead("export_date")).alias("valid_to"),
    )


def count_late_arrivals(exports_df: DataFrame) -> DataFrame:
    """Count new and restated leads per dated export, grouped into bands by the delay from last touch to export."""
    is_restated = _over_export_window(row_number()) > 1
    leads_df = _deduplicate_per_export(exports_df).select(
        "export_date",
        when(is_restated, "restated").otherwise("new").alias("kind"),
        datediff("export_date", to_date("last_touch_date")).alias("delay"),
    )
    delay_band = when(isnull("delay"), "undated")
    for name, max_delay_days in DELAY_BANDS.items():
        delay_band = delay_band.when(col("delay") <= max_delay_days, name)
    return (
        leads_df.filter("export_date IS NOT NULL")
        .groupBy(
            "export_date", "kind", delay_band.otherwise("older").alias("delay_band")
        )
        .agg(
            count("*").alias("leads"),
            count_distinct("delay").alias("days_touched"),
            F.max("delay").alias("max_delay_days"),
        )
    )


def diff_full_exports(exports_df: DataFrame, export_dates: Sequence[date]) -> DataFrame:
    """Return the ids added, removed or changed between consecutive full exports, comparing raw text values.

    ``export_dates`` must list all exports in order, including empty ones, which mark every id as removed.
    """
    compare_cols = [name for name in RAW_FUNNEL.columns if name != "id"]
    dates_array = lit([day.isoformat() for day in export_dates]).cast("array<date>")
    snapshots_df = deduplicate_by_id(exports_df, "export_date").select(
        "id",
        "export_date",
        array_position(dates_array, col("export_date")).cast("int").alias("number"),
        struct(*compare_cols).alias("now"),
    )
    with_adjacent_df = snapshots_df.withColumns(
        {
            "before": _over_export_window(lag("now")),
            "in_previous": _over_export_window(lag("number")).eqNullSafe(
                col("number") - 1
            ),
            "in_next": _over_export_window(lead("number")).eqNullSafe(
                col("number") + 1
            ),
        }
    )

    def build_change(
        change_type: str, condition: str, export_date: Column, changed_cols: Column
    ) -> Column:
        fields = (
            export_date.alias("export_date"),
            "id",
            lit(change_type).alias("change_type"),
            changed_cols.alias("changed_columns"),
        )
        return when(expr(condition), struct(*fields))

    changed_col_names = concat_matching_names(
        {
            name: expr(f"now.{name} IS DISTINCT FROM before.{name}")
            for name in compare_cols
        }
    )
    changes = array(
        build_change(
            "added", "number > 1 AND NOT in_previous", col("export_date"), lit(None)
        ),
        build_change(
            "changed",
            "in_previous AND now IS DISTINCT FROM before",
            col("export_date"),
            changed_col_names,
        ),
        build_change(
            "removed",
            f"number < {len(export_dates)} AND NOT in_next",
            get(dates_array, "number"),
            lit(None),
        ),
    )
    return with_adjacent_df.select(inline(array_compact(changes)))
