"""Shared definitions and helpers for lead analytics.

A *lead* is a funnel row cleaned with the corrected rules. Its account, channel and campaign come from its
last touch. It is *dated* if that touch has a valid timestamp, which determines its local day and month.
Its *contact* is the person identified by its email. A *slice* is a month, account, channel and grade.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, lit, to_date, when

from funnelmill.functions.dates import month_of
from funnelmill.functions.parsing import read_contact
from funnelmill.operators.rows import drop_computed_nulls
from funnelmill.plans.cleaning import clean_funnel
from funnelmill.rules import CORRECTED
from funnelmill.sources.datasets import FUNNEL

SLICE_COLUMNS = ("mes_ano", "account", "channel", "icp_score")

# Sort key for a contact's leads: timestamp, with position in the export as the tie-breaker.
TOUCH_ORDER = ("last_touch_date", "seq")

# Maps each derived column to its cleaned source column and transformation.
_DERIVED_COLUMNS = {
    "account": ("account_last_touch", col),
    "channel": ("channel_last_touch", col),
    "campaign": ("campaign_last_touch", col),
    "contact": ("email", read_contact),
}


def add_lead_columns(funnel: DataFrame) -> DataFrame:
    """Add derived columns to a funnel cleaned with the corrected rules.

    Columns whose source column is missing are skipped. Spark prunes any that go unused.
    """
    available_cols = funnel.columns
    return funnel.withColumns(
        {
            col_name: derive(source_col)
            for col_name, (source_col, derive) in _DERIVED_COLUMNS.items()
            if source_col in available_cols
        }
    )


def read_leads(spark: SparkSession, data_dir: str, wide: bool = False) -> DataFrame:
    """Read leads from the full export. With ``wide``, only rows whose id may be duplicated are shuffled."""
    return add_lead_columns(clean_funnel(FUNNEL.read(spark, data_dir), CORRECTED, wide))


def filter_dated_leads(leads: DataFrame, *required_cols: str) -> DataFrame:
    """Keep dated leads with no nulls in ``required_cols``, and add day and month columns."""
    complete_leads = (
        leads.dropna(subset=list(required_cols)) if required_cols else leads
    )
    date_cols = {
        "data_referencia": to_date("last_touch_date"),
        "mes_ano": month_of("last_touch_date"),
    }
    return drop_computed_nulls(complete_leads, "last_touch_date").withColumns(date_cols)


def filter_leads_with_slice(leads: DataFrame) -> DataFrame:
    """Keep leads whose slice columns are all non-null."""
    return filter_dated_leads(leads, "account", "channel", "icp_score")


def stages_reached() -> Column:
    """Return an array of the stages a lead counts toward. A SAL is not necessarily an MQL."""
    conversion_stages = when(col("converted_to_mql"), "MQL"), when(
        col("converted_to_sal"), "SAL"
    )
    return array_compact(array(lit("LEAD"), *conversion_stages))
