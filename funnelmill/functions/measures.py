"""Numeric and reporting expressions shared across reports."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, lit, try_divide, when


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded ratio, or null if the denominator is zero or null."""
    return try_divide(numerator, denominator)


def per_day(monthly_target: Column, days: Column) -> Column:
    """Prorate a monthly target evenly over ``days``, returning 0 for a null target."""
    return coalesce(monthly_target / days, lit(0.0))


def sum_if(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows that match ``condition``, treating all other rows as 0.

    Unlike ``pivot``, this returns 0 when no row in a group matches. It returns null only when
    every row matches and all values are null.
    """
    return F.sum(when(condition, value).otherwise(0))


def pass_or_fail(failed: Column) -> Column:
    """Return ``FAIL`` if ``failed`` is true, or ``PASS`` if it is false or null."""
    return when(failed, "FAIL").otherwise("PASS")


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the sorted, comma-separated names whose condition is true, or an empty string if none match."""
    return concat_ws(
        ",", *(when(conditions[name], name) for name in sorted(conditions))
    )
