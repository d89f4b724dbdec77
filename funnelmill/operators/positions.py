"""Exact order statistics per group, without sorting large groups."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number, shiftright

from funnelmill.operators.joins import (
    LARGE_GROUP_ROWS,
    broadcast_if_small,
    join_null_safe,
)
from funnelmill.sources.scratch import materialize

# Each integer column is resolved in three radix passes, from high bits to low bits.
_BIT_SHIFTS = (32, 16, 0)


def get_rows_at_positions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    positions: DataFrame,
    large_group_rows: int = LARGE_GROUP_ROWS,
) -> DataFrame:
    """Join each row of ``positions`` to the row at that 1-based ``position`` in its group of ``df``.

    ``positions`` has the ``keys``, ``position`` and ``group_size``. ``order_by`` names integer columns
    that are unique together. ``df`` may be read several times, so it should be materialized.

    Uses radix selection: while a group is large, a histogram of the sort key's leading bits locates the band
    containing each requested position, and the search narrows to that band. Only small bands are sorted.
    """
    positions = materialize(
        positions.withColumns({"_place": col("position"), "_size": col("group_size")})
    )
    band_cols: list[str] = []
    for order_col, shift in product(order_by, _BIT_SHIFTS):
        if positions.filter(col("_size") > large_group_rows).isEmpty():
            break
        if band_cols:
            df = materialize(df)
        group_cols = [*keys, *band_cols]
        band_col = f"_band_{len(band_cols)}"
        df = df.withColumn(band_col, shiftright(col(order_col).cast("bigint"), shift))
        positions = materialize(
            _locate_position_bands(positions, df, group_cols, band_col)
        )
        df = join_null_safe(
            df, broadcast_if_small(positions), [*group_cols, band_col], "semi"
        )
        band_cols.append(band_col)
    numbered = df.withColumn(
        "_place",
        row_number().over(Window.partitionBy(*keys, *band_cols).orderBy(*order_by)),
    )
    return join_null_safe(positions, numbered, [*keys, *band_cols, "_place"]).drop(
        *band_cols, "_place", "_size"
    )


def _locate_position_bands(
    positions: DataFrame, df: DataFrame, group_cols: Sequence[str], band_col: str
) -> DataFrame:
    """Find the band containing each position, and make ``_place`` and ``_size`` relative to that band."""
    running_count = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy(band_col)
    )
    histogram = (
        df.groupBy(*group_cols, band_col)
        .count()
        .withColumn("_before", running_count - col("count"))
    )
    matched = join_null_safe(histogram, positions, group_cols).filter(
        "_place > _before AND _place <= _before + count"
    )
    band_positions = matched.withColumns(
        {"_place": expr("_place - _before"), "_size": col("count")}
    )
    return band_positions.drop("count", "_before")
