"""Ordered window computations for skewed data, where one group may be far too large for one task.

Ordinary groups use a plain window. Large groups are range-partitioned into consecutive chunks;
a window runs within each chunk, and its result is combined with the aggregate of the preceding chunks.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    isnotnull,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from funnelmill.operators.joins import LARGE_GROUP_ROWS, broadcast_if_small
from funnelmill.sources.scratch import materialize

Transform = Callable[[DataFrame], DataFrame]


def apply_by_group_size(
    rows: DataFrame,
    key: str,
    ordinary: Transform,
    large: Transform,
    large_group_rows: int = LARGE_GROUP_ROWS,
) -> DataFrame:
    """Apply ``large`` to groups above ``large_group_rows`` and ``ordinary`` to the rest. ``key`` must be non-null."""
    return apply_by_group_size_materialized(
        materialize(rows), key, ordinary, large, large_group_rows
    )


def apply_by_group_size_materialized(
    rows: DataFrame,
    key: str,
    ordinary: Transform,
    large: Transform,
    large_group_rows: int = LARGE_GROUP_ROWS,
) -> DataFrame:
    """Like :func:`apply_by_group_size`, for input that is already materialized and can be read repeatedly."""
    large_keys = materialize(
        rows.groupBy(key).count().filter(col("count") > large_group_rows).select(key)
    )
    if large_keys.isEmpty():
        return ordinary(rows)
    large_keys = broadcast_if_small(large_keys)
    return ordinary(rows.join(large_keys, key, "anti")).unionByName(
        large(rows.join(large_keys, key, "semi"))
    )


def _preceding_rows_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _accumulate_in_chunks(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    values: Mapping[str, Column],
    agg_func: Callable[[Column], Column],
    merge_func: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add ``agg_func`` of each value over the group's preceding rows. ``merge_func`` merges two partial results."""
    chunks = materialize(
        rows.repartitionByRange(key, *order_by).withColumn(
            "_chunk", spark_partition_id()
        )
    )
    carry_cols = {name: f"_carried_{name}" for name in values}
    chunk_aggs = chunks.groupBy(key, "_chunk").agg(
        *(agg_func(values[name]).alias(carry_cols[name]) for name in values)
    )
    carry_window = _preceding_rows_window([key], ["_chunk"])
    row_window = _preceding_rows_window([key, "_chunk"], order_by)
    carry_df = chunk_aggs.withColumns(
        {c: agg_func(col(c)).over(carry_window) for c in carry_cols.values()}
    )
    results = {
        name: merge_func(col(carry_cols[name]), agg_func(values[name]).over(row_window))
        for name in values
    }
    return (
        chunks.join(carry_df, [key, "_chunk"])
        .withColumns(results)
        .drop("_chunk", *carry_cols.values())
    )


def with_preceding_max(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    values: Mapping[str, Column],
    large_group_rows: int = LARGE_GROUP_ROWS,
) -> DataFrame:
    """Add the maximum of each value over the group's preceding rows, or null for its first row.

    ``order_by`` must be unique. For a struct that starts with those columns, this is equivalent to ``lag``.
    """
    window = _preceding_rows_window([key], order_by)
    return apply_by_group_size(
        rows,
        key,
        lambda df: df.withColumns(
            {name: F.max(v).over(window) for name, v in values.items()}
        ),
        lambda df: _accumulate_in_chunks(df, key, order_by, values, F.max, greatest),
        large_group_rows,
    )


def with_chunked_preceding_sum(
    rows: DataFrame, key: str, order_by: Sequence[str], name: str, value: Column
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows of a large group, or 0 for its first row."""
    return _accumulate_in_chunks(
        rows,
        key,
        order_by,
        {name: value},
        F.sum,
        lambda carry, local: zeroifnull(carry) + zeroifnull(local),
    )


def with_row_number(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    name: str,
    large_group_rows: int = LARGE_GROUP_ROWS,
) -> DataFrame:
    """Add a 1-based row number within each group, like ``row_number``. ``order_by`` must be unique."""
    row_number = (
        F.row_number().over(Window.partitionBy(key).orderBy(*order_by)).cast("bigint")
    )
    return apply_by_group_size(
        rows,
        key,
        lambda df: df.withColumn(name, row_number),
        lambda df: with_chunked_preceding_sum(
            df, key, order_by, name, lit(1)
        ).withColumn(name, col(name) + 1),
        large_group_rows,
    )


def range_sum(
    rows: DataFrame,
    name: str,
    value: Column,
    span: tuple[int, int],
    *,
    key: str,
    time: str,
) -> DataFrame:
    """Add a rolling sum of ``value`` per group over a range of the integer ``time`` column.

    ``span`` gives the inclusive start and end offsets from the current row. The result is the difference
    of two running sums, because a sliding frame would take quadratic time on dense ranges.
    """

    def running_sum(offset: int) -> Column:
        window = (
            Window.partitionBy(key)
            .orderBy(time)
            .rangeBetween(Window.unboundedPreceding, offset)
        )
        return zeroifnull(F.sum(value.cast("double")).over(window))

    return rows.withColumn(name, running_sum(span[1]) - running_sum(span[0] - 1))


def chunked_range_sum(
    rows: DataFrame,
    name: str,
    value: Column,
    span: tuple[int, int],
    *,
    key: str,
    time: str,
    unique: str,
) -> DataFrame:
    """Compute :func:`range_sum` for large groups. The ``unique`` column breaks ties on ``time``.

    Uses a sweep line: each value is added to a running sum on entering the range and subtracted on leaving it.
    Values are cast to decimal so that the two cancel exactly.
    """
    amount = value.cast("decimal(28,20)")

    def make_event(offset: int, phase: int, delta: Column) -> Column:
        return struct(
            (col(time) - offset).alias("_at"),
            lit(phase).alias("_phase"),
            delta.alias("_change"),
        )

    add, read, remove = range(3)
    events = array(
        make_event(span[1], add, amount),
        make_event(0, read, lit(None)),
        make_event(span[0], remove, -amount),
    )
    timeline = rows.select("*", inline(events)).filter(
        (col("_phase") == read) | isnotnull("_change")
    )
    running_sums = _accumulate_in_chunks(
        timeline,
        key,
        ["_at", "_phase", unique],
        {name: col("_change")},
        F.sum,
        lambda carry, local: (zeroifnull(carry) + zeroifnull(local)).cast("double"),
    )
    return running_sums.filter(col("_phase") == read).drop("_at", "_phase", "_change")
