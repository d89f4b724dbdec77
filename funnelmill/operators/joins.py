"""Join helpers for nullable or skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    equal_null,
    explode,
    ifnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from funnelmill.operators.bitmaps import with_keys, without_keys
from funnelmill.sources.scratch import materialize

# Maximum number of rows per key that a single task should process.
LARGE_GROUP_ROWS = 100_000

# Number of salt buckets used when joining a group-level aggregate back to the group's rows.
GROUP_SALT_BUCKETS = 4096

MAX_BROADCAST_BYTES = 64 * 2**20
_FIELD_OVERHEAD_BYTES = 16


def measured_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of ``df``. This scans it, so it should be materialized or cheap to compute."""
    size_exprs = [
        f"zeroifnull(octet_length(string(`{name}`))) + {_FIELD_OVERHEAD_BYTES}"
        for name in df.columns
    ]
    return df.selectExpr(f"zeroifnull(sum({' + '.join(size_exprs)}))").first()[0]


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if :func:`measured_bytes` is at most ``max_bytes``; otherwise the join shuffles."""
    return broadcast(df) if measured_bytes(df) <= max_bytes else df


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, how: str, key_bytes: int | None = None
) -> DataFrame:
    """Semi or anti join on all columns of ``keys_df``, broadcasting the keys if small and a bitmap otherwise.

    Pass ``key_bytes`` (the keys' :func:`measured_bytes` or an upper bound) to skip size estimation.
    """
    if (
        measured_bytes(keys_df) if key_bytes is None else key_bytes
    ) <= MAX_BROADCAST_BYTES:
        return df.join(broadcast(keys_df), keys_df.columns, how)
    return {"semi": with_keys, "anti": without_keys}[how](df, keys_df)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        equal_null(col(key), col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    key_counts: DataFrame,
    how: str = "inner",
    large_group_rows: int = LARGE_GROUP_ROWS,
) -> DataFrame:
    """Inner or left join ``df`` to ``lookup``, salting each hot key in proportion to its row count.

    ``key_counts`` has the join keys and ``count``, an upper bound on the rows per key in ``df``. Only
    the ``lookup`` rows of hot keys are replicated.
    """
    join_keys = [name for name in key_counts.columns if name != "count"]
    num_salts = ceil(col("count") / large_group_rows).alias("_salts")
    hot_keys = key_counts.filter(col("count") > large_group_rows).select(
        *join_keys, num_salts
    )
    if hot_keys.isEmpty():
        return df.join(lookup, join_keys, how)
    hot_keys = broadcast_if_small(materialize(hot_keys))
    num_salts = ifnull("_salts", lit(1))
    salted = df.join(hot_keys, join_keys, "left").withColumn(
        "_salt", pmod(xxhash64(*df.columns), num_salts)
    )
    replicated = lookup.join(hot_keys, join_keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def with_group_aggregate(
    df: DataFrame,
    key: str,
    name: str,
    agg_func: Callable[[Column], Column],
    value: Column,
    salt_by: str,
) -> DataFrame:
    """Add column ``name`` with ``agg_func`` of ``value`` over all rows that share the non-null ``key``.

    A window or a join on the key would send a skewed group to one task. Instead, each group is salted by
    ``salt_by`` and its partial aggregates are merged. ``agg_func`` must therefore be able to merge
    its own partial results, as ``sum`` and ``min`` can.
    """
    salted = df.withColumn("_part", pmod(xxhash64(salt_by), lit(GROUP_SALT_BUCKETS)))
    partial_aggs = salted.groupBy(key, "_part").agg(agg_func(value).alias(name))
    group_aggs = partial_aggs.withColumn(
        name, agg_func(col(name)).over(Window.partitionBy(key))
    )
    return salted.join(group_aggs, [key, "_part"]).drop("_part")
