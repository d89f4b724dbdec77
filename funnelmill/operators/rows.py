"""Row selection: key filters and deduplication."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    lit,
    xxhash64,
    zeroifnull,
)

from funnelmill.functions.parsing import is_non_empty
from funnelmill.operators.bitmaps import split_by_bitmap


def drop_missing_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is null or empty. Keys are not trimmed."""
    return df.filter(is_non_empty(col(key).cast("string")))


def drop_computed_nulls(df: DataFrame, col_name: str) -> DataFrame:
    """Drop rows where an expensive computed column is null.

    With a plain filter, predicate pushdown would inline the expression and evaluate it twice. Spark cannot
    push the filter through a generator, so the value is wrapped in ``explode``.
    """
    return df.withColumn(col_name, explode(array(col_name))).filter(isnotnull(col_name))


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible duplicates and rows with a guaranteed unique key. Only hashes are shuffled."""
    key_hash = xxhash64(*keys)
    return split_by_bitmap(
        df, key_hash, df.groupBy(key_hash).count().filter("count > 1").drop("count")
    )


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    wide: bool = False,
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the entire first row according to ``order_by``.

    Spark applies the one-row limit before and after the shuffle, so even a heavily duplicated key
    shuffles only one row per task, and unused columns are pruned.

    Set ``wide`` for materialized input where many columns are used. It is then scanned twice, plus once
    for the keys alone, so that rows with a unique key skip the sort and shuffle.
    """
    if wide:
        candidates_df, unique_df = split_duplicate_candidates(df, keys)
        return unique_df.unionByName(keep_first(candidates_df, keys, order_by))
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def flag_first_per_key(
    df: DataFrame, key: str, position_col: str, flag_col: str
) -> DataFrame:
    """Keep all rows and add ``flag_col``, true for the first row of each non-empty key.

    ``position_col`` must be unique. It is the join key for the flag, so duplicates of ``key`` cause no skew.
    """
    first_positions = (
        drop_missing_keys(df, key)
        .groupBy(key)
        .agg(F.min(position_col).alias(position_col))
    )
    flags = first_positions.select(position_col, lit(True).alias(flag_col))
    return df.join(flags, position_col, "left").fillna({flag_col: False})


def drop_duplicate_rows(df: DataFrame, ignoring: Sequence[str] = ()) -> DataFrame:
    """Drop the columns in ``ignoring``, then remove exact duplicates, treating nulls as equal."""
    return df.drop(*ignoring).distinct()


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_by_keys(dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Union DataFrames and sum all non-key columns by ``keys``. Missing columns and nulls count as 0."""
    df = union_by_name(dfs)
    return df.groupBy(*keys).agg(
        *(zeroifnull(F.sum(c)).alias(c) for c in df.columns if c not in keys)
    )


def collect_distinct_periods(df: DataFrame, period: Column | str) -> list:
    """Collect the distinct non-null days or months, sorted. Their low cardinality keeps the result small."""
    return sorted(row[0] for row in df.select(period).dropna().distinct().collect())
