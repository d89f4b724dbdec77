"""Skew-safe DataFrame helpers shared by the corpus operators. None of them sends a hot key to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
)

from funnelmill.operators.joins import broadcast_if_small, join_salted, measured_bytes
from funnelmill.sources.scratch import materialize

MAX_BROADCAST_BYTES = 16 * 2**20
MAX_BATCH_BYTES = 2 * 2**20

# Maximum number of 64-bit words (one per row) in the bitmap used when the findings are too large to broadcast.
BITMAP_WORDS = 2**20


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already configures a limit.

    Spark's default batch holds tens of megabytes of text, and the JVM and Python each keep several off-heap copies.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, MAX_BATCH_BYTES)


def lookup_side(materialized_df: DataFrame) -> DataFrame:
    """Broadcast a join input if its measured size is at most ``MAX_BROADCAST_BYTES``; otherwise use a shuffle join."""
    return broadcast_if_small(materialized_df, MAX_BROADCAST_BYTES)


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def document_key(id_column: str, text_column: str) -> Column:
    """Build a non-null join key that sorts by id and distinguishes different texts with the same id."""
    return struct(col(id_column).alias("id"), xxhash64(text_column).alias("text_hash"))


def join_findings(
    df: DataFrame, key: Column, findings: DataFrame, how: str
) -> DataFrame:
    """Join a corpus (inner, semi, left or anti) with materialized ``findings`` for a subset of its rows.

    The first column of ``findings`` is joined on ``key`` and dropped from the result. Small findings are broadcast.
    Otherwise only a bitmap of their keys is broadcast, and rows it rules out skip the shuffle, at the cost of a second
    scan for left and anti joins. The false positive rate is 1.5% for a million findings and about 50% for 50 million.
    A saturated bitmap gives no speedup, but the result always equals that of a plain join.
    """
    key_col, word_col, bits_col = (
        unused_column_name(df, name) for name in ("finding", "word", "bits")
    )
    lookup = findings.toDF(key_col, *findings.columns[1:])
    join_condition = key == col(key_col)
    if measured_bytes(lookup) <= MAX_BROADCAST_BYTES:
        return df.join(broadcast(lookup), join_condition, how).drop(key_col)

    word_index, bit_mask = _bitmap_position(col(key_col))
    bitmap = broadcast(
        materialize(
            lookup.groupBy(word_index.alias(word_col)).agg(
                bit_or(bit_mask).alias(bits_col)
            )
        )
    )
    # Cast the key first, because equal values of different types hash differently.
    probe_index, probe_mask = _bitmap_position(
        key.cast(lookup.schema[key_col].dataType)
    )
    in_bitmap = (probe_index == col(word_col)) & (
        probe_mask.bitwiseAND(col(bits_col)) != 0
    )
    joined = (
        df.join(bitmap, in_bitmap, "semi")
        .join(lookup, join_condition, how)
        .drop(key_col)
    )
    if how in ("inner", "semi"):
        return joined
    return joined.unionByName(
        df.join(bitmap, in_bitmap, "anti"), allowMissingColumns=True
    )


def _bitmap_position(key: Column) -> tuple[Column, Column]:
    """Return the bitmap word index and bit mask for ``key``."""
    key_hash = xxhash64(key)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    return pmod(shiftright(key_hash, 6), BITMAP_WORDS), bit_mask


def deduplicate_by_id(df: DataFrame, id_column: str, *order_by: str) -> DataFrame:
    """Keep the first row by ``order_by`` for each id and drop null ids. Only rows with duplicate ids are compared."""
    valid_df = df.filter(isnotnull(id_column))
    counts = valid_df.groupBy(col(id_column).alias("id")).count()
    duplicate_ids = materialize(
        counts.filter("count > 1").select(col("id").alias(id_column))
    )
    if duplicate_ids.isEmpty():
        return valid_df
    key, row = col(id_column), struct("*")
    first_row = min_by(row, struct(*order_by, to_json(row))).alias(
        unused_column_name(df, "row")
    )
    deduplicated = (
        join_findings(valid_df, key, duplicate_ids, "semi")
        .groupBy(id_column)
        .agg(first_row)
    )
    unique_rows = join_findings(valid_df, key, duplicate_ids, "anti")
    return unique_rows.unionByName(
        deduplicated.select(f"{deduplicated.columns[1]}.*")
    ).to(df.schema.toNullable())


def find_rows_with_duplicate_keys(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the rows with duplicate ``keys``, along with their group's ``count`` and ``aggregates``.

    Groups are partially aggregated before the shuffle, and hot keys are salted when joining back. ``df`` is read twice.
    """
    groups = materialize(
        df.groupBy(*keys)
        .agg(count("*").alias("count"), *aggregates)
        .filter("count > 1")
    )
    return join_salted(df, groups, groups.select(*keys, "count"))


def group_block_pairs(
    df: DataFrame, cell: Sequence[str], is_inner: Column, row_weight: Column
) -> GroupedData:
    """Split each ``cell`` into bounded-size groups that pair every ``is_inner`` row with every row exactly once.

    ``row_weight`` is the fraction of a block that a row occupies, and rows are hash-partitioned into blocks by ``id``.
    Each group contains the blocks ``low`` and ``high``, which may be equal; ``block`` identifies a row's own block.
    Two blocks without inner rows are never paired.
    """
    inner_blocks = col("inner_blocks")
    outer_blocks = col("outer_blocks")
    with_block_counts = find_rows_with_duplicate_keys(
        df,
        cell,
        ceil(F.sum(when(is_inner, row_weight).otherwise(0))).alias("inner_blocks"),
        ceil(F.sum(when(is_inner, 0).otherwise(row_weight))).alias("outer_blocks"),
    ).filter(inner_blocks > 0)
    id_hash = xxhash64("id", lit("block"))
    block = when(is_inner, pmod(id_hash, inner_blocks)).otherwise(
        inner_blocks + pmod(id_hash, outer_blocks)
    )
    partner_blocks = sequence(
        lit(0), inner_blocks + when(is_inner, outer_blocks).otherwise(0) - 1
    )
    exploded = with_block_counts.select(
        *df.columns, block.alias("block"), explode(partner_blocks).alias("partner")
    )
    pair_columns = {
        "low": least("block", "partner"),
        "high": greatest("block", "partner"),
    }
    return (
        exploded.withColumns(pair_columns).drop("partner").groupBy(*cell, "low", "high")
    )
