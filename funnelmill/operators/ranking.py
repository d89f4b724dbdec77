"""Top-k selection and global ranking, without sorting all rows in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    col,
    desc,
    posexplode,
)


def ranking_order(
    count_cols: Sequence[str], tie_breakers: Sequence[str]
) -> list[Column]:
    """Return sort expressions for ``count_cols`` descending, then ``tie_breakers`` ascending, nulls last."""
    return [*map(desc, count_cols), *map(asc_nulls_last, tie_breakers)]


def top_k(
    df: DataFrame, count_cols: Sequence[str], tie_breakers: Sequence[str], k: int
) -> DataFrame:
    """Return the top ``k`` rows, dropping ties beyond the limit. Each task emits only its local top ``k``."""
    return df.orderBy(*ranking_order(count_cols, tie_breakers)).limit(k)


def with_ranks(df: DataFrame, count_cols: Sequence[str]) -> DataFrame:
    """Add ``rank_<count>`` for each count column: 1 plus the number of rows with a greater value.

    Ranks are computed on a histogram of the counts, which is always small enough to broadcast: counts
    that sum to n have at most sqrt(2n) + 1 distinct values, under 1.5 million for a trillion leads.
    Each (measure, value) pair is encoded as one lookup key, so the histogram is built and broadcast once.
    """

    def encode_key(measure_index: Column | int, value_col: str) -> Column:
        return col(value_col).cast("bigint") * len(count_cols) + measure_index

    unpivoted = df.select(posexplode(array(*count_cols)).alias("measure", "value"))
    window = Window.partitionBy("measure").orderBy(desc("value"))
    histogram = unpivoted.groupBy("measure", "value").count()
    ranks = histogram.withColumn("rank", F.sum("count").over(window) - col("count") + 1)
    ranked = df
    ranks_by_key = ranks.select(encode_key(col("measure"), "value"), "rank")
    for index, name in enumerate(count_cols):
        lookup = broadcast(ranks_by_key.toDF("_entry", f"rank_{name}"))
        ranked = ranked.withColumn("_entry", encode_key(index, name)).join(
            lookup, "_entry", "left"
        )
    return ranked.select(*df.columns, *(f"rank_{name}" for name in count_cols))
