"""Test helpers for counting the rows that Spark jobs shuffle."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession

from funnelmill import Warehouse
from funnelmill.operators import joins
from funnelmill.sources import scratch
from tests.support import spark_settings


def _count_shuffled_in_plan(node) -> Counter:
    node_type = node.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        return _count_shuffled_in_plan(node.executedPlan())
    if node_type.endswith("QueryStageExec"):
        return _count_shuffled_in_plan(node.plan())
    children, counts = node.children(), Counter()
    if node_type == "ShuffleExchangeExec":
        counts.update(
            dict.fromkeys(
                node.schema().fieldNames(),
                node.metrics().apply("shuffleRecordsWritten").value(),
            )
        )
    return sum(
        (
            _count_shuffled_in_plan(children.apply(index))
            for index in range(children.size())
        ),
        counts,
    )


def count_shuffled_values(df: DataFrame) -> Counter:
    """Execute ``df`` and count the shuffled values by column name."""
    execution = df.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    return _count_shuffled_in_plan(execution.executedPlan())


@contextmanager
def shuffles_at_scale(spark: SparkSession) -> Iterator[Counter]:
    """Sum :func:`count_shuffled_values` over all writes in the block, treating every join side as too large to broadcast."""
    counts = Counter()
    original_store = scratch._store
    original_write = Warehouse._write

    def record_shuffles(df: DataFrame) -> DataFrame:
        counts.update(count_shuffled_values(df))
        return df

    with (
        spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}),
        patch.object(joins, "measured_bytes", return_value=2**40),
        patch.object(
            scratch,
            "_store",
            lambda df, folder: original_store(record_shuffles(df), folder),
        ),
        patch.object(
            Warehouse,
            "_write",
            lambda self, table, df, slot: original_write(
                self, table, record_shuffles(df), slot
            ),
        ),
    ):
        yield counts
