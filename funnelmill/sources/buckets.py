"""Parquet directories bucketed by a join key, so they can be joined without being shuffled.

Spark only reads bucketing metadata from the catalog, so each call temporarily registers an external table.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@contextmanager
def _external_table(spark: SparkSession) -> Iterator[str]:
    name = f"buckets_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def write_bucketed(
    df: DataFrame, path: str, key: Sequence[str], num_buckets: int
) -> None:
    """Overwrite ``path`` with one file per non-empty bucket. The path must include its URI scheme."""
    with _external_table(df.sparkSession) as name:
        writer = df.repartition(num_buckets, *key).write.bucketBy(num_buckets, *key)
        writer.saveAsTable(name, "parquet", "overwrite", path=path)


def read_bucketed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    key: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read all rows under ``path``. The key and bucket count must match those given to :func:`write_bucketed`."""
    with _external_table(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet OPTIONS (recursiveFileLookup true)"
            f" CLUSTERED BY ({', '.join(key)}) INTO {num_buckets} BUCKETS LOCATION :folder",
            args={"folder": path},
        )
        return spark.table(name)
