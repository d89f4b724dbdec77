"""Verify the integrity of WARC archive replicas using Merkle trees.

The leaves of a file's tree are its records. Each internal node covers a fixed offset range and hashes its
children in order, so equal roots imply identical files. Each tree is built once, local to its replica, and persisted.
An audit reads only the trees and descends only into nodes that differ.
"""

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    isnull,
    lit,
    max_by,
    sha2,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
)

from funnelmill.llm.frames import lookup_side
from funnelmill.llm.warc import SPLIT_BYTES, hash_records
from funnelmill.sources.scratch import materialize

# Nodes at each level cover 2**bits offsets: single records, 256 KiB, 16 MiB, 1 GiB and the whole file.
LEVEL_BITS = (0, 18, 24, 30, 63)


@dataclass(frozen=True)
class FixityTree:
    """Persisted Merkle trees for all files in one replica."""

    spark: SparkSession
    folder: str

    @classmethod
    def build(
        cls,
        spark: SparkSession,
        archive: str,
        folder: str,
        split_bytes: int = SPLIT_BYTES,
    ) -> "FixityTree":
        """Hash the WARC files under ``archive`` and write their trees to a new directory, ``folder``."""
        tree = cls(spark, folder)
        hash_records(spark, archive, split_bytes).write.parquet(tree._path(0))
        children = sort_array(collect_list(struct("offset", "digest")))
        child_entries = transform(
            children, lambda child: concat_ws(":", child["offset"], child["digest"])
        )
        for child_bits, bits in pairwise(LEVEL_BITS):
            digest = sha2(
                concat_ws("\n", lit(f"range {bits}"), child_entries), 256
            ).alias("digest")
            nodes = (
                tree.level(child_bits)
                .groupBy("file", _range_start(bits).alias("start"))
                .agg(digest)
            )
            nodes.withColumnRenamed("start", "offset").write.parquet(tree._path(bits))
        return tree

    def level(self, bits: int) -> DataFrame:
        """Read the ``file``, start ``offset`` and ``digest`` of the nodes at one level in ``LEVEL_BITS``."""
        return self.spark.read.parquet(self._path(bits))

    def roots(self) -> DataFrame:
        """Return the root ``digest`` of each non-empty ``file``."""
        return self.level(LEVEL_BITS[-1]).drop("offset")

    def _path(self, bits: int) -> str:
        return f"{self.folder}/level-{bits}"


def find_corrupt_records(trusted: FixityTree, replica: FixityTree) -> DataFrame:
    """Return the records that differ between a replica and a trusted copy; no rows if they match or are both empty.

    Each row has ``file``, ``offset``, ``length``, ``record_id``, ``target_uri``, ``trusted_digest``,
    ``replica_digest`` and a ``fault``: *altered* if the replica has different bytes at that offset, *moved* if it has
    the same bytes elsewhere in the file, *missing* if it has neither, and *extra* if only the replica has the record.
    """
    mismatches = None
    for bits, parent_bits in zip(reversed(LEVEL_BITS), (None, *reversed(LEVEL_BITS))):
        nodes = _get_tagged_level(trusted, bits, True).union(
            _get_tagged_level(replica, bits, False)
        )
        if mismatches is not None:
            parents = lookup_side(
                mismatches.select("file", col("offset").alias("parent"))
            )
            nodes = nodes.withColumn("parent", _range_start(parent_bits)).join(
                parents, ["file", "parent"], "semi"
            )
        grouped = nodes.groupBy(*nodes.drop("parent", "trusted").columns)
        unmatched = grouped.agg(
            count("*").alias("sides"), F.max("trusted").alias("trusted")
        ).filter("sides = 1")
        mismatches = materialize(unmatched.drop("sides"))
    return _classify_mismatches(mismatches)


def _range_start(bits: int) -> Column:
    return shiftleft(shiftright("offset", bits), bits)


def _get_tagged_level(tree: FixityTree, bits: int, is_trusted: bool) -> DataFrame:
    return tree.level(bits).withColumn("trusted", lit(is_trusted))


def _classify_mismatches(unmatched: DataFrame) -> DataFrame:
    """Assign a ``fault`` type to each record that has no match at the same offset on the other side."""
    is_trusted = col("trusted")
    moved_flags = unmatched.groupBy("file", "digest").agg(
        (F.max(is_trusted) > F.min(is_trusted)).alias("moved")
    )
    records = unmatched.join(moved_flags, ["file", "digest"]).filter(
        is_trusted | ~col("moved")
    )
    paired = records.groupBy("file", "offset", "moved").agg(
        *(
            max_by(name, is_trusted).alias(name)
            for name in ("length", "record_id", "target_uri")
        ),
        F.max(when(is_trusted, col("digest"))).alias("trusted_digest"),
        F.max(when(~is_trusted | col("moved"), col("digest"))).alias("replica_digest"),
    )
    fault = (
        when(col("moved"), "moved")
        .when(isnull("replica_digest"), "missing")
        .when(isnull("trusted_digest"), "extra")
        .otherwise("altered")
    )
    return paired.withColumn("fault", fault).drop("moved")
