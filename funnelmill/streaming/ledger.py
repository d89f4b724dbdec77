"""Streaming deduplication by id, where the first row for an id may arrive after its duplicates.

``dropDuplicates`` would keep whichever row arrived first and could never retract it. The ledger instead
turns each batch into signed changes: +1 for the row now retained for an id, and -1 for the row it
supersedes. A batch writes only its own changes to its own directories and reads only those of earlier batches,
so replays are idempotent. All row keys are also stored in an index bucketed by id, so a batch of any
size can look up existing entries without shuffling the history.

Batches are grouped into epochs, which alternate between two directories. Each epoch starts from a snapshot of the
active rows, so neither small files nor retracted rows accumulate.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, min_by, struct
from pyspark.sql.types import LongType, StructField, StructType

from funnelmill.model import Partitioning
from funnelmill.operators.joins import broadcast_if_small
from funnelmill.operators.rows import (
    sum_by_keys,
    collect_distinct_periods,
    union_by_name,
)
from funnelmill.plans.cleaning import deduplicate_by_id, with_declared_types
from funnelmill.rules import Rules
from funnelmill.sources.buckets import read_bucketed, write_bucketed
from funnelmill.sources.files import StoredPath
from funnelmill.sources.scratch import materialize, scratch_scope
from funnelmill.tables import CLEAN_FUNNEL

_SIGNS = {"added": 1, "withdrawn": -1}


@dataclass(frozen=True)
class LedgerUpdate:
    """The result of applying one batch to a ledger.

    Attributes:
        changes: The clean rows that the batch added or retracted, with their ``sign``.
        leads: All clean rows that are active after the batch.
    """

    changes: DataFrame
    leads: DataFrame


@dataclass(frozen=True)
class _LedgerEpoch:
    """The rows added and retracted during one epoch, stored at ``<folder>/<change_type>/batch_id=<n>``."""

    spark: SparkSession
    folder: str
    schema: StructType
    key: Sequence[str]
    partition_columns: Sequence[str]

    def start_from(self, snapshot_df: DataFrame, batch_id: int) -> None:
        """Overwrite the epoch's contents with ``snapshot_df``, recorded as additions from a single batch."""
        df = snapshot_df.select(*self.schema.names, lit(batch_id).alias("batch_id"))
        self._overwrite(df, "added", "batch_id")
        self._overwrite(df.limit(0), "withdrawn", "batch_id")
        self._buckets().write_text(self.spark.conf.get("spark.sql.shuffle.partitions"))
        self.add_to_index(batch_id, "")

    def write(self, change_type: str, df: DataFrame, batch_id: int) -> None:
        """Overwrite one batch's added or retracted rows."""
        self._overwrite(
            df.select(self.schema.names), f"{change_type}/batch_id={batch_id}"
        )

    def read(self, change_type: str, max_batch_id: int) -> DataFrame:
        """Read the rows added or retracted through ``max_batch_id``, with their ``batch_id`` and ``sign``."""
        reader = self.spark.read.schema(
            StructType([*self.schema, StructField("batch_id", LongType())])
        )
        entries_df = reader.parquet(f"{self.folder}/{change_type}").filter(
            col("batch_id") <= max_batch_id
        )
        return entries_df.withColumn("sign", lit(_SIGNS[change_type]))

    def add_to_index(self, batch_id: int, subdir: str) -> None:
        """Overwrite an index subdirectory with the keys of the rows that a batch added."""
        keys_df = (
            self.read("added", batch_id)
            .filter(col("batch_id") == batch_id)
            .select(self._index_schema().names)
        )
        write_bucketed(
            keys_df,
            f"{self.folder}/index/{subdir}",
            self.key,
            int(self._buckets().read_text()),
        )

    def index(self, max_batch_id: int) -> DataFrame:
        """Read the key, ``seq`` and partition of every row added through ``max_batch_id``, bucketed by key."""
        num_buckets = int(self._buckets().read_text())
        keys_df = read_bucketed(
            self.spark,
            f"{self.folder}/index",
            self._index_schema(),
            self.key,
            num_buckets,
        )
        return keys_df.filter(col("batch_id") <= max_batch_id)

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows that one batch added or retracted."""
        return union_by_name(
            self.read(change_type, batch_id) for change_type in _SIGNS
        ).filter(col("batch_id") == batch_id)

    def standing(self, max_batch_id: int) -> DataFrame:
        """Return the active rows (added and not retracted) as of ``max_batch_id``."""
        retracted_df = broadcast_if_small(
            self.read("withdrawn", max_batch_id).select("seq")
        )
        return self.read("added", max_batch_id).join(retracted_df, "seq", "anti")

    def _buckets(self) -> StoredPath:
        return StoredPath(self.spark, f"{self.folder}/index-buckets")

    def _index_schema(self) -> StructType:
        names = [*self.key, "seq", *self.partition_columns]
        return StructType(
            [
                *(self.schema[name] for name in names),
                StructField("batch_id", LongType()),
            ]
        )

    def _overwrite(self, df: DataFrame, path: str, *outer_partitions: str) -> None:
        writer = df.write.partitionBy(*outer_partitions, *self.partition_columns).mode(
            "overwrite"
        )
        writer.option("partitionOverwriteMode", "static").parquet(
            f"{self.folder}/{path}"
        )


@dataclass(frozen=True)
class LeadLedger:
    """A per-batch changelog of the deduplicated leads.

    Attributes:
        within: Additional deduplication key columns. Ids are deduplicated separately within each group.
        partitioning: Enables partition pruning when a report reads the history.
        era_batches: The number of batches per epoch. It must not change once the ledger is in use.
    """

    folder: str
    rules: Rules
    within: tuple[str, ...] = ()
    partitioning: Partitioning | None = None
    era_batches: int = 200

    def post(self, raw_df: DataFrame, batch_id: int) -> LedgerUpdate:
        """Apply a raw batch, keeping all columns. Rows need an ``id`` and a ``seq`` that is unique in the stream."""
        incoming_df = with_declared_types(
            deduplicate_by_id(raw_df, *self.within), CLEAN_FUNNEL, self.rules
        )
        incoming_df = incoming_df.withColumns(self._partition_values())
        epoch = self._era(batch_id, incoming_df)
        if batch_id == 0:
            epoch.start_from(incoming_df, batch_id)
            added_df = epoch.read("added", batch_id)
            return LedgerUpdate(added_df, added_df)
        if batch_id % self.era_batches == 0:
            epoch.start_from(
                self._era(batch_id - 1, incoming_df).standing(batch_id - 1),
                batch_id - 1,
            )
        self._write_changes(epoch, incoming_df, batch_id)
        return LedgerUpdate(epoch.changes(batch_id), epoch.standing(batch_id))

    @scratch_scope()
    def _write_changes(
        self, epoch: _LedgerEpoch, incoming_df: DataFrame, batch_id: int
    ) -> None:
        """Write a batch's changes. Only keys are read from the history unless an existing row is superseded."""
        incoming_df = materialize(incoming_df)
        existing_df = materialize(
            lookup_existing_entries(epoch.index(batch_id - 1), incoming_df, epoch.key)
        )
        upserts_df = incoming_df.join(existing_df, epoch.key, "left").filter(
            "rival IS NULL OR seq < rival.seq"
        )
        epoch.write("added", upserts_df, batch_id)
        epoch.add_to_index(batch_id, str(batch_id))

        superseded_df = upserts_df.filter("rival IS NOT NULL").select("rival.*")
        history_df = epoch.read("added", batch_id - 1)
        for column in ("batch_id", *epoch.partition_columns):
            history_df = history_df.filter(
                col(column).isin(collect_distinct_periods(superseded_df, column))
            )
        epoch.write(
            "withdrawn",
            history_df.join(
                broadcast_if_small(superseded_df.select("seq")), "seq", "semi"
            ),
            batch_id,
        )

    def _partition_values(self) -> dict[str, Column]:
        return (
            {self.partitioning.name: self.partitioning.value()}
            if self.partitioning
            else {}
        )

    def _era(self, batch_id: int, df: DataFrame) -> _LedgerEpoch:
        epoch_dir = StoredPath(
            df.sparkSession, f"{self.folder}/{batch_id // self.era_batches % 2}"
        ).absolute()
        return _LedgerEpoch(
            df.sparkSession,
            epoch_dir,
            df.schema,
            [*self.within, "id"],
            list(self._partition_values()),
        )


def lookup_existing_entries(
    index_df: DataFrame, incoming_df: DataFrame, key: list[str]
) -> DataFrame:
    """Return the entry with the lowest ``seq``, as ``rival``, for each incoming key found in the bucketed index."""
    entry = struct(*(name for name in index_df.columns if name not in key))
    matched_df = index_df.join(
        incoming_df.select(key).hint("shuffle_hash"), key, "semi"
    )
    return matched_df.groupBy(key).agg(min_by(entry, "seq").alias("rival"))


def update_running_totals(
    state_dir: str, deltas_df: DataFrame, keys: Sequence[str], batch_id: int
) -> DataFrame:
    """Add the non-key columns of ``deltas_df`` to the running totals by ``keys``, and return all totals.

    Batches alternate between two directories, so the previous totals are still intact if a batch is replayed.
    """
    totals_df = sum_by_keys([deltas_df], keys)
    reader = deltas_df.sparkSession.read.schema(totals_df.schema)
    if batch_id > 0:
        totals_df = sum_by_keys(
            [reader.parquet(f"{state_dir}/{(batch_id - 1) % 2}"), deltas_df], keys
        )
    totals_df.write.mode("overwrite").parquet(f"{state_dir}/{batch_id % 2}")
    return reader.parquet(f"{state_dir}/{batch_id % 2}")
