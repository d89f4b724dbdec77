"""Assign documents to shards using Maglev consistent hashing.

The lookup table follows Eisenbud et al., "Maglev: A Fast and Reliable Software Network Load Balancer" (2016).
Shards fill it round-robin, each taking the next free slot in its own permutation of the slots. Slot counts differ
by at most one between shards, and adding or removing a shard reassigns few of the other shards' documents.
"""

from collections.abc import Iterable, Sequence
from itertools import count, cycle, islice
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, pmod, xxhash64
from xxhash import xxh64_intdigest

from funnelmill.llm.frames import unused_column_name

# Limits the size of the broadcast lookup table, regardless of corpus size.
MAX_SLOTS = 2**21


def build_lookup_table(shards: Iterable[int], min_slots: int = 65_537) -> np.ndarray:
    """Build the slot-to-shard table. Its size is the smallest prime >= ``min_slots``, so any stride visits every slot.

    Using 100 slots per shard balances shards to within 1%. Keep the size fixed when adding or removing shards.
    """
    shards = sorted(set(shards))
    if not 0 < len(shards) <= min_slots <= MAX_SLOTS:
        raise ValueError(
            f"A table needs at least one shard, a slot for each, and at most {MAX_SLOTS:,} slots."
        )
    num_slots = next(
        n
        for n in count(max(min_slots, 2))
        if all(n % factor for factor in range(2, isqrt(n) + 1))
    )
    probe_slots = {
        shard: xxh64_intdigest(b"first %d" % shard) % num_slots for shard in shards
    }
    strides = {
        shard: xxh64_intdigest(b"stride %d" % shard) % (num_slots - 1) + 1
        for shard in shards
    }
    slot_to_shard = [None] * num_slots
    for shard in islice(cycle(shards), num_slots):
        slot = probe_slots[shard]
        while slot_to_shard[slot] is not None:
            slot = (slot + strides[shard]) % num_slots
        slot_to_shard[slot], probe_slots[shard] = shard, slot
    return np.array(slot_to_shard, np.int32)


def assign_shards(
    docs: DataFrame, table: np.ndarray, key: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add the ``slot`` that each row's ``key`` hashes to and the corresponding ``shard``, without a shuffle.

    Assignment depends only on the key and the lookup table. Equal keys, including nulls, map to the same shard.
    Existing ``slot`` and ``shard`` columns are replaced.
    """
    slot_column = unused_column_name(docs, "table_slot")
    shard_column = unused_column_name(docs, "table_shard")
    lookup_df = docs.sparkSession.createDataFrame(
        pa.table(
            {slot_column: np.arange(len(table), dtype=np.int32), shard_column: table}
        )
    )
    key_slot = pmod(xxhash64(*key), len(table)).cast("int")
    joined_df = docs.join(broadcast(lookup_df), key_slot == col(slot_column))
    return joined_df.withColumns(
        {"slot": col(slot_column), "shard": col(shard_column)}
    ).drop(slot_column, shard_column)


def repartition_by_shard(sharded_df: DataFrame) -> DataFrame:
    """Repartition by shard and sort each shard's rows by slot. Spark splits shards that are too large for one task."""
    return sharded_df.hint("rebalance", "shard").sortWithinPartitions("shard", "slot")


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write rows as Parquet to a new directory, with one ``shard=<n>`` partition per non-empty shard."""
    repartition_by_shard(sharded_df).write.partitionBy("shard").parquet(output_dir)
