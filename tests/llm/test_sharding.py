"""Tests that sharding is balanced, stays stable when the shard set changes, and preserves every row."""

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from funnelmill.llm.queries import SHARDS, document_shards
from funnelmill.llm.sharding import (
    MAX_SLOTS,
    assign_shards,
    build_lookup_table,
    write_shards,
)
from tests.llm.support import get_physical_plan
from tests.support import assert_same_rows, make_df, collect_sorted_rows


@pytest.mark.parametrize(
    "shards, min_slots, size",
    [(1, 1, 2), (7, 7, 7), (10, 1000, 1009), (64, 65_537, 65_537)],
)
def test_lookup_table_is_prime_sized_and_balanced(shards, min_slots, size):
    slot_counts = np.bincount(build_lookup_table(range(shards), min_slots))
    assert (slot_counts.sum(), len(slot_counts)) == (size, shards)
    assert np.ptp(slot_counts) <= 1


def test_removing_shard_reassigns_few_slots_of_other_shards():
    before = build_lookup_table(range(50))
    after = build_lookup_table(set(range(50)) - {13})
    assert 13 not in after
    assert (before != after)[before != 13].mean() < 0.01


@pytest.mark.parametrize("shards, min_slots", [(0, 10), (11, 10), (1, MAX_SLOTS + 1)])
def test_rejects_invalid_shard_or_slot_counts(shards, min_slots):
    with pytest.raises(ValueError):
        build_lookup_table(range(shards), min_slots)


def test_write_shards_preserves_all_rows(spark, tmp_path):
    rows = [(id, "text", 1) for id in range(200)] + [
        (None, None, 2),
        (None, "", 3),
        (5, "text", 1),
    ]
    docs_df = make_df(
        spark, "doc_id bigint, text string, table_slot int, shard string", rows
    )
    sharded_df = assign_shards(docs_df, build_lookup_table(range(4), 400))
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")).select(sharded_df.columns),
        sharded_df,
    )
    assert_same_rows(sharded_df.drop("slot", "shard"), rows)
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 4
    assert assign_shards(docs_df.limit(0), build_lookup_table([0], 2)).isEmpty()


def test_sample_is_sharded_with_one_lookup_per_row(spark, sample_dir):
    sharded_df = document_shards(spark, sample_dir)
    lookup_table = build_lookup_table(SHARDS)
    for id, shard in collect_sorted_rows(sharded_df, "doc_id", "shard"):
        id_hash = np.uint64(xxh64_intdigest(id.to_bytes(8, "little"), 42)).view(
            np.int64
        )
        assert shard == lookup_table[id_hash % len(lookup_table)]
    assert "hashpartitioning" not in get_physical_plan(sharded_df)
