"""Test that deduplication shuffles full rows only for ids that may be duplicated."""

from funnelmill import tables
from funnelmill.operators import bitmaps
from funnelmill.plans.cleaning import deduplicate_by_id
from funnelmill.plans.delivery import rebuild_from_raw
from funnelmill.sources.datasets import FUNNEL, TARGETS
from tests.shuffles import shuffles_at_scale
from tests.support import assert_same_rows, make_df, lead, collect_sorted_rows

LEADS = [lead(seq, f"id{seq % 290}") for seq in range(300)] + [
    lead(300, None),
    lead(301, ""),
]


def test_clean_funnel_rebuild_shuffles_full_rows_only_for_duplicates(spark, warehouse):
    warehouse.replace(tables.RAW_FUNNEL, make_df(spark, FUNNEL, LEADS))
    warehouse.replace(tables.RAW_TARGETS, make_df(spark, TARGETS, []))
    with shuffles_at_scale(spark) as shuffle_counts:
        rebuild_from_raw(warehouse)
    assert 0 < shuffle_counts["identifier_last_touch"] <= 20
    assert collect_sorted_rows(warehouse.read(tables.CLEAN_FUNNEL), "seq") == [
        (seq,) for seq in range(290)
    ]


def test_bitmap_collisions_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(bitmaps, "BITMAP_WORDS", 1)
    raw_df = make_df(spark, FUNNEL, LEADS)
    assert_same_rows(deduplicate_by_id(raw_df, wide=True), deduplicate_by_id(raw_df))
