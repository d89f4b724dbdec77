"""Test that erasure avoids a full shuffle of the funnel when the contact list is too large to broadcast."""

from funnelmill import tables
from funnelmill.incremental.erasure import erase
from funnelmill.sources.datasets import FUNNEL, TARGETS
from tests.shuffles import shuffles_at_scale
from tests.support import make_df, lead, collect_sorted_rows


def test_erasure_does_not_shuffle_full_rows_for_retained_leads(spark, warehouse):
    rows = [lead(seq, f"id{seq}") for seq in range(300)] + [
        lead(300, "id0", email="gone@example.test")
    ]
    warehouse.replace(tables.RAW_FUNNEL, make_df(spark, FUNNEL, rows))
    warehouse.replace(tables.RAW_TARGETS, make_df(spark, TARGETS, []))
    with shuffles_at_scale(spark) as shuffle_counts:
        erase(warehouse, make_df(spark, "email string", [("gone@example.test",)]))
    assert shuffle_counts["identifier_last_touch"] == 2
    assert collect_sorted_rows(warehouse.read(tables.RAW_FUNNEL), "seq") == [
        (seq,) for seq in range(1, 300)
    ]
