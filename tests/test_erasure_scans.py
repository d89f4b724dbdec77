"""Test that erasure performs only one full scan per funnel table and that the result matches a full rebuild."""

import pytest

from funnelmill import CORRECTED, STANDARD, Warehouse, tables
from funnelmill.incremental import erasure
from funnelmill.plans.cleaning import clean_funnel
from funnelmill.plans.delivery import is_clean_funnel_current, store_clean_funnel
from funnelmill.sources.datasets import FUNNEL, TARGETS
from tests.scans import scans_by_table
from tests.support import assert_same_rows, make_df, lead, collect_sorted_rows, stopping

# All contacts and email addresses in these tests are synthetic.
ERASED_EMAIL = "gone@example.test"
ERASED_LEADS = [
    lead(1, "a"),
    lead(2, "a", email=ERASED_EMAIL),
    *(
        lead(seq, lead_id, email=ERASED_EMAIL)
        for seq, lead_id in [(3, " "), (4, ""), (5, None), (6, " b"), (20, "  ")]
    ),
]
RETAINED_LEADS = [
    lead(7, " "),
    lead(8, " "),
    lead(9, "  "),
    lead(10, ""),
    lead(11, None),
    lead(12, "b", None, email=None),
]


def store_raw_and_clean_funnels(warehouse, rows):
    warehouse.replace(tables.RAW_FUNNEL, make_df(warehouse.spark, FUNNEL, rows))
    warehouse.replace(tables.RAW_TARGETS, make_df(warehouse.spark, TARGETS, []))
    store_clean_funnel(warehouse, CORRECTED)


def erase(warehouse):
    erasure.erase(
        warehouse, make_df(warehouse.spark, "email string", [(ERASED_EMAIL,), (None,)])
    )


def assert_funnels_match(warehouse, rows):
    raw_df = make_df(warehouse.spark, FUNNEL, rows)
    assert_same_rows(warehouse.read(tables.RAW_FUNNEL), raw_df)
    assert_same_rows(
        warehouse.read(tables.CLEAN_FUNNEL), clean_funnel(raw_df, CORRECTED)
    )


def test_each_funnel_table_is_rewritten_with_one_full_scan(warehouse):
    store_raw_and_clean_funnels(
        warehouse,
        [lead(1, "a", email=ERASED_EMAIL), lead(2, "b"), lead(3, "b"), lead(4, " ")],
    )
    with scans_by_table() as scans:
        erase(warehouse)
    for name in ("funnel_raw", "clean_funnel"):
        [full_scan] = [scan for scan in scans[name] if "country" in scan.columns]
        assert f"/{name}/" in full_scan.paths
    assert collect_sorted_rows(warehouse.read(tables.CLEAN_FUNNEL), "seq") == [
        (2,),
        (4,),
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, erasure.BITMAP_BYTES])
def test_erasure_matches_full_rebuild_for_null_blank_and_duplicate_ids(
    warehouse, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(erasure, "BITMAP_BYTES", broadcast_bytes)
    store_raw_and_clean_funnels(warehouse, 2 * (ERASED_LEADS + RETAINED_LEADS))
    erase(warehouse)
    assert_funnels_match(warehouse, 2 * RETAINED_LEADS)


def test_erasure_interrupted_between_funnel_writes_completes_on_retry(warehouse):
    store_raw_and_clean_funnels(warehouse, ERASED_LEADS + RETAINED_LEADS)
    with stopping(Warehouse, "replace", on_call=2):
        erase(warehouse)
    for _ in range(2):
        erase(warehouse)
        assert_funnels_match(warehouse, RETAINED_LEADS)


@pytest.mark.parametrize(
    "table", [tables.RAW_FUNNEL, tables.CLEAN_FUNNEL], ids=lambda table: table.name
)
def test_clean_funnel_is_stale_after_rule_change_or_overwrite(warehouse, table):
    store_raw_and_clean_funnels(warehouse, [])
    assert is_clean_funnel_current(
        warehouse, CORRECTED
    ) and not is_clean_funnel_current(warehouse, STANDARD)
    warehouse.replace(table, warehouse.read(table))
    assert not is_clean_funnel_current(warehouse, CORRECTED)
