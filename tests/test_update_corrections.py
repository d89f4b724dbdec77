"""Incremental updates to the daily report match a full recompute without shuffling unaffected leads."""

from dataclasses import replace
from datetime import date

from funnelmill import CORRECTED, Warehouse, tables
from funnelmill.incremental import current
from funnelmill.incremental.current import CURRENT_FUNNEL
from funnelmill.incremental.daily_update import apply_update, start_updates
from funnelmill.plans.cleaning import clean_targets
from funnelmill.plans.daily_report import daily_metrics, pivot_monthly_targets
from funnelmill.plans.delivery import build_rankings
from funnelmill.sources import warehouse as storage
from funnelmill.sources.datasets import FUNNEL, TARGETS
from tests.shuffles import shuffles_at_scale
from tests.support import assert_same_rows, make_df, lead, stopping, target

STORED_ROWS = [
    *(lead(seq, f"id{seq}") for seq in range(10, 1010)),
    lead(1, "latest", "2024-02-10 20:00:00"),
    lead(2, "shared", email="id10@example.test", converted_to_mql="1"),
    lead(3, "alone", country=None),
    lead(4, "no address", email=None),
    lead(5, "undated", None),
]
UPDATE_ROWS = [
    lead(1, "latest", "2024-02-10 08:00:00"),
    lead(2, "shared", "2024-03-01 12:00:00"),
    lead(3, "alone", converted_to_sal="1"),
    lead(4, "no address", email="id11@example.test"),
    lead(5, "undated"),
    lead(6, "new", "2024-02-11 12:00:00", lead_type=None),
]


def start(warehouse):
    targets_df = clean_targets(
        make_df(warehouse.spark, TARGETS, [target("LEAD", "29")]), CORRECTED
    )
    start_updates(
        warehouse,
        make_df(warehouse.spark, FUNNEL, STORED_ROWS),
        pivot_monthly_targets(targets_df, CORRECTED),
    )


def assert_report_is_current(warehouse, expected_lead_count):
    funnel_df = warehouse.read(CURRENT_FUNNEL)
    assert funnel_df.count() == expected_lead_count
    recomputed_df = daily_metrics(
        funnel_df, warehouse.read(tables.MONTHLY_TARGETS), CORRECTED
    )
    assert_same_rows(warehouse.published(tables.DAILY_METRICS), recomputed_df)
    for table, ranking_df in build_rankings(funnel_df, CORRECTED).items():
        assert_same_rows(warehouse.published(table), ranking_df)


def test_update_does_not_shuffle_full_funnel_or_entire_days(
    spark, warehouse, monkeypatch
):
    start(warehouse)
    with shuffles_at_scale(spark) as shuffle_counts:
        apply_update(warehouse, make_df(spark, FUNNEL, UPDATE_ROWS), date(2024, 4, 1))
    assert 0 < shuffle_counts["email"] < 200 and shuffle_counts["id"] < 200
    monkeypatch.setattr(storage, "MAX_BROADCAST_REMOVAL_BYTES", 0)
    assert_report_is_current(warehouse, len(STORED_ROWS) + 1)


def test_interrupted_update_does_not_affect_report_after_next_update(spark, warehouse):
    start(warehouse)
    with stopping(Warehouse, "amend"):
        apply_update(warehouse, make_df(spark, FUNNEL, UPDATE_ROWS), date(2024, 4, 1))
    apply_update(
        warehouse,
        make_df(spark, FUNNEL, [lead(7, "other", "2024-01-05 12:00:00")]),
        date(2024, 4, 2),
    )
    assert_report_is_current(warehouse, len(STORED_ROWS) + 1)


def test_rankings_are_updated_without_reading_merged_funnel(
    spark, warehouse, monkeypatch
):
    pending_merge_cls = current.PendingMerge

    def make_merge_with_empty_result(*args):
        merge = pending_merge_cls(*args)
        return replace(merge, result=merge.result.limit(0))

    start(warehouse)
    monkeypatch.setattr(current, "PendingMerge", make_merge_with_empty_result)
    campaign_updates = [
        lead(1, "shared", campaign_last_touch="autumn", converted_to_sal="1"),
        lead(2, "alone", campaign_last_touch="winter", lead_type=None),
        lead(3, "latest", campaign_last_touch=None),
    ]
    for day, export_rows in enumerate(
        [campaign_updates, [lead(4, "shared", icp_score="B")]], 1
    ):
        apply_update(warehouse, make_df(spark, FUNNEL, export_rows), date(2024, 4, day))
        assert_report_is_current(warehouse, len(STORED_ROWS))
