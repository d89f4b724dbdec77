"""Incremental updates avoid redundant scans and log row counts that match the stored data."""

from datetime import date

import pytest

from funnelmill.incremental.current import CURRENT_FUNNEL, merge_exports
from funnelmill.incremental.daily_update import UPDATE_LOG, apply_update
from funnelmill.operators import joins
from funnelmill.operators.ranking import with_ranks
from funnelmill.sources import warehouse as storage
from funnelmill.sources.datasets import FUNNEL
from funnelmill.sources.scratch import materialize
from tests.scans import scans_by_table, collect_scans
from tests.support import make_df, lead, collect_sorted_rows
from tests.test_update_corrections import (
    UPDATE_ROWS,
    STORED_ROWS,
    assert_report_is_current,
    start,
)


def test_update_scans_changes_once_and_counts_funnel_without_reading_keys(
    spark, warehouse
):
    start(warehouse)
    with scans_by_table() as scans:
        apply_update(warehouse, make_df(spark, FUNNEL, UPDATE_ROWS), date(2024, 4, 1))
    assert len(scans["campaign_tallies"]) == 2
    assert len([scan for scan in scans["daily_metrics"] if "/rows-" in scan.paths]) <= 4
    assert [
        scan.columns for scan in scans["update_log"] if "/current_funnel/" in scan.paths
    ] == [[], []]


def test_ranks_share_one_histogram_and_null_count_has_null_rank(spark):
    counts_df = materialize(
        make_df(
            spark,
            "a int, b int",
            [(2**31 - 1, 0), (1, 1), (1, None), (None, 2), (0, 2)],
        )
    )
    ranked_df = with_ranks(counts_df, ["a", "b"])
    assert collect_sorted_rows(ranked_df) == [
        (None, 2, None, 1),
        (0, 2, 4, 1),
        (1, None, 2, None),
        (1, 1, 2, 3),
        (2**31 - 1, 0, 1, 4),
    ]
    assert len(collect_scans(ranked_df)) == 2


def test_log_matches_stored_rows_for_dirty_and_replayed_exports_with_broadcast_disabled(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(storage, "MAX_SLOTS", 3)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    start(warehouse)
    dirty_df = make_df(
        spark,
        FUNNEL,
        [
            *UPDATE_ROWS,
            *UPDATE_ROWS,
            lead(7, None),
            lead(8, ""),
            lead(9, " ", country=None),
        ],
    )
    for day in (1, 2, 2):
        apply_update(warehouse, dirty_df, date(2024, 4, day))
    lead_count = len(STORED_ROWS) + 2
    assert collect_sorted_rows(
        warehouse.read(UPDATE_LOG), "inserted", "replaced", "clean_rows"
    ) == [(0, 7, lead_count), (2, 5, lead_count)]
    assert_report_is_current(warehouse, lead_count)


@pytest.mark.parametrize("rows", [[], [lead(1, None)]])
def test_merge_without_valid_leads_is_noop(spark, warehouse, rows):
    touch_counts = []
    merge_exports(
        warehouse,
        make_df(spark, FUNNEL, rows),
        before_writing=lambda merge: touch_counts.append(merge.touches.count()),
    )
    assert touch_counts == [0] and warehouse.read(CURRENT_FUNNEL).isEmpty()
