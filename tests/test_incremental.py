"""Test merges, refreshes and backfills for idempotency, order independence and recovery from interruption."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from funnelmill import CORRECTED, Warehouse
from funnelmill.incremental import refresh
from funnelmill.incremental.current import (
    CURRENT_FUNNEL,
    get_latest_leads,
    merge_exports,
)
from funnelmill.plans.cleaning import clean_targets
from funnelmill.plans.daily_report import pivot_monthly_targets
from funnelmill.sources.datasets import FUNNEL, FUNNEL_UPDATES, TARGETS
from funnelmill.tables import DAILY_METRICS
from tests.support import (
    assert_matches_sql,
    list_data_files,
    make_df,
    lead,
    collect_sorted_rows,
    stopping,
    target,
)

FULL_EXPORT_ROWS = [
    lead(1, "old", "2023-12-05 12:00:00"),
    lead(2, "moves", "2024-01-05 12:00:00"),
    lead(3, "stays", "2024-02-20 12:00:00"),
    lead(4, "fades", "2024-02-21 12:00:00"),
]
UPDATE_ROWS = [
    lead(1, "moves", "2024-02-10 12:00:00", export_date=date(2024, 4, 2)),
    lead(2, "fades", None, export_date=date(2024, 4, 2)),
    lead(3, "new", "2024-04-01 12:00:00", export_date=date(2024, 4, 2)),
]


@pytest.fixture
def targets(spark):
    return pivot_monthly_targets(
        clean_targets(make_df(spark, TARGETS, [target("LEAD", "29")]), CORRECTED),
        CORRECTED,
    )


def read_month_to_date_leads(warehouse):
    return [
        (str(day), leads)
        for day, leads in collect_sorted_rows(
            warehouse.read(DAILY_METRICS), "data_referencia", "leads_mtd"
        )
    ]


def test_merge_is_order_independent_and_idempotent(spark, warehouse, odd_dir):
    updates_df = FUNNEL_UPDATES.read(spark, odd_dir)
    is_latest = col("export_date") == date(2024, 4, 9)
    for export_df in (
        updates_df.filter(is_latest),
        FUNNEL.read(spark, odd_dir),
        updates_df.filter(~is_latest),
        updates_df,
    ):
        merge_exports(warehouse, export_df)
    assert_matches_sql(warehouse.published(CURRENT_FUNNEL), "current_funnel", odd_dir)


@pytest.mark.parametrize(
    ("method", "on_call", "after"),
    [("_write", 1, True), ("_switch", 1, False), ("amend", 1, True)],
)
def test_interrupted_merge_completes_on_retry(spark, warehouse, method, on_call, after):
    merge_exports(warehouse, make_df(spark, FUNNEL, FULL_EXPORT_ROWS))
    unaffected_files = list_data_files(warehouse, CURRENT_FUNNEL, "2023-12")
    with stopping(Warehouse, method, on_call, after):
        merge_exports(warehouse, make_df(spark, FUNNEL_UPDATES, UPDATE_ROWS))
    merge_exports(warehouse, make_df(spark, FUNNEL_UPDATES, UPDATE_ROWS))
    assert collect_sorted_rows(warehouse.read(CURRENT_FUNNEL), "id", "touch_month") == [
        ("fades", "undated"),
        ("moves", "2024-02"),
        ("new", "2024-04"),
        ("old", "2023-12"),
        ("stays", "2024-02"),
    ]
    assert list_data_files(warehouse, CURRENT_FUNNEL, "2023-12") == unaffected_files


def test_merge_write_amplification_is_bounded(spark, warehouse):
    merge_exports(
        warehouse,
        make_df(
            spark,
            FUNNEL,
            FULL_EXPORT_ROWS + [lead(seq, f"id{seq}") for seq in range(10, 1000)],
        ),
    )
    existing_files = set(Path(warehouse.location).rglob("*.parquet"))
    merge_exports(warehouse, make_df(spark, FUNNEL_UPDATES, UPDATE_ROWS))
    new_files = set(Path(warehouse.location).rglob("*.parquet")) - existing_files
    assert (
        len(UPDATE_ROWS)
        <= sum(pq.read_metadata(file).num_rows for file in new_files)
        <= 2 * len(UPDATE_ROWS)
    )


def test_refresh_rewrites_only_affected_partitions_and_recovers_from_interruption(
    spark, warehouse, targets
):
    refresh.initialize_report(
        warehouse, make_df(spark, FUNNEL, FULL_EXPORT_ROWS), targets
    )
    unaffected_files = list_data_files(warehouse, DAILY_METRICS, "2023-12")
    updates_df = make_df(spark, FUNNEL_UPDATES, UPDATE_ROWS)
    with stopping(Warehouse, "amend"):
        refresh.refresh_report(warehouse, updates_df, targets)
    for _ in range(2):
        refresh.refresh_report(warehouse, updates_df, targets)
        assert read_month_to_date_leads(warehouse) == [
            ("2023-12-05", 1),
            ("2024-02-10", 1),
            ("2024-02-20", 2),
            ("2024-04-01", 1),
        ]
    assert list_data_files(warehouse, DAILY_METRICS, "2023-12") == unaffected_files


def test_refresh_raises_for_uninitialized_report(spark, warehouse, targets):
    with pytest.raises(ValueError, match="has to be started"):
        refresh.refresh_report(
            warehouse, make_df(spark, FUNNEL_UPDATES, UPDATE_ROWS), targets
        )


def test_backfill_can_empty_its_partition_without_affecting_others(
    spark, warehouse, targets
):
    refresh.initialize_report(
        warehouse, make_df(spark, FUNNEL, FULL_EXPORT_ROWS), targets
    )
    leads_df = get_latest_leads(
        make_df(spark, FUNNEL_UPDATES, FULL_EXPORT_ROWS + UPDATE_ROWS), CORRECTED
    )
    for _ in range(2):
        refresh.backfill_month(warehouse, "2024-01", leads_df, targets)
        assert read_month_to_date_leads(warehouse) == [
            ("2023-12-05", 1),
            ("2024-02-20", 1),
            ("2024-02-21", 2),
        ]
    with pytest.raises(ValueError, match="yyyy-MM"):
        refresh.backfill_month(warehouse, "../2024-1", leads_df, targets)
