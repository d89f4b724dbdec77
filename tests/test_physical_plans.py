"""Tests for physical plan properties that affect scalability."""

import re

import pytest

from funnelmill.analytics import queries as analytics
from funnelmill.incremental import queries as incremental
from funnelmill.operators.joins import broadcast_if_small
from funnelmill.plans import daily_report
from funnelmill.plans import queries as plans
from funnelmill.quality import queries as quality
from funnelmill.rules import CORRECTED
from funnelmill.sources import scratch
from funnelmill.sources.datasets import FUNNEL
from funnelmill.streaming.ledger import LeadLedger
from tests.support import make_df, lead, spark_settings


@pytest.fixture
def plan(spark, capsys):
    def explain(df):
        with spark_settings(spark, {"spark.sql.maxMetadataStringLength": 5000}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def stored_plans(plan, monkeypatch):
    """Capture the physical plan of every materialized intermediate result."""
    captured, original_store = [], scratch._store
    monkeypatch.setattr(
        scratch,
        "_store",
        lambda df, path: captured.append(plan(df)) or original_store(df, path),
    )
    return captured


def test_ingestion_scans_files_once_and_avoids_single_partition(
    spark, odd_dir, stored_plans
):
    plans.load_raw_funnel(spark, odd_dir)
    [scan_plan] = [
        plan_text for plan_text in stored_plans if "FileScan text" in plan_text
    ]
    assert "Exchange" not in scan_plan
    assert not re.search("SinglePartition|Cartesian|NestedLoop", "".join(stored_plans))


def test_later_batch_does_not_shuffle_history_with_broadcast_disabled(
    spark, tmp_path, stored_plans
):
    ledger = LeadLedger(str(tmp_path), CORRECTED)
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        for batch_id in range(2):
            ledger.post(
                make_df(spark, FUNNEL, [lead(batch_id, "a")]).select("seq", "id"),
                batch_id,
            )
    [lookup_plan] = [plan_text for plan_text in stored_plans if "/index" in plan_text]
    assert "Bucketed: true" in lookup_plan
    assert lookup_plan.count("Exchange") == 1


def test_daily_report_uses_one_pruned_scan_and_partially_deduplicates_before_shuffle(
    spark, odd_dir, plan
):
    plan_text = plan(
        daily_report.daily_metrics(
            plans.cleaned_funnel(spark, odd_dir), plans.pivoted_targets(spark, odd_dir)
        )
    )
    [read_schema] = re.findall(r"funnel_raw.*ReadSchema: struct<(.*)>", plan_text)
    assert set(re.findall(r"(\w+):", read_schema)) == {
        "seq",
        *daily_report.FUNNEL_COLUMNS,
    }
    assert re.search(r"PushedFilters: \[IsNotNull\(id\)", plan_text)
    assert re.search(r"WindowGroupLimit .* Partial", plan_text)
    assert len(re.findall(r"Window \[sum", plan_text)) == 1


@pytest.mark.parametrize(
    "query",
    [
        plans.campaign_ranks,
        plans.daily_aggregates,
        incremental.diff_funnel_exports,
        incremental.late_arrival_report,
        quality.contract_violations_by_source,
        quality.duplicate_id_conflicts,
        quality.funnel_column_profile,
        quality.reconcile_layers,
        analytics.campaign_audience_overlap,
        analytics.campaign_mql_lift,
        analytics.contact_profiles,
        analytics.daily_target_pacing,
        analytics.funnel_rollup,
        analytics.multi_touch_attribution,
        analytics.stage_velocity,
        analytics.top_campaigns_per_account_month,
        analytics.unique_emails_to_date,
    ],
    ids=lambda query: query.__name__,
)
def test_no_single_partition_cross_join_or_python_udf(spark, odd_dir, plan, query):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Python|InPandas",
        plan(query(spark, odd_dir)),
    )


def test_keys_are_broadcast_only_within_size_limit(spark, plan):
    keys_df = spark.range(1000)
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert "Broadcast" in plan(keys_df.join(broadcast_if_small(keys_df), "id"))
        assert "Broadcast" not in plan(
            keys_df.join(broadcast_if_small(keys_df, max_bytes=1000), "id")
        )
