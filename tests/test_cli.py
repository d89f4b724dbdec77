"""Test the CLI commands that operate on a data directory."""

from funnelmill import cli, tables
from funnelmill.incremental.current import CURRENT_FUNNEL
from funnelmill.plans.replay import REPLAY_LOG
from tests.support import assert_matches_sql


def test_query_writes_result_to_output_path(spark, odd_dir, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        cli.main(
            ["query", "channel_transitions", "--data", odd_dir, "--output", output_path]
        )
        == 0
    )
    assert_matches_sql(spark.read.parquet(output_path), "channel_transitions", odd_dir)


def test_tables_are_created_and_empty_archive_replays_nothing(warehouse, empty_dir):
    assert cli.main(["create-tables", "--warehouse", warehouse.location]) == 0
    assert all(warehouse.exists(table) for table in tables.LAYER_TABLES)
    assert (
        cli.main(["replay", "--data", empty_dir, "--warehouse", warehouse.location])
        == 0
    )
    assert warehouse.read(REPLAY_LOG).isEmpty()


def test_merge_upserts_exports_into_current_funnel(warehouse, odd_dir):
    for name in ("funnel_raw", "funnel_updates"):
        assert (
            cli.main(
                [
                    "merge",
                    f"{odd_dir}/{name}.parquet",
                    "--warehouse",
                    warehouse.location,
                ]
            )
            == 0
        )
    assert_matches_sql(warehouse.published(CURRENT_FUNNEL), "current_funnel", odd_dir)


def test_backfill_after_refresh_leaves_report_unchanged(warehouse, odd_dir):
    path_args = ["--data", odd_dir, "--warehouse", warehouse.location]
    assert cli.main(["refresh", "--start", *path_args]) == 0
    assert cli.main(["backfill", "2024-01", *path_args]) == 0
    assert_matches_sql(
        warehouse.published(tables.DAILY_METRICS), "current_daily_metrics", odd_dir
    )
