"""Both rankings share one funnel scan, and statistics for all tables are computed in one aggregation."""

import pytest

from funnelmill import CORRECTED, STANDARD, tables
from funnelmill.incremental.queries import query_warehouse_by_name
from funnelmill.plans import rankings
from funnelmill.plans.delivery import (
    publish_reports,
    build_rankings,
    store_clean_funnel,
)
from funnelmill.sources.datasets import FUNNEL
from tests.scans import scans_by_table
from tests.support import (
    assert_same_rows,
    create_data_dir,
    make_df,
    lead,
    collect_sorted_rows,
)

EDGE_CASE_LEADS = [
    *(lead(seq, key) for seq, key in enumerate(["a", "a", " ", "", None])),
    lead(5, "b", lead_type=None, converted_to_mql="1"),
    lead(6, "c", lead_type="hr", campaign_last_touch="autumn"),
    lead(7, "d", campaign_last_touch=None),
    lead(8, "e", icp_score=None, converted_to_sal=None),
]


@pytest.mark.parametrize("rules", [STANDARD, CORRECTED], ids=["standard", "corrected"])
def test_rankings_share_one_scan_and_match_standalone_queries(spark, warehouse, rules):
    warehouse.replace(tables.RAW_FUNNEL, make_df(spark, FUNNEL, EDGE_CASE_LEADS))
    store_clean_funnel(warehouse, rules)
    funnel_df = warehouse.read(tables.CLEAN_FUNNEL)
    with scans_by_table() as scans:
        publish_reports(warehouse, build_rankings(funnel_df, rules), rules)
    assert (
        sum(
            "/clean_funnel/" in scan.paths
            for table_scans in scans.values()
            for scan in table_scans
        )
        == 1
    )
    assert_same_rows(
        warehouse.read(tables.TOP_CAMPAIGNS),
        rankings.top_campaigns(rankings.campaign_counts(funnel_df)),
    )
    assert_same_rows(
        warehouse.read(tables.TOP_HR_CAMPAIGNS),
        rankings.top_campaigns_of_lead_type(funnel_df),
    )


def test_stats_separate_tables_with_same_name_and_omit_empty_tables(spark, tmp_path):
    data_dir = create_data_dir(
        tmp_path,
        funnel_raw=[lead(1, "a", None, lead_type=None), lead(2, "a"), lead(3, None)],
    )
    stats_df = query_warehouse_by_name(
        spark, data_dir, table_names={"funnel_raw": "funnel", "clean_funnel": "funnel"}
    )
    assert collect_sorted_rows(stats_df.filter("run_no = 1").drop("run_no")) == [
        ("funnel", None, 1, None),
        ("funnel", None, 3, None),
        ("top_campaigns_all", None, 1, 1),
    ]
