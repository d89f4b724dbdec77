"""Compare the three reports with hand-calculated expected results."""

import csv
from dataclasses import replace
from datetime import date

import pytest

from funnelmill import CORRECTED, STANDARD
from funnelmill.plans import cleaning, daily_report, delivery, queries, rankings
from funnelmill.sources.datasets import FUNNEL, TARGETS
from funnelmill.tables import TOP_CAMPAIGNS
from tests.support import assert_same_rows, make_df, lead, collect_sorted_rows, target

LEADS = [
    lead(1, "a", "2024-02-01 12:00:00", email="p", converted_to_mql="1"),
    lead(2, "b", "2024-02-01 15:30:00", email="p"),
    lead(3, "a", "2024-02-02 12:00:00", converted_to_sal="1"),
    lead(4, None, "2024-02-02 13:00:00"),
    lead(5, "c", "2024-03-01 02:30:00"),
    lead(6, "d", "2024-03-01 03:00:00", converted_to_mql="1", converted_to_sal="1"),
]
GOALS = [
    target("LEAD", "870"),
    target("MQL", "87"),
    target("LEAD", "600", conta="South"),
]
FIRST = date(2024, 2, 1)
LAST = date(2024, 2, 29)
NEXT = date(2024, 3, 1)
PROGRESS_COLUMNS = (
    "data_referencia",
    "meta_leads_diaria",
    "meta_mql_diaria",
    "leads_mtd",
    "mqls_mtd",
    "leads_vs_meta_mtd_pct",
)


def build_daily_metrics(spark, rules):
    funnel_df = cleaning.clean_funnel(make_df(spark, FUNNEL, LEADS), rules)
    targets_df = daily_report.pivot_monthly_targets(
        cleaning.clean_targets(make_df(spark, TARGETS, GOALS), rules), rules
    )
    return daily_report.daily_metrics(funnel_df, targets_df, rules)


def test_daily_metrics_use_local_time_zone(spark):
    columns = "data_referencia", "leads", "emails_unicos", "ultimo_horario_conversao"
    assert collect_sorted_rows(
        build_daily_metrics(spark, CORRECTED),
        *columns,
        "taxa_lead_mql_pct",
        "taxa_mql_sal_pct"
    ) == [
        (FIRST, 2, 1, "12:30:00.000000", 0.5, 0.0),
        (LAST, 1, 1, "23:30:00.000000", 0.0, None),
        (NEXT, 1, 1, "00:00:00.000000", 1.0, 1.0),
    ]


def test_standard_report_duplicates_days_per_account_with_target(spark):
    expected = [
        (FIRST, 29.0, 2.9, 4, 2, 4 / 49),
        (FIRST, 20.0, 0.0, 4, 2, 4 / 49),
        (LAST, 29.0, 2.9, 6, 2, 6 / 98),
        (LAST, 20.0, 0.0, 6, 2, 6 / 98),
        (NEXT, 0.0, 0.0, 1, 1, None),
    ]
    assert_same_rows(
        build_daily_metrics(spark, STANDARD).select(*PROGRESS_COLUMNS), expected
    )


def test_corrected_report_prorates_account_target_over_all_days_of_month(spark):
    expected = [
        (FIRST, 30.0, 3.0, 2, 1, 2 / 30),
        (LAST, 30.0, 3.0, 3, 1, 3 / 870),
        (NEXT, 0.0, 0.0, 1, 1, None),
    ]
    assert_same_rows(
        build_daily_metrics(spark, CORRECTED).select(*PROGRESS_COLUMNS), expected
    )


@pytest.mark.parametrize(
    ("switches", "progress"),
    [
        ({}, 3 / 58),
        ({"true_month_length": True}, 3 / 60),
        ({"budget_idle_days": True}, 3 / 841),
    ],
)
def test_corrections_can_be_enabled_individually(spark, switches, progress):
    report_df = build_daily_metrics(
        spark, replace(STANDARD, match_targets_by_account=True, **switches)
    )
    assert dict(
        collect_sorted_rows(report_df, "data_referencia", "leads_vs_meta_mtd_pct")
    )[LAST] == pytest.approx(progress)


def test_missing_stage_is_zero_and_fully_unparseable_stage_is_null(spark):
    rows = [
        target("LEAD", "many"),
        target("LEAD", "10", perfil="B"),
        target("LEAD", "20", perfil="B"),
    ]
    rows.append(target("SAL", "5", canal_mkt="email"))
    pivoted_df = daily_report.pivot_monthly_targets(
        cleaning.clean_targets(make_df(spark, TARGETS, rows))
    )
    assert collect_sorted_rows(pivoted_df) == [
        ("North", "2024-02", "A", None, 0, 0),
        ("North", "2024-02", "B", 30, 0, 0),
    ]


def test_report_is_sorted_with_nulls_last(spark, odd_dir):
    rows = queries.daily_metrics_corrected(spark, odd_dir).collect()
    sort_keys = [tuple((value is None, value) for value in row[:3]) for row in rows]
    assert sort_keys == sorted(sort_keys)


def test_ranks_include_all_pairs_and_cutoff_ties_are_broken_by_name(spark):
    counts = [(name, "A", 9, 0, 0) for name in "fedcba"] + [
        ("z", "A", 10, 0, 0),
        ("small", "A", 4, 4, 0),
    ]
    schema = "campaign_last_touch string, icp_score string, leads bigint, mqls bigint, sals bigint"
    top_rows = rankings.top_campaigns(make_df(spark, schema, counts)).collect()
    ranks = [
        (row.campaign_last_touch, row.rank_leads, row.rank_mqls, row.rank_sals)
        for row in top_rows
    ]
    assert ranks == [("z", 1, 2, 1), *((name, 2, 2, 1) for name in "abcd")]


@pytest.mark.parametrize(
    ("rules", "expected"),
    [(STANDARD, [("None", 1), ("spring", 1)]), (CORRECTED, [("spring", 1)])],
)
def test_null_campaign_is_ranked_only_under_standard_rules(spark, rules, expected):
    rows = [
        lead(1, "a", None),
        lead(2, "b", campaign_last_touch=None),
        lead(3, "c", lead_type="hr"),
    ]
    raw_df = make_df(spark, FUNNEL, rows)
    assert (
        collect_sorted_rows(
            rankings.top_campaigns_of_lead_type(
                cleaning.clean_funnel(raw_df, rules), rules
            )
        )
        == expected
    )


def test_export_overwrites_previous_output_and_preserves_ranking_order(
    spark, tmp_path, odd_dir
):
    reports = delivery.build_reports(
        FUNNEL.read(spark, odd_dir), TARGETS.read(spark, odd_dir), CORRECTED
    )
    for _ in range(2):
        delivery.export_reports(spark, reports, str(tmp_path))
    for table, df in reports.items():
        assert_same_rows(delivery.read_exported_report(spark, str(tmp_path), table), df)
    [csv_path] = (tmp_path / TOP_CAMPAIGNS.name).glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        header, *records = csv.reader(csv_file)
    assert header == TOP_CAMPAIGNS.columns
    assert records == [list(map(str, row)) for row in reports[TOP_CAMPAIGNS].collect()]
