"""Sketch estimates match the exact results within their documented error bounds."""

from collections import Counter

import pytest

from funnelmill.analytics import queries, sketches
from tests.brute_force import table
from tests.support import collect_sorted_rows


@pytest.fixture(params=["large_sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_unique_email_estimates(spark, data_dir):
    leads = table("dated_leads", data_dir).dropna(subset=["campaign", "email"])
    emails_by_group = {}
    for campaign, month, email in zip(leads.campaign, leads.mes_ano, leads.email):
        subgroups = (
            ("campaign_month", campaign, month),
            ("campaign", campaign, None),
            ("month", None, month),
        )
        for group in (*subgroups, ("total", None, None)):
            emails_by_group.setdefault(group, []).append(email)

    estimates = collect_sorted_rows(queries.approx_unique_emails(spark, data_dir))
    assert {row[:3]: row[3] for row in estimates} == {
        group: len(emails) for group, emails in emails_by_group.items()
    }
    errors = [
        (abs(row[4] - (exact_count := len(set(emails_by_group[row[:3]])))), exact_count)
        for row in estimates
    ]
    assert all(error <= max(0.05 * exact_count, 2) for error, exact_count in errors)


def test_stage_velocity_estimates(spark, data_dir):
    durations = table("stage_waits", data_dir)
    hours_by_group = {}
    for step, campaign, hours in zip(
        durations.step, durations.campaign, durations.hours
    ):
        hours_by_group.setdefault((step, campaign), []).append(hours)

    estimates = collect_sorted_rows(queries.approx_stage_velocity(spark, data_dir))
    assert {row[:2]: row[2] for row in estimates} == {
        group: len(hours) for group, hours in hours_by_group.items()
    }
    for step, campaign, count, *quantiles in estimates:
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                sum(hours <= estimate for hours in hours_by_group[step, campaign])
                >= (probability - 0.005) * count
            )
            assert (
                sum(hours < estimate for hours in hours_by_group[step, campaign])
                <= (probability + 0.005) * count
            )


def test_heavy_hitter_estimates(spark, data_dir):
    raw = table("raw_rows", data_dir)
    exact_counts = Counter(
        (column, value)
        for column in sketches.HEAVY_HITTER_COLUMNS
        for value in raw[column].dropna()
    )
    estimates = collect_sorted_rows(queries.approx_heavy_keys(spark, data_dir))
    assert {row[:2] for row in estimates} >= {
        key for key, count in exact_counts.items() if count >= 0.002 * len(raw)
    }
    for column, value, estimate, total in estimates:
        assert total == len(raw)
        assert exact_counts[column, value] >= 0.001 * total
        assert abs(estimate - exact_counts[column, value]) <= 0.001 * total


def test_finds_heavy_hitters_after_merging_many_full_sketches(spark):
    value_expr = "CASE WHEN id % 500 = 0 THEN 'spread' WHEN id < 1300 THEN '' WHEN id % 3 > 0 THEN string(id) END AS value"
    raw_df = spark.range(600_000, numPartitions=12).selectExpr(value_expr)
    estimates = dict(
        collect_sorted_rows(
            sketches.find_heavy_hitters(raw_df, ["value"]), "key_value", "rows_estimate"
        )
    )
    assert estimates == pytest.approx({"spread": 1200, "": 1297}, abs=600)
