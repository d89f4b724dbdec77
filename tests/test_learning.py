"""Each model outperforms a simple baseline on held-out data and handles edge-case and empty input."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, to_date

from funnelmill.analytics.leads import read_leads
from funnelmill.learning import classifiers, forecast, queries
from funnelmill.rules import GRADES
from tests.brute_force import table
from tests.support import assert_same_rows, create_data_dir, lead, collect_sorted_rows

CUTOFF = queries.DEFAULT_CUTOFF


def area_under_curve(labels, scores):
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def test_propensity_outperforms_grade_baseline(spark, sample_dir):
    leads = table("dated_leads", sample_dir).fillna({"icp_score": "missing"})
    train = leads[leads.day < CUTOFF]
    holdout = leads[leads.day >= CUTOFF]
    baseline_scores = holdout.icp_score.map(train.groupby("icp_score").is_mql.mean())
    scored = queries.mql_propensity(spark, sample_dir).toPandas()
    assert dict(zip(scored.id, scored.is_mql)) == dict(zip(holdout.id, holdout.is_mql))
    assert area_under_curve(scored.is_mql, scored.score) > area_under_curve(
        holdout.is_mql, baseline_scores
    )
    assert ((scored.score - scored.is_mql) ** 2).mean() < (
        (train.is_mql.mean() - holdout.is_mql) ** 2
    ).mean()


def test_grade_model_outperforms_majority_class_baseline(spark, sample_dir):
    leads = table("leads", sample_dir)
    train_mask = leads.icp_score.isin(GRADES) & (leads.last_touch_date < str(CUTOFF))
    predictions = queries.icp_grade_model(spark, sample_dir).toPandas()
    assert sorted(predictions.id) == sorted(leads.id[~train_mask])
    assert predictions.predicted_grade.isin(GRADES).all()
    labeled = predictions.dropna()
    majority_grade = leads.icp_score[train_mask].mode()[0]
    assert (labeled.predicted_grade == labeled.known_grade).mean() > (
        labeled.known_grade == majority_grade
    ).mean()


def test_holdout_labels_do_not_leak_into_scores(spark, odd_dir):
    leads = read_leads(spark, odd_dir)
    is_holdout = to_date("last_touch_date") >= CUTOFF
    flipped_df = leads.withColumn(
        "converted_to_mql", col("converted_to_mql") != is_holdout
    )
    scores = dict(
        collect_sorted_rows(
            classifiers.score_mql_propensity(leads, CUTOFF), "id", "score"
        )
    )
    flipped_scores = dict(
        collect_sorted_rows(
            classifiers.score_mql_propensity(flipped_df, CUTOFF), "id", "score"
        )
    )
    assert scores and all(0 <= score <= 1 for score in scores.values())
    assert scores == pytest.approx(flipped_scores, abs=1e-4)


@pytest.mark.parametrize(("flag", "grade"), [("0", "A"), ("1", "B"), ("1", "D")])
def test_classifiers_handle_single_training_lead(spark, tmp_path, flag, grade):
    null_fields = dict.fromkeys(
        ["email", "icp_score", "country", "campaign_last_touch"]
    )
    rows = [
        lead(1, "old", converted_to_mql=flag, icp_score=grade),
        lead(2, "new", "2024-03-05", **null_fields),
    ]
    data_dir = create_data_dir(tmp_path, funnel_raw=rows)
    assert collect_sorted_rows(queries.mql_propensity(spark, data_dir)) == [
        ("new", False, float(flag))
    ]
    assert collect_sorted_rows(queries.icp_grade_model(spark, data_dir)) == [
        ("new", None, grade)
    ]


def test_forecast_outperforms_trailing_mean_baseline(spark, sample_dir):
    leads = table("dated_leads", sample_dir).fillna(
        {"account": "missing", "icp_score": "missing"}
    )
    means = (
        leads[leads.day.between(date(2024, 2, 2), date(2024, 2, 29))]
        .groupby(list(forecast.SERIES_KEYS))
        .size()
        / 28
    )
    result = (
        queries.daily_leads_forecast(spark, sample_dir).toPandas().fillna("missing")
    )
    baseline = means[list(zip(result.account, result.icp_score))].to_numpy()
    assert len(result) == 31 * len(means)
    daily_counts = leads.groupby([*forecast.SERIES_KEYS, "day"]).size()
    assert list(result.actual_leads) == [
        daily_counts.get(row[:3], 0) for row in result.itertuples(index=False)
    ]
    assert (result.forecast_leads - result.actual_leads).abs().sum() < (
        baseline - result.actual_leads
    ).abs().sum()


def test_forecast_captures_weekly_seasonality_and_ignores_spike(spark, tmp_path):
    mondays = [f"2024-02-{day:02d} 12:00:00" for day in (5, 12, 19, 26)]
    timestamps = (
        mondays * 2 + ["2024-02-14 12:00:00"] * 50 + ["soon", None, "1970-01-01"]
    )
    rows = [
        lead(seq, str(seq), touched_at, account_last_touch=None)
        for seq, touched_at in enumerate(timestamps)
    ]
    result = queries.daily_leads_forecast(
        spark, create_data_dir(tmp_path, funnel_raw=rows)
    )
    assert collect_sorted_rows(result) == [
        (None, "A", date(2024, 3, day), 0, 2.0 * (day % 7 == 4)) for day in range(1, 32)
    ]


def test_forecast_uses_only_data_before_cutoff(spark, sample_dir):
    leads = read_leads(spark, sample_dir)
    history_df = leads.where(to_date("last_touch_date") < CUTOFF)
    with_future_df, without_future_df = (
        forecast.forecast_daily_leads(df, CUTOFF) for df in (leads, history_df)
    )
    assert_same_rows(
        with_future_df.drop("actual_leads"), without_future_df.drop("actual_leads")
    )


def test_campaigns_are_assigned_to_nearest_centroid(spark, sample_dir):
    result = (
        queries.campaign_segments(spark, sample_dir)
        .toPandas()
        .set_index("campaign")
        .sort_index()
    )
    leads = table("leads", sample_dir)
    groups = leads.assign(
        **{grade: leads.icp_score == grade for grade in GRADES}
    ).groupby("campaign")
    features = groups[[*GRADES, "is_mql"]].mean()[groups.size() >= 10]
    assert list(result.index) == list(features.index)
    assert result.loc[:, "share_a":"mql_rate"].to_numpy() == pytest.approx(
        features.to_numpy()
    )
    centroids = features.groupby(result.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    nearest = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).argmin(axis=1)
    assert list(nearest) == list(result.segment)


def test_campaigns_with_same_grade_distribution_share_segment(spark, tmp_path):
    grades_by_campaign = {
        "a1": "A" * 10,
        "a2": "A" * 20,
        "d1": "D" * 10,
        "d2": "D" * 12,
        "odd": "E" * 10,
        "tiny": "B" * 9,
    }
    pairs = [
        (campaign, grade)
        for campaign, grades in grades_by_campaign.items()
        for grade in grades
    ]
    rows = [
        lead(seq, str(seq), campaign_last_touch=name, icp_score=grade)
        for seq, (name, grade) in enumerate(pairs)
    ]
    result = queries.campaign_segments(
        spark, create_data_dir(tmp_path, funnel_raw=rows)
    ).toPandas()
    assert sorted(result.groupby("segment").campaign.agg(sorted)) == [
        ["a1", "a2"],
        ["d1", "d2"],
        ["odd"],
    ]


def test_fit_raises_on_non_convergence(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(classifiers, "MAX_ITERATIONS", 2)
    with pytest.raises(RuntimeError, match="did not converge"):
        queries.mql_propensity(spark, odd_dir)


def test_forecast_uses_full_history(spark, sample_dir):
    leads = read_leads(spark, sample_dir)
    recent_df = leads.where(to_date("last_touch_date") >= date(2023, 11, 1))
    full, truncated = (
        collect_sorted_rows(forecast.forecast_daily_leads(df, CUTOFF), "forecast_leads")
        for df in (leads, recent_df)
    )
    assert not np.allclose(full, truncated, rtol=1e-7)
