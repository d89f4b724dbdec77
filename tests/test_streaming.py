"""Streaming results match batch results regardless of arrival order, micro-batch size and restarts."""

from datetime import date

import pytest

from funnelmill import CORRECTED
from funnelmill.incremental.current import BY_TOUCH_MONTH, CURRENT_FUNNEL
from funnelmill.sources.datasets import FUNNEL, FUNNEL_ARCHIVE, FUNNEL_UPDATES
from funnelmill.streaming import intake, reports
from funnelmill.streaming.job import StreamJob
from funnelmill.streaming.ledger import LeadLedger
from funnelmill.tables import DAILY_METRICS, TOP_CAMPAIGNS
from tests.support import add_file, create_data_dir, make_df, lead, collect_sorted_rows

STREAMS = {
    "raw-funnel": (FUNNEL_ARCHIVE, intake.FUNNEL_FEED, "csv_rows"),
    "clean-funnel": (FUNNEL, CURRENT_FUNNEL, "current_funnel"),
    "upsert-leads": (FUNNEL_UPDATES, CURRENT_FUNNEL, "current_funnel"),
    "hourly-intake": (FUNNEL, intake.HOURLY_INTAKE, "hourly_intake"),
    "contract-gate": (FUNNEL_UPDATES, intake.EXPORT_STATUS, "export_status"),
    "daily-metrics": (FUNNEL, DAILY_METRICS, "daily_metrics_corrected"),
    "top-campaigns": (FUNNEL, TOP_CAMPAIGNS, "top_campaigns_all"),
    "target-alerts": (FUNNEL, reports.TARGET_ALERTS, "targets_reached"),
    "contact-sessions": (FUNNEL, reports.CONTACT_SESSIONS, "contact_sessions"),
}


def fail_after_writing(monkeypatch):
    """Fail each micro-batch after its write completes, so that Spark replays it on restart."""
    original_start = StreamJob.start

    def start_with_failure(job, stream_df, write_batch, *options):
        def write_and_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise RuntimeError("stopped by the test")

        return original_start(job, stream_df, write_and_fail, *options)

    monkeypatch.setattr(StreamJob, "start", start_with_failure)


def test_ledger_retains_leads_across_compactions_and_replayed_batches(spark, tmp_path):
    ledger = LeadLedger(
        str(tmp_path), CORRECTED, partitioning=BY_TOUCH_MONTH, era_batches=2
    )
    for batch_id in (0, 1, 2, 2, 3, 4, 4):
        rows = [
            lead(10 - batch_id, "earlier"),
            lead(20 + batch_id, "later"),
            lead(30 + batch_id, f"new{batch_id}"),
        ]
        result = ledger.post(make_df(spark, FUNNEL, rows), batch_id)
        assert collect_sorted_rows(result.leads, "seq") == [
            (10 - batch_id,),
            (20,),
            *((30 + n,) for n in range(batch_id + 1)),
        ]
    assert collect_sorted_rows(result.changes, "seq", "sign") == [
        (6, 1),
        (7, -1),
        (34, 1),
    ]
    assert sorted(
        batch_dir.name for batch_dir in tmp_path.glob("0/added/batch_id=*")
    ) == ["batch_id=3", "batch_id=4"]


def test_late_arriving_first_row_releases_or_retracts_export(
    spark, warehouse, tmp_path
):
    def ingest_and_get_released_leads(*rows):
        add_file(tmp_path, FUNNEL_UPDATES, rows)
        intake.gate_exports(
            warehouse, FUNNEL_UPDATES.stream(spark, str(tmp_path))
        ).awaitTermination()
        return collect_sorted_rows(warehouse.read(intake.RELEASED_LEADS), "id", "seq")

    monday = {"export_date": date(2024, 4, 1)}
    tuesday = {"export_date": date(2024, 4, 2)}
    first_batch = [
        lead(5, "a", email=None, **monday),
        lead(6, "b", **monday),
        lead(7, "a", **tuesday),
    ]
    assert ingest_and_get_released_leads(*first_batch) == [("a", 7)]
    assert ingest_and_get_released_leads(
        lead(1, "a", **monday), lead(2, "a", "soon", **tuesday)
    ) == [("a", 1), ("b", 6)]


def test_running_stream_merges_and_splits_sessions(spark, warehouse, tmp_path):
    def ingest_and_get_session_sizes(*rows):
        add_file(
            tmp_path,
            FUNNEL,
            [
                lead(seq, lead_id, touched_at, email="p@example.test")
                for seq, lead_id, touched_at in rows
            ],
        )
        query.processAllAvailable()
        return collect_sorted_rows(warehouse.read(reports.CONTACT_SESSIONS), "leads")

    query = reports.start_contact_sessions_stream(
        warehouse, FUNNEL.stream(spark, create_data_dir(tmp_path)), "100 milliseconds"
    )
    try:
        assert ingest_and_get_session_sizes(
            (5, "a", "2024-01-29 12:00:00"), (6, "c", "2024-02-04 12:00:00")
        ) == [(1,), (1,)]
        assert ingest_and_get_session_sizes((7, "b", "2024-02-01 12:00:00")) == [(3,)]
        assert ingest_and_get_session_sizes((1, "b", "2024-02-01 12:00:00.000001")) == [
            (1,),
            (2,),
        ]
    finally:
        query.stop()
