"""Reports updated incrementally from a stream of raw funnel rows.

Each stores only the columns it needs in a ledger, and recomputes only the results affected by a micro-batch.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence, to_date, trunc
from pyspark.sql.streaming import StreamingQuery

from funnelmill.analytics.contacts import SESSION_GAP_HOURS, contact_sessions
from funnelmill.analytics.leads import (
    SLICE_COLUMNS,
    add_lead_columns,
    filter_dated_leads,
)
from funnelmill.analytics.targets import targets_reached
from funnelmill.functions.dates import month_of
from funnelmill.incremental.current import BY_TOUCH_MONTH
from funnelmill.incremental.refresh import restate_days
from funnelmill.model import BIGINT, TIMESTAMP_NTZ, STRING, Field, Partitioning, Table
from funnelmill.operators.joins import broadcast_if_small
from funnelmill.operators.rows import collect_distinct_periods
from funnelmill.plans import daily_report, rankings
from funnelmill.rules import CORRECTED, STANDARD, Rules
from funnelmill.sources.merge import restate_rows
from funnelmill.sources.scratch import materialize, scratch_scope
from funnelmill.sources.warehouse import Warehouse
from funnelmill.streaming.job import StreamJob
from funnelmill.streaming.ledger import LeadLedger, LedgerUpdate, update_running_totals
from funnelmill.tables import DAILY_METRICS, TOP_CAMPAIGNS

TARGET_ALERTS = Table(
    "delivery",
    "target_alerts",
    "The monthly targets that have been reached, and the moment at which each was.",
    (
        Field("mes_ano", STRING, "Month, as yyyy-MM."),
        Field("account", STRING, "Business unit."),
        Field("channel", STRING, "Marketing channel."),
        Field("icp_score", STRING, "Ideal-customer-profile grade."),
        Field("stage", STRING, "LEAD, MQL or SAL."),
        Field("target", BIGINT, "Count to reach."),
        Field("actual", BIGINT, "Count so far."),
        Field("reached_by", STRING, "Id of the lead that reached the target."),
        Field("reached_at", TIMESTAMP_NTZ, "Last touch of that lead."),
    ),
    partitioning=Partitioning("alert_month", "reached_at"),
    key=(*SLICE_COLUMNS, "stage"),
)

CONTACT_SESSIONS = Table(
    "delivery",
    "contact_sessions",
    "Each person's bursts of conversions, open ones included.",
    (
        Field("contact", STRING, "Lower-cased address of the person."),
        Field("session_start", TIMESTAMP_NTZ, "Earliest last touch of the session."),
        Field("session_end", TIMESTAMP_NTZ, "Latest last touch of the session."),
        Field("leads", BIGINT, "Leads in the session."),
        Field("mqls", BIGINT, "MQLs among them."),
    ),
    partitioning=Partitioning("end_month", "session_end"),
    key=("contact", "session_start"),
)


def start_daily_metrics_stream(
    warehouse: Warehouse,
    raw_df: DataFrame,
    monthly_targets: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Start the corrected daily report stream. Each micro-batch recomputes the days with changed leads."""
    job = StreamJob(warehouse, "daily_metrics", interval)
    ledger = LeadLedger(job.folder("ledger"), CORRECTED, partitioning=BY_TOUCH_MONTH)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        update = ledger.post(batch_df, batch_id)
        if batch_id == 0:
            warehouse.reload(
                DAILY_METRICS,
                daily_report.daily_metrics(update.leads, monthly_targets, CORRECTED),
            )
        else:
            restate_days(warehouse, update.changes, update.leads, monthly_targets)

    warehouse.create(DAILY_METRICS)
    return job.start(raw_df.select("seq", *daily_report.FUNNEL_COLUMNS), write_batch)


def start_top_campaigns_stream(
    warehouse: Warehouse,
    raw_df: DataFrame,
    interval: str | None = None,
    rules: Rules = STANDARD,
) -> StreamingQuery:
    """Start a stream that updates the campaign ranking from running totals for all campaign and grade pairs."""
    job = StreamJob(warehouse, "top_campaigns", interval)
    ledger = LeadLedger(job.folder("ledger"), rules)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes = ledger.post(batch_df, batch_id).changes.dropna(
            subset=rankings.CAMPAIGN
        )
        deltas = changes.selectExpr(
            *rankings.PAIR,
            "sign AS leads",
            "sign * int(converted_to_mql) AS mqls",
            "sign * int(converted_to_sal) AS sals",
        )
        counts = update_running_totals(
            job.folder("totals"), deltas, rankings.PAIR, batch_id
        ).filter("leads > 0")
        warehouse.reload(TOP_CAMPAIGNS, rankings.top_campaigns(counts, rules))

    warehouse.create(TOP_CAMPAIGNS)
    return job.start(
        raw_df.select(
            "seq", "id", *rankings.PAIR, "converted_to_mql", "converted_to_sal"
        ),
        write_batch,
    )


def start_target_alerts_stream(
    warehouse: Warehouse,
    raw_df: DataFrame,
    slice_targets: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Start the ``TARGET_ALERTS`` stream. Late-arriving rows may update or retract an alert."""
    job = StreamJob(warehouse, "target_alerts", interval)
    ledger = LeadLedger(job.folder("ledger"), CORRECTED, partitioning=BY_TOUCH_MONTH)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        update = ledger.post(batch_df, batch_id)
        if batch_id == 0:
            warehouse.reload(
                TARGET_ALERTS,
                targets_reached(add_lead_columns(update.leads), slice_targets),
            )
        else:
            _recompute_alerts(warehouse, update, slice_targets)

    warehouse.create(TARGET_ALERTS)
    slice_columns = (
        "last_touch_date",
        "account_last_touch",
        "channel_last_touch",
        "icp_score",
    )
    return job.start(
        raw_df.select(
            "seq", "id", *slice_columns, "converted_to_mql", "converted_to_sal"
        ),
        write_batch,
    )


def start_contact_sessions_stream(
    warehouse: Warehouse, raw_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start the ``CONTACT_SESSIONS`` stream. A late row may merge two sessions, or split one by replacing a lead."""
    job = StreamJob(warehouse, "contact_sessions", interval)
    ledger = LeadLedger(job.folder("ledger"), CORRECTED, partitioning=BY_TOUCH_MONTH)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        update = ledger.post(batch_df, batch_id)
        if batch_id == 0:
            warehouse.reload(
                CONTACT_SESSIONS, contact_sessions(add_lead_columns(update.leads))
            )
        else:
            _recompute_sessions(warehouse, update)

    warehouse.create(CONTACT_SESSIONS)
    return job.start(
        raw_df.select("seq", "id", "email", "last_touch_date", "converted_to_mql"),
        write_batch,
    )


@scratch_scope()
def _recompute_alerts(
    warehouse: Warehouse, posting: LedgerUpdate, slice_targets: DataFrame
) -> None:
    """Recompute alerts for the slices with changed leads."""
    slices = materialize(
        filter_dated_leads(add_lead_columns(posting.changes))
        .select(*SLICE_COLUMNS)
        .dropna()
        .distinct()
    )
    leads_in_months = posting.leads.filter(
        col(BY_TOUCH_MONTH.name).isin(collect_distinct_periods(slices, "mes_ano"))
    )
    changed_slices = broadcast_if_small(slices)
    alerts = targets_reached(
        filter_dated_leads(add_lead_columns(leads_in_months)).join(
            changed_slices, list(SLICE_COLUMNS), "semi"
        ),
        slice_targets,
    )
    restate_rows(
        warehouse,
        TARGET_ALERTS,
        warehouse.locate(TARGET_ALERTS).join(
            changed_slices, list(SLICE_COLUMNS), "semi"
        ),
        alerts,
    )


@scratch_scope()
def _recompute_sessions(warehouse: Warehouse, posting: LedgerUpdate) -> None:
    """Recompute sessions within the session gap of a contact's changes, reading leads only for the months spanned."""
    gap = lit(timedelta(hours=SESSION_GAP_HOURS))
    since = col("since")
    until = col("until")

    def compute_contact_ranges(intervals: DataFrame) -> DataFrame:
        ranges = intervals.toDF("contact", "since", "until")
        return materialize(
            ranges.groupBy("contact").agg(
                F.min(since).alias("since"), F.max(until).alias("until")
            )
        )

    changed_ranges = compute_contact_ranges(
        filter_dated_leads(add_lead_columns(posting.changes), "contact").select(
            "contact", "last_touch_date", "last_touch_date"
        )
    )
    min_end_month, max_start = changed_ranges.agg(
        month_of(F.min(since) - gap), (F.max(until) + gap).cast("string")
    ).first()
    if min_end_month is None:
        return
    start = col("session_start")
    end = col("session_end")
    candidate_sessions = warehouse.locate(CONTACT_SESSIONS).filter(
        (col("end_month") >= min_end_month) & (start <= max_start)
    )
    within_gap = (end >= since - gap) & (start <= until + gap)
    stale_sessions = materialize(
        candidate_sessions.join(broadcast_if_small(changed_ranges), "contact").filter(
            within_gap
        )
    )

    affected_ranges = compute_contact_ranges(
        changed_ranges.union(stale_sessions.select("contact", start, end))
    )
    month_starts = sequence(
        trunc(to_date(since), "month"), to_date(until), expr("INTERVAL 1 MONTH")
    )
    months = collect_distinct_periods(
        affected_ranges.select(explode(month_starts).alias("day")), month_of(col("day"))
    )
    leads_in_months = add_lead_columns(
        posting.leads.filter(col(BY_TOUCH_MONTH.name).isin(months))
    )
    leads = leads_in_months.join(broadcast_if_small(affected_ranges), "contact").filter(
        col("last_touch_date").between(since, until)
    )
    restate_rows(warehouse, CONTACT_SESSIONS, stale_sessions, contact_sessions(leads))
