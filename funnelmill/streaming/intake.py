"""Ingestion streams for landing, cleaning, feed monitoring and export validation."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, when
from pyspark.sql.streaming import StreamingQuery

from funnelmill.functions.column_tests import is_unaccepted_value
from funnelmill.functions.dates import start_of_hour
from funnelmill.functions.measures import pass_or_fail
from funnelmill.functions.parsing import is_non_empty
from funnelmill.incremental.current import CURRENT_FUNNEL, merge_exports
from funnelmill.model import BIGINT, TIMESTAMP_NTZ, STRING, Field, Partitioning, Table
from funnelmill.operators.rows import collect_distinct_periods, union_by_name
from funnelmill.plans.cleaning import with_declared_types
from funnelmill.plans.contract import lead_violation_conditions
from funnelmill.rules import CORRECTED, GRADES, STANDARD, Rules
from funnelmill.session import run_concurrently
from funnelmill.sources import csv_files
from funnelmill.sources.datasets import CSV_TEXT, FILE_NO
from funnelmill.sources.warehouse import Warehouse
from funnelmill.streaming.job import StreamJob
from funnelmill.streaming.ledger import LeadLedger, update_running_totals
from funnelmill.tables import BY_EXPORT, CLEAN_FUNNEL, EXPORT_DATE, RAW_FUNNEL, SEQ

log = logging.getLogger(__name__)

_BATCH_ID = Field("batch_id", BIGINT, "The batch of the stream that wrote the row.")
_BY_BATCH = Partitioning("batch", "batch_id", lambda batch_id: batch_id.cast("string"))

FUNNEL_FEED = Table(
    "raw",
    "funnel_feed",
    "Every accepted record of every export, as text.",
    (SEQ, EXPORT_DATE, FILE_NO, *RAW_FUNNEL.fields),
    bookkeeping=(_BATCH_ID,),
    partitioning=_BY_BATCH,
)

FUNNEL_FEED_REJECTS = Table(
    "raw",
    "funnel_feed_rejects",
    "The records that had more fields than their header.",
    (SEQ, EXPORT_DATE, FILE_NO, *CSV_TEXT),
    bookkeeping=(_BATCH_ID,),
    partitioning=_BY_BATCH,
)

HOURLY_INTAKE = Table(
    "delivery",
    "hourly_intake",
    "Raw rows by hour of last touch and account, repeats included.",
    (
        Field(
            "hour_start",
            TIMESTAMP_NTZ,
            "Local hour of the last touch; null if that is unreadable.",
        ),
        Field("account", STRING, "Business unit of the last touch."),
        Field("row_count", BIGINT, "All rows."),
        Field("missing_id_rows", BIGINT, "Rows with a null or empty id."),
        Field("invalid_grade_rows", BIGINT, "Rows with a grade other than A to D."),
        Field("mql_rows", BIGINT, "Rows that state an MQL."),
    ),
)

EXPORT_STATUS = Table(
    "clean",
    "export_status",
    "Each update export measured against the data contract.",
    (
        EXPORT_DATE,
        Field("row_count", BIGINT, "Rows that have arrived."),
        Field("leads", BIGINT, "Distinct ids among them."),
        Field("null_email_count", BIGINT, "Leads without an address."),
        Field(
            "null_last_touch_date_count", BIGINT, "Leads without a readable last touch."
        ),
        Field(
            "invalid_icp_score_count", BIGINT, "Leads with a grade other than A to D."
        ),
        Field(
            "validation_status",
            STRING,
            "PASS, or FAIL if a lead is faulty or there is none.",
        ),
    ),
)

RELEASED_LEADS = Table(
    "clean",
    "released_leads",
    "The leads of the update exports that pass the data contract.",
    (EXPORT_DATE, *CLEAN_FUNNEL.fields),
    bookkeeping=(SEQ,),
    partitioning=BY_EXPORT,
)


def land_records(
    warehouse: Warehouse, records_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append a stream of archived CSV records to ``FUNNEL_FEED`` or ``FUNNEL_FEED_REJECTS``, exactly once."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = batch_df.withColumn("batch_id", lit(batch_id))
        partition = str(batch_id)
        accepted_df = csv_files.parse_csv_columns(batch_df, RAW_FUNNEL.columns)
        rejected_df = batch_df.filter(csv_files.has_extra_fields())
        writes = [
            lambda: warehouse.rewrite_partitions(FUNNEL_FEED, [partition], accepted_df),
            lambda: warehouse.rewrite_partitions(
                FUNNEL_FEED_REJECTS, [partition], rejected_df
            ),
        ]
        run_concurrently(warehouse.spark, writes)
        if count := warehouse.read_partitions(FUNNEL_FEED_REJECTS, [partition]).count():
            log.warning(
                "Batch %d rejected %d records; see %s",
                batch_id,
                count,
                warehouse.name(FUNNEL_FEED_REJECTS),
            )

    warehouse.create(FUNNEL_FEED, FUNNEL_FEED_REJECTS)
    return StreamJob(warehouse, "land_records", interval).start(records_df, write_batch)


def merge_leads(
    warehouse: Warehouse,
    raw_df: DataFrame,
    feed_name: str,
    interval: str | None = None,
    rules: Rules = STANDARD,
) -> StreamingQuery:
    """Upsert each micro-batch of raw rows into the current funnel, keeping one row per id.

    ``feed_name`` distinguishes feeds within a warehouse, such as the full export and the updates.
    """
    job = StreamJob(warehouse, f"merge_{feed_name}", interval)
    warehouse.create(CURRENT_FUNNEL)
    return job.start(
        raw_df, lambda batch_df, _: merge_exports(warehouse, batch_df, rules)
    )


def start_hourly_intake_stream(
    warehouse: Warehouse, raw_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Keep ``HOURLY_INTAKE`` up to date. Spark's state store holds one row of counts per hour and account."""
    hour = start_of_hour(col("last_touch_date")).alias("hour_start")
    counts_df = (
        with_declared_types(raw_df, CLEAN_FUNNEL, CORRECTED)
        .groupBy(hour, col("account_last_touch").alias("account"))
        .agg(
            F.count("*").alias("row_count"),
            count_if(~is_non_empty(col("id"))).alias("missing_id_rows"),
            count_if(is_unaccepted_value(col("icp_score"), GRADES)).alias(
                "invalid_grade_rows"
            ),
            count_if("converted_to_mql").alias("mql_rows"),
        )
    )
    warehouse.create(HOURLY_INTAKE)
    job = StreamJob(warehouse, "hourly_intake", interval)
    return job.start(
        counts_df,
        lambda batch_df, _: warehouse.reload(HOURLY_INTAKE, batch_df),
        "complete",
    )


def gate_exports(
    warehouse: Warehouse, updates_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Record validation results in ``EXPORT_STATUS`` and sync ``RELEASED_LEADS`` with the passing exports.

    An export may span micro-batches, so a later row can cause it to be released or retracted.
    """
    job = StreamJob(warehouse, "gate_exports", interval)
    ledger = LeadLedger(job.folder("ledger"), CORRECTED, ("export_date",), BY_EXPORT)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        ledger_update = ledger.post(batch_df, batch_id)
        violations = lead_violation_conditions()
        sign = col("sign")
        violation_deltas = [
            when(condition, sign).alias(name) for name, condition in violations.items()
        ]
        delta_dfs = [
            batch_df.select("export_date", lit(1).alias("row_count")),
            ledger_update.changes.select(
                "export_date", sign.alias("leads"), *violation_deltas
            ),
        ]
        totals_df = update_running_totals(
            job.folder("totals"), union_by_name(delta_dfs), ["export_date"], batch_id
        )
        failed = (greatest(*violations) > 0) | (col("leads") == 0)
        changed_exports = collect_distinct_periods(
            ledger_update.changes, BY_EXPORT.name
        )
        valid_exports = collect_distinct_periods(
            totals_df.filter(~failed), BY_EXPORT.value()
        )
        released_df = ledger_update.leads.filter(
            col(BY_EXPORT.name).isin(set(changed_exports) & set(valid_exports))
        )
        warehouse.rewrite_partitions(RELEASED_LEADS, changed_exports, released_df)
        warehouse.reload(
            EXPORT_STATUS,
            totals_df.withColumn("validation_status", pass_or_fail(failed)),
        )

    warehouse.create(EXPORT_STATUS, RELEASED_LEADS)
    return job.start(updates_df, write_batch)
