"""Quarantine invalid funnel rows so that valid rows can be published instead of failing the run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, when

from funnelmill.functions.column_tests import is_unaccepted_value
from funnelmill.functions.parsing import is_non_empty, read_utc_time
from funnelmill.model import STRING, Field, Table
from funnelmill.operators.joins import broadcast_if_small
from funnelmill.operators.rows import flag_first_per_key
from funnelmill.plans.cleaning import deduplicate_by_id, with_declared_types
from funnelmill.rules import CORRECTED, GRADES
from funnelmill.session import run_concurrently
from funnelmill.sources.scratch import materialize, scratch_scope
from funnelmill.sources.warehouse import Warehouse
from funnelmill.tables import CLEAN_FUNNEL, RAW_FUNNEL, SEQ

QUARANTINE = Table(
    "clean",
    "funnel_quarantine",
    "The raw rows that were kept out of the clean funnel.",
    (
        SEQ,
        *RAW_FUNNEL.fields,
        Field("reason", STRING, "The first rule that the row breaks."),
    ),
)


def _row_rejection_reason() -> Column:
    """Return the name of the first row-level check that a raw row fails, or null if it passes them all."""
    return (
        when(isnull("email"), "null_email")
        .when(read_utc_time(col("last_touch_date")).isNull(), "bad_last_touch")
        .when(is_unaccepted_value(col("icp_score"), GRADES), "invalid_icp_score")
    )


def find_rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the ``seq`` and first rejection ``reason`` of each invalid row.

    Later rows with the same id count as duplicates even if the first occurrence is rejected.
    """
    id_reason = when(~is_non_empty(col("id")), "missing_id").when(
        ~col("is_first"), "duplicate_id"
    )
    flagged_df = flag_first_per_key(raw, "id", "seq", "is_first").select(
        "seq", id_reason.otherwise(_row_rejection_reason()).alias("reason")
    )
    return flagged_df.filter("reason IS NOT NULL")


@scratch_scope()
def clean_with_quarantine(warehouse: Warehouse, raw: DataFrame) -> None:
    """Overwrite the quarantine with rejected rows, and the clean funnel with valid rows cast to the declared types."""

    def write_rejected_rows() -> None:
        warehouse.reload(
            QUARANTINE,
            raw.join(broadcast_if_small(materialize(find_rejected_rows(raw))), "seq"),
        )

    def write_valid_rows() -> None:
        valid_df = deduplicate_by_id(raw, wide=True).filter(
            _row_rejection_reason().isNull()
        )
        warehouse.replace(
            CLEAN_FUNNEL, with_declared_types(valid_df, CLEAN_FUNNEL, CORRECTED)
        )

    run_concurrently(warehouse.spark, [write_rejected_rows, write_valid_rows])
