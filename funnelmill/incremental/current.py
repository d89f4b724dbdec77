"""Maintain the current funnel, which holds the latest exported row for each id.

An export is a set of raw rows with the same ``export_date``. Rows where that column is missing or null
belong to the initial full load, which is treated as the oldest export.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    count,
    count_if,
    desc_nulls_last,
    explode,
    isnull,
    lit,
    struct,
)

from funnelmill.model import Partitioning, Table
from funnelmill.operators import joins
from funnelmill.operators.rows import keep_first, drop_missing_keys
from funnelmill.plans.cleaning import with_declared_types
from funnelmill.rules import STANDARD, Rules
from funnelmill.sources.scratch import materialize, scratch_scope
from funnelmill.sources.warehouse import Warehouse
from funnelmill.tables import CLEAN_FUNNEL, EXPORT_DATE, SEQ

BY_TOUCH_MONTH = Partitioning("touch_month", "last_touch_date")

CURRENT_FUNNEL = Table(
    "clean",
    "current_funnel",
    "The clean funnel, kept up to date by merging exports instead of reloading them.",
    (*CLEAN_FUNNEL.fields, EXPORT_DATE),
    bookkeeping=(SEQ,),
    partitioning=BY_TOUCH_MONTH,
    key=("id",),
)

_SUPERSEDES_STORED_ROW = """
    stored IS NULL
    OR export_date IS NOT NULL AND (stored.export_date IS NULL OR export_date > stored.export_date)
    OR export_date <=> stored.export_date AND seq < stored.seq
"""


@dataclass(frozen=True)
class PendingMerge:
    """A merge that has been computed but not yet written.

    Attributes:
        touches: The ``last_touch_date`` of every upserted or superseded row.
        result: The target table after the merge.
        kept: The existing rows that remain unchanged.
        changes: The ``recalled`` columns of upserted rows (``sign`` 1) and superseded rows (``sign`` -1).
        new_ids: The number of incoming ids not yet in the table.
        known_ids: The number of incoming ids already in the table, whether or not their rows are updated.
    """

    touches: DataFrame
    result: DataFrame
    kept: DataFrame
    changes: DataFrame
    new_ids: int
    known_ids: int


def get_latest_rows(exports: DataFrame, wide: bool = False) -> DataFrame:
    """Deduplicate raw rows by id, keeping the latest ``export_date`` and breaking ties by lowest ``seq``.

    For ``wide``, see :func:`keep_first`.
    """
    if "export_date" not in exports.columns:
        exports = exports.withColumn("export_date", lit(None).cast("date"))
    return keep_first(
        drop_missing_keys(exports, "id"),
        ["id"],
        [desc_nulls_last("export_date"), "seq"],
        wide,
    )


def get_latest_leads(
    exports: DataFrame, rules: Rules = STANDARD, wide: bool = False
) -> DataFrame:
    """Return the result of :func:`get_latest_rows` converted to the clean funnel's column types."""
    return with_declared_types(get_latest_rows(exports, wide), CLEAN_FUNNEL, rules)


@scratch_scope()
def merge_exports(
    warehouse: Warehouse,
    exports: DataFrame,
    rules: Rules = STANDARD,
    table: Table = CURRENT_FUNNEL,
    before_writing: Callable[[PendingMerge], None] | None = None,
    recalled: Sequence[str] = (),
) -> None:
    """Upsert raw ``exports`` into ``table``, inserting new ids and replacing superseded rows.

    A row is only replaced by one with higher precedence, so exports can be merged in any order or batching, and
    an interrupted merge can be rerun to completion. The ``before_writing`` callback lets a derived table be
    updated first, so that a rerun also repairs it. Only key columns and the ``recalled`` columns
    are read from the table, and only the upserted rows and the keys of superseded rows are written.
    """
    warehouse.create(table)
    target_df = warehouse.locate(table)
    if not before_writing and target_df.isEmpty():
        warehouse.append(table, get_latest_leads(exports, rules, wide=True))
        return

    source_df = table.conform(get_latest_leads(exports, rules))
    id_bytes = joins.measured_bytes(exports.select("id"))
    matched_df = joins.filter_by_keys(target_df, exports.select("id"), "semi", id_bytes)
    target_cols = dict.fromkeys(
        ["id", "export_date", "seq", "last_touch_date", "slot", *recalled]
    )
    joined_df = source_df.join(
        matched_df.select("id", struct(*target_cols).alias("stored")), "id", "left"
    )
    observation = Observation()
    count_exprs = (
        count_if(isnull("stored")).alias("new"),
        count("stored").alias("known"),
    )
    upserts_df = materialize(
        joined_df.observe(observation, *count_exprs) if before_writing else joined_df
    ).filter(_SUPERSEDES_STORED_ROW)
    added_df = upserts_df.drop("stored")
    superseded_df = upserts_df.filter("stored IS NOT NULL").select("stored.*")
    if before_writing:
        # Superseded ids are a subset of the source ids, so measure them only if those are too large to broadcast.
        size_bound = id_bytes if id_bytes <= joins.MAX_BROADCAST_BYTES else None
        unchanged_df = joins.filter_by_keys(
            target_df, superseded_df.select("id"), "anti", size_bound
        ).drop("slot")
        changes_df = _build_signed_changes(
            upserts_df, [name for name in target_cols if name != "slot"]
        )
        touch_dates_df = changes_df.select("last_touch_date")
        before_writing(
            PendingMerge(
                touch_dates_df,
                unchanged_df.unionByName(added_df),
                unchanged_df,
                changes_df,
                observation.get["new"],
                observation.get["known"],
            )
        )
    warehouse.amend(table, added_df, superseded_df)


def _build_signed_changes(upserts_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Emit each upserted row with ``sign`` 1 and the ``stored`` row it supersedes with -1, in a single pass."""
    signed_df = upserts_df.withColumn("sign", explode(lit([1, -1]))).filter(
        "sign = 1 OR stored IS NOT NULL"
    )
    return signed_df.selectExpr(
        *(f"if(sign = 1, `{name}`, stored.`{name}`) AS `{name}`" for name in names),
        "sign",
    )
