"""Apply right-to-erasure requests to the daily job's tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, get

from funnelmill import tables
from funnelmill.functions.csv_text import field_positions, split_fields
from funnelmill.functions.parsing import read_contact
from funnelmill.operators import joins
from funnelmill.operators.bitmaps import BITMAP_BYTES, with_keys, without_keys
from funnelmill.plans.cleaning import clean_funnel
from funnelmill.plans.delivery import is_clean_funnel_current, rebuild_from_raw
from funnelmill.plans.landing import audit_table
from funnelmill.quality.quarantine import QUARANTINE
from funnelmill.rules import CORRECTED
from funnelmill.session import run_concurrently
from funnelmill.sources.csv_files import header_names
from funnelmill.sources.scratch import materialize, scratch_scope
from funnelmill.sources.warehouse import Warehouse

ERASURE_TABLES = (tables.RAW_FUNNEL, tables.CLEAN_FUNNEL, *tables.REPORTS)

_AUDIT_TABLE = audit_table(tables.RAW_FUNNEL)


@scratch_scope()
def erase(warehouse: Warehouse, addresses: DataFrame) -> None:
    """Delete the contacts in the ``email`` column from the raw funnel and quarantine, and rebuild downstream tables.

    A row is deleted if its address is listed, ignoring case and surrounding spaces, or if it shares a non-blank id
    with such a row. The reports are rebuilt under the corrected rules, and the files of earlier table versions
    are emptied. An interrupted run can be rerun to completion. The remaining rows are cleaned again only
    if the clean funnel is stale or was built with different rules.

    A rejected CSV record is deleted if it has a matching id, or a listed address in any field, since its fields may
    be misaligned. Tables maintained by merges and streaming jobs are not searched.
    """
    contact_col = read_contact("email").alias("contact")
    contacts_df = materialize(addresses.select(contact_col).dropna().distinct())
    keys_df = warehouse.read(tables.RAW_FUNNEL).select("seq", "id", contact_col)
    matched_df = materialize(with_keys(keys_df, contacts_df).drop("contact"))
    ids_df = matched_df.filter("trim(id) != ''").select("id").distinct()
    missing_id_df = matched_df.filter("id IS NULL OR trim(id) = ''")
    erased_keys_df = materialize(
        missing_id_df.select("seq").union(with_keys(keys_df, ids_df).select("seq"))
    )
    can_broadcast = joins.measured_bytes(erased_keys_df) <= BITMAP_BYTES
    is_clean_current = is_clean_funnel_current(warehouse, CORRECTED)

    # Rewrite the raw funnel last, because a rerun needs it to identify the rows to erase.
    existing_tables = [
        table
        for table in (_AUDIT_TABLE, QUARANTINE, tables.RAW_FUNNEL)
        if warehouse.exists(table)
    ]
    for table in existing_tables:
        df = warehouse.read(table)
        remaining_df = (
            _erase_audit_records(df, contacts_df, ids_df)
            if table == _AUDIT_TABLE
            else without_keys(df, erased_keys_df, can_broadcast)
        )
        warehouse.replace(table, remaining_df)
    rebuild_from_raw(
        warehouse,
        CORRECTED,
        (
            _get_remaining_leads(warehouse, erased_keys_df, can_broadcast)
            if is_clean_current
            else None
        ),
    )
    run_concurrently(
        warehouse.spark,
        [
            partial(warehouse.blank_free_slots, table)
            for table in {*existing_tables, *ERASURE_TABLES}
        ],
    )


def _get_remaining_leads(
    warehouse: Warehouse, erased_keys_df: DataFrame, few: bool
) -> DataFrame:
    """Derive the remaining leads from the existing clean funnel after rows are erased from the raw funnel.

    All rows of an id are erased together, unless the id consists of spaces. In that case its next row replaces the
    erased one. There is only one such id per length, so these ids can be broadcast.
    """
    raw_df = warehouse.read(tables.RAW_FUNNEL)
    clean_df = warehouse.read(tables.CLEAN_FUNNEL)
    # The prefix predicate can be pushed down to skip Parquet pages; the trim predicate cannot.
    blank_id_df = clean_df.filter("startswith(id, ' ') AND trim(id) = ''")
    replacements_df = with_keys(
        raw_df, with_keys(blank_id_df, erased_keys_df, few).select("id"), few=True
    )
    return without_keys(clean_df, erased_keys_df, few).unionByName(
        clean_funnel(replacements_df, CORRECTED)
    )


def _erase_audit_records(
    audit_df: DataFrame, contacts_df: DataFrame, ids: DataFrame
) -> DataFrame:
    """Filter rejected records that contain any of the given contacts or ids out of the load audit."""
    join_keys = ["file", "csv_header", "rejected_record"]
    fields = split_fields(col("rejected_record"))
    with_id_df = audit_df.withColumn(
        "id", get(fields, field_positions(header_names(), ["id"])[0])
    )
    exploded_df = audit_df.withColumn("field", explode(fields)).withColumn(
        "contact", read_contact("field")
    )
    matched_df = (
        with_keys(with_id_df, ids)
        .select(join_keys)
        .union(with_keys(exploded_df, contacts_df).select(join_keys))
    )
    return audit_df.join(matched_df, join_keys, "anti")
