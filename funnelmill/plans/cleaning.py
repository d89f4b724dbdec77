"""Clean raw string tables by deduplicating rows and casting columns to the types in the table model."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ifnull, lit

from funnelmill import model
from funnelmill.functions.dates import to_instant, to_local_time
from funnelmill.functions.parsing import (
    read_date,
    read_flag,
    read_integer,
    read_utc_time,
)
from funnelmill.operators.columns import find_matching_columns, convert_existing_columns
from funnelmill.operators.inference import with_inferred_types
from funnelmill.operators.rows import drop_duplicate_rows, keep_first, drop_missing_keys
from funnelmill.rules import NULL_TEXT, STANDARD, Rules
from funnelmill.tables import CLEAN_FUNNEL, CLEAN_TARGETS

# Name patterns that identify timestamp and boolean columns when no table model is available.
TIMESTAMP_COLUMN_PATTERN = "created|date|timestamp"
FLAG_COLUMN_PATTERN = "^(converted_to_|is_)"


def with_declared_types(
    raw_df: DataFrame, table: model.Table, rules: Rules = STANDARD
) -> DataFrame:
    """Parse columns to the types declared in ``table``. Missing columns are skipped; undeclared ones pass through."""

    def parse_string(value: Column) -> Column:
        return value if rules.keep_nulls else ifnull(value, lit(NULL_TEXT))

    def parse_local_time(value: Column) -> Column:
        return to_local_time(read_utc_time(value, rules.time_formats), rules.time_zone)

    parsers = {
        model.STRING: parse_string,
        model.TIMESTAMP_NTZ: parse_local_time,
        model.DATE: partial(read_date, day_first=rules.day_first_dates),
        model.INTEGER: read_integer,
        model.BOOLEAN: partial(read_flag, strict=rules.strict_flags),
    }
    return convert_existing_columns(
        raw_df, {field.name: parsers[field.type] for field in table.fields}
    )


def deduplicate_by_id(
    raw_df: DataFrame, *group_cols: str, wide: bool = False
) -> DataFrame:
    """Keep the row with the lowest ``seq`` for each non-empty id within each ``group_cols`` group.

    A DataFrame without an ``id`` column is returned unchanged.
    For ``wide``, see :func:`keep_first`.
    """
    if "id" not in raw_df.columns:
        return raw_df
    return keep_first(
        drop_missing_keys(raw_df, "id"), [*group_cols, "id"], ["seq"], wide
    )


def clean_funnel(
    raw_df: DataFrame, rules: Rules = STANDARD, wide: bool = False
) -> DataFrame:
    """Return one typed row per conversion. Unparseable values become null and their rows are kept."""
    return with_declared_types(
        deduplicate_by_id(raw_df, wide=wide), CLEAN_FUNNEL, rules
    )


def clean_targets(raw_df: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Deduplicate and cast targets. Rows are compared as raw strings, so ``120`` and ``120.0`` are both kept."""
    return with_declared_types(
        drop_duplicate_rows(raw_df, ignoring=["seq"]), CLEAN_TARGETS, rules
    )


def clean_by_convention(raw_df: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Deduplicate any export by id and parse timestamps and flags by column name. Other columns stay strings."""
    flag_parsers = dict.fromkeys(
        find_matching_columns(raw_df, FLAG_COLUMN_PATTERN),
        partial(read_flag, strict=rules.strict_flags),
    )
    parse_time = partial(read_utc_time, formats=rules.time_formats)
    time_parsers = dict.fromkeys(
        find_matching_columns(raw_df, TIMESTAMP_COLUMN_PATTERN),
        lambda value: to_instant(parse_time(value)),
    )
    return convert_existing_columns(
        deduplicate_by_id(raw_df, wide=True), time_parsers | flag_parsers
    )


def clean_by_inference(raw_df: DataFrame) -> DataFrame:
    """Remove exact duplicates from an all-string table and cast columns that hold only numbers to numeric types."""
    return with_inferred_types(drop_duplicate_rows(raw_df, ignoring=["seq"]))
