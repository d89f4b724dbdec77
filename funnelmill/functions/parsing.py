"""Parse timestamps, dates, numbers and booleans from exported text.

Each value is parsed independently, surrounding spaces are ignored and unparseable text yields null.
Spark's casts are more lenient than the export format (they accept ``2024`` as a date and ``1e3`` as a
number), so a regex validates the format first and the cast only rejects out-of-range values.

The expressions are deliberately short. Spark generates one method for all columns of a row, and the
JVM does not JIT-compile methods larger than 8,000 bytes.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    lower,
    nullif,
    regexp_like,
    regexp_replace,
    rtrim,
    substring,
    substring_index,
    to_date,
    trim,
    when,
)

# Supported input formats.
TIMESTAMP_PATTERN = (
    r"(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?)?"
)
SLASHED_DATE_PATTERN = r"(\d\d?)/(\d\d?)/((?!0000)\d{4})"
NUMBER_PATTERN = r"[+-]?\d+(?:\.\d+)?"
INTEGER_PATTERN = r"[+-]?\d+(?:\.0+)?"
TRUE = rf"(?=.*[1-9]){NUMBER_PATTERN}|(?i:true)"
FALSE_PATTERN = r"[+-]?0+(?:\.0+)?|(?i:false)"

_TIME_FIELD_PATTERN = re.compile("yyyy|MM|dd|HH|mm|ss")


def matches_pattern(text: Column, pattern: str) -> Column:
    """Return whether the entire text matches ``pattern``, ignoring surrounding spaces."""
    return regexp_like(text, lit(rf"\A *(?:{pattern}) *\z"))


def read_utc_time(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse an ISO timestamp as a UTC ``timestamp_ntz``. The offset defaults to UTC and the time to midnight.

    Other text falls back to the first matching format in ``formats``; see :func:`parse_formatted_timestamp`.
    """
    naive_ts = when(matches_pattern(text, TIMESTAMP_PATTERN), text).try_cast(
        "timestamp_ntz"
    )
    has_offset = regexp_like(text, lit(r"\A *+.{19,26}[+-]"))
    offset = when(has_offset, substring(rtrim(text), -6, 6)).try_cast(
        "interval hour to minute"
    )
    utc_ts = naive_ts - coalesce(offset, expr("INTERVAL '00:00' HOUR TO MINUTE"))
    return (
        coalesce(utc_ts, *(parse_formatted_timestamp(text, fmt) for fmt in formats))
        if formats
        else utc_ts
    )


def parse_formatted_timestamp(text: Column, fmt: str) -> Column:
    """Parse a timestamp using a format with ``yyyy``, ``MM``, ``dd`` and optionally ``HH``, ``mm`` and ``ss``.

    Each pattern letter matches one digit. All other characters in the format are matched literally.
    """
    fields = _TIME_FIELD_PATTERN.findall(fmt)
    if len(set(fields)) < len(fields) or not {"yyyy", "MM", "dd"} <= set(fields):
        raise ValueError(
            f"A time format needs yyyy, MM and dd, and no field twice, unlike {fmt!r}."
        )
    pattern = _TIME_FIELD_PATTERN.sub(
        lambda match: rf"(\d{{{len(match[0])}}})", re.escape(fmt)
    )
    group_refs = {field: f"${index}" for index, field in enumerate(fields, 1)}
    replacement = _TIME_FIELD_PATTERN.sub(
        lambda match: group_refs.get(match[0], "00"), "yyyy-MM-dd HH:mm:ss"
    )
    iso_text = regexp_replace(text, rf"\A *{pattern} *\z", replacement)
    return when(
        matches_pattern(text, pattern) & ~iso_text.startswith("0000"), iso_text
    ).try_cast("timestamp_ntz")


def read_date(text: Column, *, day_first: bool) -> Column:
    """Parse a date from an ISO timestamp, ignoring its offset, or from slash-separated text such as ``1/11/2023``."""
    iso_text = regexp_replace(
        text, rf"\A *{SLASHED_DATE_PATTERN}", "$3-$2-$1" if day_first else "$3-$1-$2"
    )
    return when(
        matches_pattern(text, f"{TIMESTAMP_PATTERN}|{SLASHED_DATE_PATTERN}"),
        to_date(iso_text.try_cast("timestamp_ntz")),
    )


def read_integer(text: Column) -> Column:
    """Parse a 32-bit integer: ``7.0`` yields 7 and ``7.5`` yields null."""
    return when(
        matches_pattern(text, INTEGER_PATTERN),
        substring_index(text, ".", 1).try_cast("int"),
    )


def read_flag(text: Column, *, strict: bool) -> Column:
    """Parse a boolean case-insensitively: true for a non-zero number or ``true``, false for zero or ``false``.

    Any other value, including null, is false if ``strict`` and true otherwise.
    """
    if strict:
        return coalesce(matches_pattern(text, TRUE), lit(False))
    return coalesce(~matches_pattern(text, FALSE_PATTERN), lit(True))


def is_valid_boolean(text: Column) -> Column:
    """Return whether the text is a recognized boolean, for which strict and lenient parsing agree."""
    return matches_pattern(text, f"{FALSE_PATTERN}|{TRUE}")


def is_non_empty(text: Column) -> Column:
    """Return whether the text is neither null nor empty. Whitespace counts as non-empty."""
    return text.isNotNull() & (text != "")


def read_contact(email: Column | str) -> Column:
    """Normalize an email address to a trimmed, lowercase contact key, or null if it is blank."""
    return nullif(lower(trim(email)), lit(""))
