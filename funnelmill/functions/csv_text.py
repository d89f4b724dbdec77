"""Column expressions for parsing CSV text whose header varies between files.

Spark's CSV source applies one schema to every file by position, which misaligns columns when the files
of an export order them differently. These expressions resolve each record against its own header instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    length,
    lit,
    ltrim,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    replace,
    split,
    substring,
    transform,
    when,
)

# Null markers written by spreadsheets and data tools. They are matched exactly.
MISSING_VALUE_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# A quote opens a quoted field only at the start of a field. Possessive quantifiers keep matching time
# linear and stack usage constant, regardless of field length.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_AND_COMMA_PATTERN = rf'((?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+),'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:{_FIELD_AND_COMMA_PATTERN})*+"{_QUOTED_CONTENT_PATTERN}\z'
)

_BYTE_ORDER_MARK = "\ufeff"


def ends_inside_quotes(line: Column, *, starts_inside: bool) -> Column:
    """Return whether a line ends inside a quoted field."""
    text = concat(lit('"'), line) if starts_inside else line
    return when(
        line.contains('"'), regexp_like(text, lit(_UNCLOSED_QUOTE_PATTERN))
    ).otherwise(starts_inside)


def strip_byte_order_mark(header: Column) -> Column:
    """Remove any leading byte order mark (BOM) from a header line."""
    return ltrim(header, lit(_BYTE_ORDER_MARK))


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return when(line.endswith("\r"), substring(line, 1, length(line) - 1)).otherwise(
        line
    )


def _terminate_record(record: Column) -> Column:
    """Append a trailing comma to a record, first closing any unterminated quoted field."""
    return concat(
        record,
        when(ends_inside_quotes(record, starts_inside=False), '",').otherwise(","),
    )


def _unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes, keeping any text after the closing quote."""
    content, suffix = (
        regexp_extract(field, rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"(.*)', group)
        for group in (1, 2)
    )
    return when(
        field.startswith('"'), concat(replace(content, lit('""'), lit('"')), suffix)
    ).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line into an array of unquoted fields, preserving trailing empty fields."""
    text = strip_carriage_return(line)
    fields = regexp_extract_all(_terminate_record(text), lit(_FIELD_AND_COMMA_PATTERN))
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(text, ",")
    )


def count_character(text: Column, character: str) -> Column:
    """Count the occurrences of an ASCII character."""
    return octet_length(text) - octet_length(replace(text, lit(character)))


def count_fields(record: Column) -> Column:
    """Count the fields that :func:`split_fields` would return, without building them."""
    quote_aware_count = regexp_count(
        _terminate_record(record), lit(_FIELD_AND_COMMA_PATTERN)
    )
    return when(record.contains('"'), quote_aware_count).otherwise(
        count_character(record, ",") + 1
    )


def field_positions(header_names: Column, column_names: Sequence[str]) -> Column:
    """Return the zero-based header index of each name in ``column_names``, or -1 if it is missing."""
    return transform(
        lit(list(column_names)),
        lambda name: array_position(header_names, name).cast("int") - 1,
    )


def null_if_missing(field: Column) -> Column:
    """Replace missing-value tokens with null."""
    return when(~field.isin(*MISSING_VALUE_TOKENS), field)
