r"""Chat template for formatting conversation turns and parsing them back.

A turn is formatted as ``<|role|>``, a newline, the text, ``</s>`` and a newline. Control strings in a role or text
are escaped by inserting a backslash after the first character, even if backslashes are already there: ``</s>``
becomes ``<\/s>``. This prevents turn injection, is always reversible, and leaves ordinary text unchanged.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    substring,
    transform,
    zip_with,
)

ROLE_START = "<|"
ROLE_END = "|>\n"
TURN_END = "</s>\n"

# Template delimiters, plus the special tokens of common tokenizers.
CONTROL_STRINGS = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")

_CONTROL_START_PATTERN = "|".join(
    rf"{re.escape(text[0])}(?=\\*{re.escape(text[1:])})" for text in CONTROL_STRINGS
)
_TURN_PATTERN = (
    f"(?s){re.escape(ROLE_START)}(.*?){re.escape(ROLE_END)}(.*?){re.escape(TURN_END)}"
)


def escape(text: Column) -> Column:
    """Escape all control strings in ``text``."""
    return regexp_replace(text, f"({_CONTROL_START_PATTERN})", r"$1\\")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape` to restore the original text."""
    return regexp_replace(text, rf"({_CONTROL_START_PATTERN})\\", "$1")


def turn_header(role: Column) -> Column:
    """Build the role header that precedes a turn's text."""
    return concat(lit(ROLE_START), escape(role), lit(ROLE_END))


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of turns, each with its unescaped ``role`` and ``text``."""
    roles, texts = (
        regexp_extract_all(formatted, lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    return zip_with(
        roles,
        texts,
        lambda role, text: struct(
            unescape(role).alias("role"), unescape(text).alias("text")
        ),
    )


def extract_spans(formatted: Column, spans: Column) -> Column:
    """Extract the unescaped text of each span, given its zero-based ``start`` and ``length`` in code points."""
    return transform(
        spans,
        lambda span: unescape(substring(formatted, span["start"] + 1, span["length"])),
    )
