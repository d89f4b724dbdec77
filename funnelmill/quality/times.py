"""Audit of which timestamps the fallback formats recover and which remain unparseable."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from funnelmill.functions.parsing import parse_formatted_timestamp, read_utc_time
from funnelmill.model import TIMESTAMP_NTZ
from funnelmill.rules import Rules
from funnelmill.tables import CLEAN_FUNNEL


def recovered_times(raw_df: DataFrame, clean_df: DataFrame, rules: Rules) -> DataFrame:
    """Return each non-ISO lead timestamp with its corresponding value in ``clean_df``.

    ``format_no`` is the 1-based index of the first match in ``rules.time_formats``, or null if none matches.
    """
    cols = [
        field.name
        for field in CLEAN_FUNNEL.fields
        if field.type == TIMESTAMP_NTZ and field.name in raw_df.columns
    ]
    raw_text = col("raw_text")
    unpivoted_df = raw_df.unpivot("seq", cols, "column_name", "raw_text")
    non_iso_df = unpivoted_df.filter(
        raw_text.isNotNull() & read_utc_time(raw_text).isNull()
    )

    def match_format(format_no: int, fmt: str) -> Column:
        return when(parse_formatted_timestamp(raw_text, fmt).isNotNull(), format_no)

    format_matches = (
        match_format(format_no, fmt)
        for format_no, fmt in enumerate(rules.time_formats, 1)
    )
    return non_iso_df.join(clean_df.select("seq", "id", *cols), "seq").select(
        "id",
        "column_name",
        raw_text,
        coalesce(*format_matches, lit(None).cast("int")).alias("format_no"),
        coalesce(*(when(col("column_name") == name, col(name)) for name in cols)).alias(
            "local_time"
        ),
    )
