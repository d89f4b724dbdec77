"""Split CSV files into records block by block, regardless of file size or compression.

A block may start inside a quoted field, so each line is evaluated for both initial quote states: ``opens`` means
it ends inside quotes when it starts outside, and ``stays`` means it does so when it starts inside. Only these
flags and the block sizes are shuffled to resolve the actual states. The files themselves are read once.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_prepend,
    col,
    collect_list,
    expr,
    ifnull,
    min_by,
    monotonically_increasing_id,
    octet_length,
    shiftleft,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from funnelmill.functions import csv_text
from funnelmill.sources.scratch import materialize

# Larger records are assumed to be caused by an unclosed quote.
MAX_RECORD_BYTES = 256 * 2**20

# Each range partition of files numbers its lines starting from a distinct multiple of 2**44.
_RANGE_BITS = 44

# Quote state is tracked within chunks of 2**12 lines, then propagated across chunks.
_STRETCH_BITS = 12


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read records from a file, directory or glob as ``file``, ``seq``, ``csv_header`` and ``csv_record``.

    ``seq`` orders records by path and then by position. An unclosed quote on a file's last line ends with
    that line. An unclosed quote that would consume further lines raises ``ValueError``.
    """
    line = col("value")
    lines_df = materialize(
        spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("read_order"),
            line.alias("csv_record"),
            csv_text.ends_inside_quotes(line, starts_inside=False).alias("opens"),
            csv_text.ends_inside_quotes(line, starts_inside=True).alias("stays"),
        )
    )
    blocks = materialize(_compute_block_offsets(lines_df))
    if blocks.filter("any_opens").isEmpty():
        records_df = _with_seq(lines_df, blocks)
    else:
        records_df = _merge_multiline_records(lines_df, blocks)
    return records_df.filter("seq > file_start").select(
        "file", "seq", "csv_header", "csv_record"
    )


def _compute_block_offsets(lines_df: DataFrame) -> DataFrame:
    """Return each block's offset (``shift``) from read order to ``seq``, and its file's first line and ``seq`` range."""
    blocks = lines_df.groupBy("file", "block").agg(
        expr("count(*) AS lines"),
        expr("min(read_order) AS first_read"),
        expr("min_by(csv_record, read_order) FILTER (WHERE block = 0) AS first_line"),
        expr("any(opens) AS any_opens"),
    )
    partitioned_df = blocks.repartitionByRange("file").withColumn(
        "range", spark_partition_id().cast("bigint")
    )
    running_total = F.sum("lines").over(
        Window.partitionBy("range").orderBy("file", "block")
    )
    offsets_df = partitioned_df.withColumn(
        "start", shiftleft("range", _RANGE_BITS) + running_total - col("lines")
    )
    return offsets_df.selectExpr(
        "file",
        "block",
        "any_opens",
        "start - first_read AS shift",
        "min(start) OVER (PARTITION BY range, file) AS file_start",
        "max(start + lines - 1) OVER (PARTITION BY range, file) AS file_end",
        "max(first_line) OVER (PARTITION BY range, file) AS csv_header",
    )


def _with_seq(lines_df: DataFrame, blocks: DataFrame) -> DataFrame:
    return lines_df.join(blocks, ["file", "block"]).withColumn(
        "seq", expr("read_order + shift")
    )


def _merge_multiline_records(lines_df: DataFrame, blocks: DataFrame) -> DataFrame:
    """Assign ``seq`` to each line and merge each multiline record or header into a single row."""
    numbered_df = _with_seq(lines_df, blocks)
    fragments_df = materialize(
        _find_multiline_records(numbered_df).selectExpr(
            "start", "explode(sequence(start, end)) AS seq"
        )
    )
    within_limit = (
        F.sum(octet_length("csv_record") + 1).over(Window.partitionBy("start"))
        <= MAX_RECORD_BYTES
    )
    sorted_lines = sort_array(
        collect_list(when(col("fits"), struct("seq", "csv_record")))
    )
    grouped = (
        numbered_df.join(fragments_df, "seq")
        .withColumn("fits", within_limit)
        .groupBy("start", "file", "file_start", "fits")
    )
    first_line = (min_by(name, "seq").alias(name) for name in ("block", "read_order"))
    merged_df = materialize(
        grouped.agg(
            array_join(sorted_lines["csv_record"], "\n").alias("csv_record"),
            *first_line,
        )
    )

    has_unclosed_quote = ~col("fits") | csv_text.ends_inside_quotes(
        col("csv_record"), starts_inside=False
    )
    if (
        malformed := merged_df.filter(has_unclosed_quote)
        .select("file", expr("start - file_start + 1 AS line"))
        .first()
    ):
        raise ValueError(
            f"A quote in line {malformed.line} of {malformed.file} is not closed."
        )
    headers_df = merged_df.filter("start = file_start").selectExpr(
        "file", "csv_record AS whole_header"
    )
    updated_blocks = blocks
    if not headers_df.isEmpty():
        full_header = ifnull("whole_header", "csv_header")
        updated_blocks = materialize(
            blocks.join(headers_df, "file", "left").withColumn(
                "csv_header", full_header
            )
        )
    columns = ["file", "file_start", "seq", "csv_header", "csv_record"]
    single_line_df = _with_seq(lines_df, updated_blocks).join(
        fragments_df, "seq", "anti"
    )
    return single_line_df.select(columns).union(
        _with_seq(merged_df.drop("file_start"), updated_blocks).select(columns)
    )


def _find_multiline_records(numbered_df: DataFrame) -> DataFrame:
    """Return the ``start`` and ``end`` of each multiline record. End of file always terminates a record."""
    flags = expr(
        "struct(seq, opens AND seq < file_end AS opens, stays AND seq < file_end AS stays)"
    )
    candidates_df = numbered_df.filter("opens OR NOT stays OR seq = file_end")
    chunks = candidates_df.groupBy(
        "file", shiftright("seq", _STRETCH_BITS).alias("stretch")
    )

    def find_transitions(starts_inside: int) -> Column:
        """Return the ``seq`` of each line in a chunk where the quote state changes."""
        return expr(
            f"""aggregate(flags, CAST(array() AS array<bigint>), (turns, line) ->
                if(if((size(turns) + {starts_inside}) % 2 = 1, NOT line.stays, line.opens),
                    array_append(turns, line.seq), turns))"""
        )

    transitions_df = chunks.agg(sort_array(collect_list(flags)).alias("flags")).select(
        "file",
        "stretch",
        find_transitions(0).alias("from_outside"),
        find_transitions(1).alias("from_inside"),
    )
    # A chunk that ends the same from both initial states resets the state. Each later odd transition count flips it.
    preceding = (
        Window.partitionBy("file")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_reset = expr("(size(from_outside) + size(from_inside)) % 2 = 1")
    counts_df = transitions_df.withColumn(
        "before", zeroifnull(F.sum(size("from_outside")).over(preceding))
    )
    count_since_reset = col("before") - zeroifnull(
        F.max(when(is_reset, col("before"))).over(preceding)
    )
    resolved_df = counts_df.withColumn("inside", count_since_reset % 2 == 1).selectExpr(
        "file", "stretch", "inside", "if(inside, from_inside, from_outside) AS turns"
    )
    with_prior_start = array_prepend("turns", F.max(array_max("turns")).over(preceding))
    bounds_df = resolved_df.select(
        when(col("inside"), with_prior_start).otherwise(col("turns")).alias("turns")
    )
    spans_sql = "transform(turns, (turn, n) -> if(n % 2 = 1, struct(turns[n - 1] AS start, turn AS end), NULL))"
    return bounds_df.selectExpr(f"inline(array_compact({spans_sql}))")
