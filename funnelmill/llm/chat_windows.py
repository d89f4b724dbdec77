"""Format conversations as training windows within a token budget, using only built-in Spark functions.

Prefix sums give each turn its token range in the conversation. These offsets first split the conversation into
bounded segments, so no single row or task holds an entire long conversation. Within a segment, each window starts
with the system turn and some recent history, then is greedily packed with whole turns.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_min,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    get,
    greatest,
    ifnull,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from funnelmill.llm.chat_template import TURN_END, escape, turn_header
from funnelmill.operators.joins import LARGE_GROUP_ROWS, broadcast_if_small
from funnelmill.operators.ordered import (
    with_chunked_preceding_sum,
    apply_by_group_size_materialized,
)

# Template overhead per turn: the role, the end marker and two newlines.
TEMPLATE_TOKENS = 4

# Segment size as a multiple of the token budget. Each segment starts a new window.
SEGMENT_BUDGETS = 32

_TURN_ORDER = ("unnumbered", "turn", "role", "text", "tokens")


def estimate_token_count(text: Column) -> Column:
    """Estimate tokens by counting words and other non-whitespace characters, when tokenizer counts are unavailable."""
    return regexp_count(text, lit(r"(?U)\w+|[^\w\s]"))


def build_chat_windows(
    turns: DataFrame,
    max_tokens: int = 512,
    history_tokens: int = 128,
    *,
    text_tokens: Column | None = None,
    large_group_rows: int = LARGE_GROUP_ROWS,
) -> DataFrame:
    """Pack rows of ``conv_id``, ``turn``, ``role`` and ``text`` into windows. Each turn is new in exactly one window.

    A window repeats the conversation's initial system turn and as many of the most recent turns as fit in
    ``history_tokens``. ``text_tokens`` gives each row's token count and defaults to :func:`estimate_token_count`.

    The result has ``conv_id``; ``token_offset`` and ``first_turn`` of the first new turn; the formatted ``text``;
    ``n_tokens``; ``repeated_turns``, the number of turns before the new ones; and ``loss_spans``, the zero-based
    ``start`` and ``length`` in code points of each new assistant text. Repeated turns are excluded from the loss.
    A turn that does not fit with the system turn is never truncated: it gets its own window, flagged ``over_budget``.

    A null role or text is treated as empty. Unnumbered turns sort last, ties are broken by role and text, and
    duplicate rows are kept as separate turns. Rows with a null ``conv_id`` are dropped and other columns are ignored.
    """
    if not 0 <= history_tokens < max_tokens:
        raise ValueError(
            "The history must be shorter than the budget, and not negative."
        )
    token_count = (
        estimate_token_count(col("text")) if text_tokens is None else text_tokens
    )
    turns_with_tokens = turns.filter(isnotnull("conv_id")).select(
        "conv_id",
        "turn",
        isnull("turn").alias("unnumbered"),
        ifnull("role", lit("")).alias("role"),
        ifnull("text", lit("")).alias("text"),
        (greatest(token_count, lit(0)).cast("bigint") + TEMPLATE_TOKENS).alias(
            "tokens"
        ),
    )
    segments = apply_by_group_size_materialized(
        turns_with_tokens,
        "conv_id",
        lambda small_groups: _split_into_segments(
            _with_offsets(small_groups), max_tokens, history_tokens
        ),
        lambda large_groups: _split_into_segments(
            _with_chunked_offsets(large_groups), max_tokens, history_tokens
        ),
        large_group_rows,
    )
    return _render_windows(
        _choose_windows(segments, max_tokens, history_tokens), max_tokens
    )


def _with_offsets(turns: DataFrame) -> DataFrame:
    """Add each turn's token offset as ``start`` and the conversation's token count as ``total``."""
    window = Window.partitionBy("conv_id").orderBy(*_TURN_ORDER)
    preceding, full = (
        window.rowsBetween(Window.unboundedPreceding, end)
        for end in (-1, Window.unboundedFollowing)
    )
    token_sum = F.sum("tokens")
    return turns.withColumns(
        {"start": zeroifnull(token_sum.over(preceding)), "total": token_sum.over(full)}
    )


def _with_chunked_offsets(turns: DataFrame) -> DataFrame:
    """Add the same columns as :func:`_with_offsets` for conversations too large for a single task."""
    totals = broadcast_if_small(
        turns.groupBy("conv_id").agg(F.sum("tokens").alias("total"))
    )
    return with_chunked_preceding_sum(
        turns, "conv_id", _TURN_ORDER, "start", col("tokens")
    ).join(totals, "conv_id")


def _split_into_segments(
    turns: DataFrame, max_tokens: int, history_tokens: int
) -> DataFrame:
    """Collect the ``turns`` that start in each segment, preceded by the system turn and candidate history turns."""
    segment_size = SEGMENT_BUDGETS * max_tokens
    start = col("start")
    is_system_prompt = (start == 0) & (col("role") == "system")
    max_offset = when(is_system_prompt, col("total")).otherwise(start + history_tokens)
    turn = struct(
        start,
        (start + col("tokens")).alias("end"),
        col("turn").alias("number"),
        is_system_prompt.alias("pinned"),
        (col("role") == "assistant").alias("target"),
        turn_header(col("role")).alias("header"),
        escape(col("text")).alias("body"),
    )
    segment_starts = sequence(
        start - start % segment_size, max_offset, lit(segment_size)
    )
    exploded = turns.select(
        "conv_id", turn.alias("turn"), explode(segment_starts).alias("segment_start")
    )
    return exploded.groupBy("conv_id", "segment_start").agg(
        sort_array(collect_list("turn")).alias("turns")
    )


def _choose_windows(
    segments: DataFrame, max_tokens: int, history_tokens: int
) -> DataFrame:
    """Split segments into windows, returning each window's ``turns`` and the ``token_offset`` of its first new turn."""
    turns = col("turns")
    boundaries = col("openings")
    system_tokens = when(turns[0]["pinned"], turns[0]["end"]).otherwise(0)
    available_tokens = max_tokens - system_tokens

    def assign_turn(acc: Column, turn: Column) -> Column:
        window_start = try_element_at(acc, lit(-1))["since"]
        extends_window = (turn["end"] - window_start <= available_tokens) | (
            turn["start"] == window_start
        )
        min_start = least(
            turn["start"],
            greatest(turn["start"] - history_tokens, turn["end"] - available_tokens),
        )
        history_start = array_min(
            F.filter(turns["start"], lambda start: start >= min_start)
        )
        boundary = struct(
            turn["start"].alias("new"),
            greatest(history_start, system_tokens).alias("since"),
        )
        return when(extends_window, acc).otherwise(array_append(acc, boundary))

    def build_window(boundary: Column, index: Column) -> Column:
        end = ifnull(get(boundaries, index + 1)["new"], element_at(turns, -1)["end"])
        window_turns = F.filter(
            turns,
            lambda turn: turn["pinned"]
            | turn["start"].between(boundary["since"], end - 1),
        )
        return struct(
            boundary["new"].alias("token_offset"), window_turns.alias("turns")
        )

    new_turns = F.filter(turns, lambda turn: turn["start"] >= col("segment_start"))
    initial = array().cast("array<struct<new: bigint, since: bigint>>")
    with_boundaries = segments.withColumn(
        "openings", aggregate(new_turns, initial, assign_turn)
    )
    return with_boundaries.select(
        "conv_id", inline(transform(boundaries, build_window))
    )


def _render_windows(windows: DataFrame, max_tokens: int) -> DataFrame:
    turns = col("turns")

    def accumulate_loss_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(turn["header"])
        length = F.length(turn["body"])
        appended = array_append(
            acc["spans"], struct(start.alias("start"), length.alias("length"))
        )
        spans = when(
            turn["target"] & (turn["start"] >= col("token_offset")), appended
        ).otherwise(acc["spans"])
        return struct(
            (start + length + len(TURN_END)).alias("length"), spans.alias("spans")
        )

    initial = struct(lit(0), array()).cast(
        "struct<length: int, spans: array<struct<start: int, length: int>>>"
    )
    formatted = transform(
        turns, lambda turn: concat(turn["header"], turn["body"], lit(TURN_END))
    )
    n_tokens = aggregate(
        turns,
        lit(0).cast("bigint"),
        lambda total, turn: total + turn["end"] - turn["start"],
    )
    n_repeated = size(F.filter(turns, lambda turn: turn["start"] < col("token_offset")))
    return windows.select(
        "conv_id",
        "token_offset",
        get(turns, n_repeated)["number"].alias("first_turn"),
        array_join(formatted, "").alias("text"),
        n_tokens.alias("n_tokens"),
        n_repeated.alias("repeated_turns"),
        aggregate(turns, initial, accumulate_loss_spans)["spans"].alias("loss_spans"),
        (n_tokens > max_tokens).alias("over_budget"),
    )
