"""Queries that run the corpus operators with production settings on the tables in a data directory.

The tables are ``documents``, ``labels``, ``benchmark``, ``pages``, ``embeddings`` and ``conversations``.
"""

from collections.abc import Hashable, Mapping
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count_if,
    crc32,
    length,
    lit,
    sha2,
    sort_array,
    struct,
    transform,
)

from funnelmill.llm.chat_template import extract_spans, parse_turns
from funnelmill.llm.decontamination import flag_contaminated
from funnelmill.llm.line_chunks import remove_repeated_chunks
from funnelmill.llm.mixing import (
    assign_sampling_rates,
    allocate_token_budget,
    token_totals,
)
from funnelmill.llm.near_duplicates import find_near_duplicate_groups
from funnelmill.llm.quality import QualityModel, train_quality_model
from funnelmill.llm.sharding import assign_shards, build_lookup_table
from funnelmill.llm.similar_vectors import find_similar_vector_groups
from funnelmill.llm.url_filter import ALLOW, BLOCK, UrlRule, apply_url_rules
from funnelmill.llm.words import word_count
from funnelmill.operators.joins import broadcast_if_small, join_null_safe
from funnelmill.sources.scratch import materialize

URL_RULES = (
    UrlRule.site(ALLOW, "com", "/"),
    UrlRule.site(BLOCK, "example.com", "/en/"),
    UrlRule.site(ALLOW, "www.example.com", "/en/"),
    UrlRule.site(BLOCK, "net", "/es/"),
    UrlRule.site(BLOCK, "net", "/fr/"),
)

MIN_QUALITY = 0.7

# Weights are assigned round-robin to sources sorted by name. The total budget is 1.5 times the corpus size.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SIZE = 1.5
MAX_COPIES = 2

SHARDS = range(64)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.85 on five-word shingles."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"), 0.85)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict and the matching URL rule."""
    verdicts_df = apply_url_rules(read_table(spark, data_dir, "pages"), URL_RULES)
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate line chunks removed, and the positions of those chunks."""
    return remove_repeated_chunks(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings that have the same label and a cosine similarity of at least 0.98."""
    return find_similar_vector_groups(read_table(spark, data_dir, "embeddings"), 0.98)


def compute_source_targets(sizes: Mapping[Hashable, int]) -> dict[Hashable, float]:
    """Compute each source's target word count. The null source sorts last when weights are assigned."""
    sources = sorted(sizes, key=lambda name: (name is None, name))
    return allocate_token_budget(
        MIX_SIZE * sum(sizes.values()),
        dict(zip(sources, cycle(SOURCE_WEIGHTS))),
        sizes,
        MAX_COPIES,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, with the size and target of its source."""
    docs = read_table(spark, data_dir, "documents")
    size = col("size")
    sizes_df = materialize(
        docs.select(
            "doc_id", col("source").cast("string"), word_count("text").alias("size")
        )
    )
    source_sizes = token_totals(sizes_df, "source", size)
    targets = compute_source_targets(source_sizes)
    rates_df = assign_sampling_rates(
        sizes_df,
        {"source": targets},
        size,
        max_copies=MAX_COPIES,
        identity=("doc_id", "size"),
    )
    sources_df = spark.createDataFrame(
        [(name, source_sizes[name], targets[name]) for name in source_sizes],
        "source string, source_size bigint, target double",
    )
    return join_null_safe(rates_df, broadcast_if_small(sources_df), ["source"]).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (size * col("copies")).alias("taken"),
        "source",
        "rate",
        "copies",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its assigned slot and shard."""
    return assign_shards(
        read_table(spark, data_dir, "documents"), build_lookup_table(SHARDS)
    )


def conversation_digests(windows_df: DataFrame) -> DataFrame:
    """Parse and checksum formatted windows to verify that every turn and assistant text appears exactly once.

    SHA-256 digests cannot be merged, so this check, unlike formatting, collects each conversation into one row.
    """
    text = col("text")
    new_turns = F.filter(
        parse_turns(text), lambda _, index: index >= col("repeated_turns")
    )
    serialized_turns = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    window_content = struct(
        "token_offset",
        array_join(serialized_turns, "").alias("turns"),
        array_join(extract_spans(text, col("loss_spans")), "").alias("loss"),
    )
    grouped_windows = windows_df.withColumn("turns", new_turns).groupBy("conv_id")
    conversations_df = grouped_windows.agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sum(length(text)).alias("formatted_chars"),
        count_if("over_budget").alias("windows_over_budget"),
        sort_array(collect_list(window_content)).alias("parts"),
    )
    loss_text = array_join("parts.loss", "")
    return conversations_df.select(
        "conv_id",
        "n_turns",
        sha2(array_join("parts.turns", ""), 256).alias("turns_sha256"),
        length(loss_text).cast("bigint").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        F.size("parts").cast("bigint").alias("n_windows"),
        "windows_over_budget",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the closest match in each."""
    flagged_df = flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged_df.select("doc_id", "contaminated", "leaked_items", "leak.*")


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set used to evaluate the model."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality model on the labelled documents outside the holdout set."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_quality_model(
        read_table(spark, data_dir, "documents"), train_labels_df
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets ``MIN_QUALITY``."""
    score = quality_model(spark, data_dir).score("text").alias("score")
    scored_df = read_table(spark, data_dir, "documents").select(
        "doc_id", is_held_out().alias("held_out"), score
    )
    return scored_df.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))
