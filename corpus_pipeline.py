"""Build a sharded training mix from raw documents: ``python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER``.

Each stage takes the Spark session, the previous stage's output, and the data directory, which also contains
``labels`` and ``benchmark``. Stages process the full text, preserve extra columns, and return empty output
for empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from funnelmill.llm.decontamination import drop_contaminated
from funnelmill.llm.mixing import assign_sampling_rates, explode_copies, token_totals
from funnelmill.llm.near_duplicates import drop_near_duplicates
from funnelmill.llm.quality import filter_by_quality_score
from funnelmill.llm.queries import (
    MAX_COPIES,
    MIN_QUALITY,
    SHARDS,
    quality_model,
    read_table,
    compute_source_targets,
)
from funnelmill.llm.sharding import assign_shards, build_lookup_table, write_shards
from funnelmill.llm.words import word_count
from funnelmill.session import build_session
from funnelmill.sources.scratch import LoopState, scratch_scope


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the classifier, including null and empty texts. Keep all if there are no labels."""
    return filter_by_quality_score(docs, quality_model(spark, sf_dir), MIN_QUALITY)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, and one row per duplicated id.

    Rows with a null id or no words are never treated as duplicates.
    """
    return drop_near_duplicates(docs, 0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item, regardless of id. Rows with null text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to its target word count."""
    num_words = word_count("document.text")
    nested_docs = docs.select("source", struct("*").alias("document"))
    targets = {
        "source": compute_source_targets(token_totals(nested_docs, "source", num_words))
    }
    mix = assign_sampling_rates(
        nested_docs,
        targets,
        num_words,
        max_copies=MAX_COPIES,
        identity=("document.doc_id", "document.text"),
    )
    return explode_copies(mix).select("document.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the ``slot`` and ``shard`` columns. Rows with the same id go to the same shard."""
    return assign_shards(docs, build_lookup_table(SHARDS))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("minhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the checkpoint directory as Parquet and reading it back."""
    (_, first_stage), *remaining_stages = STAGES
    corpus = LoopState(
        first_stage(spark, read_table(spark, sf_dir, "documents"), sf_dir)
    )
    for _, stage in remaining_stages:
        corpus.advance(stage(spark, corpus.rows, sf_dir))
    return corpus.rows


def main() -> None:
    """Run the pipeline and write one directory per shard."""
    parser = ArgumentParser(
        description="Turn raw documents into a sharded training mix."
    )
    parser.add_argument(
        "data",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    with scratch_scope():
        write_shards(run(build_session(), args.data), args.output)


if __name__ == "__main__":
    main()
