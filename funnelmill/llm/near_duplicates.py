"""Detect near-duplicate documents with bottom-k MinHash sketches and verify them on full shingle sets.

1. Hash all shingles with one hash function and keep each document's k smallest values as its sketch.
   Documents with identical shingle sets are represented by their minimum id in later steps.
2. Build an inverted index on sketch values to find overlapping sketches. Near duplicates share most of their
   values, so prefix filtering can skip a document's most frequent ones and boilerplate yields no candidates.
3. Choose a *leader* for each posting list: the document whose values are most frequent on average. Lists with
   the same leader form a candidate *cell*. A task counts the overlaps in a cell, filters them by the union
   sketch and verifies the exact Jaccard similarity. It emits one edge per document rather than every pair.
4. Re-index the documents of cells too large for one task on their full shingle sets, which prunes those with
   too much unique text without false negatives. Cells that are still oversized are split into blocks that each
   include the leader. Only documents not connected to the leader are compared across blocks.

Runtime is therefore linear in the size of a duplicate group, and no candidates are truncated. Work is quadratic,
though distributed over many tasks, only for large groups of texts that all fall just below the threshold.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    desc,
    explode,
    greatest,
    ifnull,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from funnelmill.llm.bottom_k import (
    Likeness,
    label_similarity_components,
    ratio_at_least,
)
from funnelmill.llm.frames import (
    group_block_pairs,
    find_rows_with_duplicate_keys,
    join_findings,
    limit_arrow_batches,
    deduplicate_by_id,
)
from funnelmill.llm.words import shingle_sets, iter_text_batches, text_bytes
from funnelmill.operators.components import find_component_roots
from funnelmill.operators.joins import join_salted
from funnelmill.sources.scratch import materialize

# A document with more shingles than this counts as more than one document when sizing blocks.
_SHINGLES_PER_BLOCK_SLOT = 2048


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    *,
    shingle_words: int = 5,
    sketch_size: int = 64,
    block_documents: int = 256,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per integer id with ``n_shingles``, ``component_id`` and ``kept``.

    Documents match if the Jaccard similarity of their shingle sets is at least ``threshold``. Each connected
    component is identified by its minimum id, which is the document kept. Text is tokenized on ASCII whitespace,
    with A-Z lowercased, and shingles are compared by 64-bit hashes. Texts are never truncated. The probability of
    missing a match is below one in a billion; ``sketch_size`` and ``block_documents`` affect only performance.

    A text shorter than ``shingle_words`` forms one shingle. A null or blank text has none and matches nothing.
    Rows with a null id are dropped, duplicate ids use their minimum text, and other columns are ignored.
    """
    config = Likeness.of(threshold, shingle_words, sketch_size)
    limit_arrow_batches(docs.sparkSession)
    input_df = docs.select(
        col(id_column).cast("bigint").alias("id"), text_bytes(text_column).alias("text")
    )
    texts_df = deduplicate_by_id(input_df, "id", "text")
    sketches_df = materialize(
        _compute_shingle_sketches(texts_df, shingle_words, sketch_size)
    )

    non_empty_df = sketches_df.filter("size > 0")
    same_digest_df = find_rows_with_duplicate_keys(
        non_empty_df.select("id", "digest"), ["digest"], F.min("id").alias("node")
    )
    exact_duplicates_df = materialize(
        same_digest_df.filter("id != node").select("id", "node")
    )
    distinct_df = join_findings(
        non_empty_df, col("id"), exact_duplicates_df.select("id"), "anti"
    )
    roots_df = find_component_roots(
        _find_duplicate_edges(distinct_df, texts_df, config, block_documents),
        "id",
        "root",
    )

    exact_roots_df = join_salted(
        exact_duplicates_df,
        roots_df,
        exact_duplicates_df.groupBy("node").count(),
        "left",
    )
    duplicates_df = roots_df.toDF("id", "root").union(
        exact_roots_df.select("id", ifnull("root", "node"))
    )
    return sketches_df.join(duplicates_df, "id", "left").select(
        col("id").alias(id_column),
        col("size").alias("n_shingles"),
        ifnull("root", "id").alias("component_id"),
        isnull("root").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options: int,
) -> DataFrame:
    """Keep one full row per group from :func:`find_near_duplicate_groups`, plus all rows with a null id."""
    unique_docs_df = deduplicate_by_id(docs, id_column, text_column)
    groups_df = find_near_duplicate_groups(
        unique_docs_df,
        threshold,
        id_column=id_column,
        text_column=text_column,
        **options,
    )
    duplicate_ids_df = materialize(groups_df.filter(~col("kept")).select(id_column))
    deduplicated_df = join_findings(
        unique_docs_df, col(id_column), duplicate_ids_df, "anti"
    )
    return deduplicated_df.union(docs.filter(isnull(id_column)))


def _compute_shingle_sketches(
    texts_df: DataFrame, shingle_words: int, sketch_size: int | None = None
) -> DataFrame:
    """Return the size, digest and ``sketch_size`` smallest hashes (all if ``None``) of each text's shingle set."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset, texts in iter_text_batches(batch["text"]):
                hash_sets = shingle_sets(texts, shingle_words)
                columns = {
                    "id": batch["id"].slice(offset, len(hash_sets)),
                    "size": [len(hashes) for hashes in hash_sets],
                    "digest": [xxh3_128_digest(hashes) for hashes in hash_sets],
                    "values": pa.array(
                        [hashes[:sketch_size] for hashes in hash_sets],
                        pa.list_(pa.int64()),
                    ),
                }
                yield pa.record_batch(columns)

    return texts_df.mapInArrow(
        sketch_batches, "id bigint, size bigint, digest binary, values array<bigint>"
    )


def _assign_candidate_cells(
    sets_df: DataFrame, min_overlap: Fraction, block_documents: int
) -> DataFrame:
    """Assign cells so that two documents share one if their overlap is at least ``min_overlap`` of each one's values.

    Uses prefix filtering: with a document's values ranked by descending frequency, the rarest value such a pair
    shares has a relative rank of at least ``min_overlap``, so earlier values can be skipped. The result includes
    each member's ``load`` (its size in blocks) and the number of ``blocks`` its ``cell`` needs.
    """
    num_values = size("values").cast("bigint").alias("held")
    postings_df = sets_df.select(
        "id", "size", num_values, explode("values").alias("value")
    )
    frequency_window = Window.partitionBy("id").orderBy(desc("count"), "value")
    document_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank_columns = {
        "place": row_number().over(frequency_window).cast("bigint"),
        "typicality": F.sum("count").over(document_window) / col("held"),
    }
    ranked_df = find_rows_with_duplicate_keys(postings_df, ["value"]).withColumns(
        rank_columns
    )
    index_df = materialize(
        ranked_df.filter(ratio_at_least(col("place"), col("held"), min_overlap)).drop(
            "count", "place"
        )
    )

    assigned_df = find_rows_with_duplicate_keys(
        index_df, ["value"], F.max(struct("typicality", "id"))["id"].alias("cell")
    )
    load = greatest(col("size") / _SHINGLES_PER_BLOCK_SLOT, lit(1.0)) / block_documents
    members_df = materialize(
        assigned_df.select("cell", "id", load.alias("load")).distinct()
    )
    return materialize(
        find_rows_with_duplicate_keys(
            members_df, ["cell"], ceil(F.sum("load")).alias("blocks")
        ).drop("count")
    )


def _find_duplicate_edges(
    sketches_df: DataFrame, texts_df: DataFrame, config: Likeness, block_documents: int
) -> DataFrame:
    """Return edges from ``id`` to ``root`` with the same connected components as the full near-duplicate graph."""
    members_df = _assign_candidate_cells(
        sketches_df, config.least_estimate, block_documents
    )
    texts_df = materialize(
        join_findings(texts_df, col("id"), members_df.select("id"), "semi")
    )
    edges_df = _compare_with_leaders(members_df.filter("blocks = 1"), texts_df, config)
    oversized_df = members_df.filter("blocks > 1")
    if oversized_df.isEmpty():
        return edges_df

    full_sets_df = materialize(
        _compute_shingle_sketches(
            texts_df.join(oversized_df, "id", "semi"), config.shingle_words
        )
    )
    members_df = _assign_candidate_cells(full_sets_df, config.jaccard, block_documents)
    block_edges_df = materialize(_compare_with_leaders(members_df, texts_df, config))
    multi_block_df = members_df.filter("blocks > 1").join(
        block_edges_df.select("cell", "id", "with_leader").distinct(), ["cell", "id"]
    )
    block_pairs = group_block_pairs(
        materialize(multi_block_df.join(texts_df, "id")),
        ["cell"],
        ~col("with_leader"),
        col("load"),
    )
    return edges_df.union(block_edges_df).union(
        _compare_within_blocks(block_pairs, config)
    )


def _compare_with_leaders(
    members_df: DataFrame, texts_df: DataFrame, config: Likeness
) -> DataFrame:
    """Compare the documents within each block of a cell, replicating the cell's leader to every block."""
    is_leader = col("id") == col("cell")
    num_blocks = col("blocks")
    block_ids = when(is_leader, sequence(lit(0), num_blocks - 1)).otherwise(
        array(pmod(xxhash64("id"), num_blocks))
    )
    assigned_df = members_df.join(texts_df, "id").select(
        "cell",
        "id",
        "text",
        is_leader.alias("with_leader"),
        explode(block_ids).alias("block"),
    )
    return _compare_within_blocks(assigned_df.groupBy("cell", "block"), config)


def _compare_within_blocks(blocks: GroupedData, config: Likeness) -> DataFrame:
    """Return each document's component root (minimum id) within its block and whether it is connected to the leader."""

    def compare_block(block: pa.Table) -> pa.Table:
        ids = block["id"].to_numpy()
        with_leader = block["with_leader"].to_numpy()
        hash_sets = [
            hashes
            for _, texts in iter_text_batches(block["text"])
            for hashes in shingle_sets(texts, config.shingle_words)
        ]
        labels = label_similarity_components(hash_sets, with_leader, config)
        min_ids = ids.copy()
        np.minimum.at(min_ids, labels, ids)
        in_leader_component = np.isin(labels, labels[with_leader])
        return pa.table(
            {
                "cell": block["cell"],
                "id": ids,
                "root": min_ids[labels],
                "with_leader": in_leader_component,
            }
        )

    return blocks.applyInArrow(
        compare_block, "cell bigint, id bigint, root bigint, with_leader boolean"
    )
