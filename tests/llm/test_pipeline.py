"""End-to-end tests that the pipeline output reflects every stage."""

from collections import Counter
from itertools import combinations

from pyspark.sql.functions import lit

import corpus_pipeline
from funnelmill.llm.queries import read_table
from funnelmill.sources.scratch import materialize
from tests.llm.support import shingle_set, read_sample_rows


def test_output_excludes_low_quality_docs_near_duplicates_and_benchmark_items(
    spark, sample_dir
):
    result_df = corpus_pipeline.run(spark, sample_dir)
    assert result_df.columns == [
        *read_table(spark, sample_dir, "documents").columns,
        "slot",
        "shard",
    ]
    rows = result_df.collect()
    texts = {row.doc_id: row.text for row in rows}

    assert not texts.keys() & {
        row["doc_id"]
        for row in read_sample_rows(sample_dir, "labels")
        if row["quality"] == 0
    }
    shingles = map(shingle_set, texts.values())
    assert not any(
        9 * len(left & right) >= 4 * (len(left) + len(right))
        for left, right in combinations(shingles, 2)
    )
    assert not any(
        item["text"] in text
        for item in read_sample_rows(sample_dir, "benchmark")
        for text in texts.values()
    )
    assert set(Counter(row.doc_id for row in rows).values()) == {1, 2}
    assert len({(row.doc_id, row.shard) for row in rows}) == len(texts) > 600


def test_every_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, sample_dir
):
    sample_df = materialize(
        read_table(spark, sample_dir, "documents").orderBy("doc_id").limit(20)
    )
    docs_df = sample_df.union(sample_df).union(sample_df.withColumn("text", lit("")))
    for name in sample_df.columns:
        docs_df = docs_df.unionByName(sample_df.drop(name), allowMissingColumns=True)
    colliding_columns = [
        "id",
        "score",
        "kept",
        "document",
        "rate",
        "copies",
        "plan",
        "count",
        "slot",
        "shard",
    ]
    docs_df = materialize(
        docs_df.withColumns({name: lit("mine") for name in colliding_columns}).coalesce(
            2
        )
    )
    for _, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs_df, sample_dir)
        assert result_df.columns == docs_df.columns
        assert set(result_df.select(colliding_columns[:-2]).collect()) == {
            ("mine",) * 8
        }


def test_empty_input_produces_empty_output(spark, sample_dir, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        read_table(spark, sample_dir, table).limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
