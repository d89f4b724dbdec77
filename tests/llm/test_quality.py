"""Tests that the classifier is accurate on held-out documents and depends only on its training sample."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from funnelmill.llm import quality
from funnelmill.llm.quality import (
    TrainingConfig,
    bucket_counts,
    features,
    filter_by_quality_score,
    train_quality_model,
)
from funnelmill.llm.queries import (
    is_held_out,
    quality_model,
    quality_scores,
    read_table,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    generate_words,
    get_physical_plan,
    read_sample_rows,
)
from tests.support import make_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def prose(random: Random, words: int = 60) -> str:
    return " ".join(generate_words(random, words))


def junk(random: Random, words: int = 60) -> str:
    return "$$$ ".join(generate_words(random, words))


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    scores_df = quality_scores(spark, sample_dir)
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(sample_dir, "labels")
    }
    rows = scores_df.collect()
    assert len(rows) == len(read_sample_rows(sample_dir, "documents"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) > 0.9
    assert "Exchange" not in get_physical_plan(scores_df)


def test_held_out_labels_and_partitioning_do_not_affect_model(
    spark, sample_dir, tmp_path
):
    flipped_label = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    read_table(spark, sample_dir, "labels").withColumn(
        "quality", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, sample_dir, "documents").repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert np.array_equal(
        quality_model(spark, str(tmp_path)).vectors,
        quality_model(spark, sample_dir).vectors,
    )


def test_trains_on_unique_valid_rows_and_scores_full_texts(spark):
    rng = Random(11)
    rows = [(id, (junk, prose)[id % 2](rng), 0) for id in range(100)]
    docs_df = make_df(
        spark,
        DOCS_SCHEMA + ", label int",
        [*rows, *rows[:5], (None, "x"), (100, None), (101, "y"), (102, "z")],
    )
    label_rows = [(id, id % 2) for id in range(101)] * 2 + [
        (None, 1),
        (101, 0),
        (101, 1),
        (102, None),
        (102, 7),
        (999, 1),
    ]
    model = train_quality_model(docs_df, make_df(spark, LABELS_SCHEMA, label_rows))
    assert model.examples == 100

    texts = [
        None,
        "",
        prose(rng),
        junk(rng),
        f"{prose(rng, 5_000)} {junk(rng, 100_000)}",
    ]
    unseen_df = make_df(spark, DOCS_SCHEMA, enumerate(texts))
    assert collect_sorted_rows(unseen_df.select("doc_id", model.score("text")))[:2] == [
        (0, 0.5),
        (1, 0.5),
    ]
    assert collect_sorted_rows(filter_by_quality_score(unseen_df, model, 0.7)) == [
        (2, texts[2])
    ]


def test_training_sample_respects_example_and_byte_limits(spark):
    docs_df = make_df(spark, DOCS_SCHEMA, [(id, "ten bytes!") for id in range(50)])
    labels_df = make_df(spark, LABELS_SCHEMA, [(id, 1) for id in range(50)])
    assert (
        train_quality_model(docs_df, labels_df, TrainingConfig(max_examples=7)).examples
        == 7
    )
    assert (
        train_quality_model(docs_df, labels_df, TrainingConfig(max_bytes=35)).examples
        == 3
    )


def test_oversized_text_does_not_truncate_training_sample(spark):
    docs_df = make_df(
        spark,
        DOCS_SCHEMA,
        [(id, "ten bytes!" * (50 if id % 2 else 1)) for id in range(50)],
    )
    labels_df = make_df(spark, LABELS_SCHEMA, [(id, 1) for id in range(50)])
    assert (
        train_quality_model(docs_df, labels_df, TrainingConfig(max_bytes=300)).examples
        == 25
    )


@pytest.mark.parametrize("piece_characters", [1, 2, 7, 100])
def test_features_are_independent_of_chunk_size(monkeypatch, piece_characters):
    texts = pa.array(
        [b"", b"a", b"\xff\xfe", prose(Random(12)).encode(), b"la la la " * 30]
    )
    expected = [np.stack(bucket_counts(chunks)).tolist() for chunks in features(texts)]
    monkeypatch.setattr(quality, "_PIECE_CHARACTERS", piece_characters)
    assert [
        np.stack(bucket_counts(chunks)).tolist() for chunks in features(texts)
    ] == expected


def test_model_trained_without_labels_keeps_all_documents(spark):
    docs_df = make_df(spark, DOCS_SCHEMA, [(1, "text")])
    model = train_quality_model(docs_df, make_df(spark, LABELS_SCHEMA, []))
    assert collect_sorted_rows(docs_df.select(model.score("text"))) == [(0.5,)]
    assert filter_by_quality_score(docs_df, model, 0.7).count() == 1
    assert docs_df.limit(0).select(model.score("text")).isEmpty()
