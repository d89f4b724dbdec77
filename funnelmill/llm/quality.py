"""A fastText-style quality classifier based on averaged subword embeddings.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016). Words, word bigrams and
character n-grams are hashed to learned embeddings, which are averaged per text and passed to a softmax layer.
It is trained on a bounded sample of labelled texts and scores a corpus without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, when, xxhash64

from funnelmill.llm.frames import limit_arrow_batches
from funnelmill.llm.words import (
    GOLDEN_RATIO_64,
    hash_ngrams,
    hash_words,
    iter_text_batches,
    text_bytes,
)
from funnelmill.sources.scratch import materialize

# Features are hashed into 2**18 buckets, regardless of corpus size.
BUCKET_BITS = 18
CHARACTER_NGRAMS = (3, 4, 5)

# Word n-grams of these lengths that start and end with the same word also emit a per-length repetition feature.
# Otherwise the model would have to learn repetition separately for every word.
REPEAT_NGRAMS = (2, 3, 4)

# Character n-grams use about 100 bytes per character, so long texts are processed in chunks.
_PIECE_CHARACTERS = 2**16


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The sample is capped at ``max_examples`` whole texts or ``max_bytes``, whichever is first."""

    max_examples: int = 4_000
    max_bytes: int = 64 * 2**20
    dimensions: int = 8
    epochs: int = 3
    learning_rate: float = 1.0
    seed: int = 0


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A trained classifier: bucket embeddings, softmax weights for labels 0 and 1, and the training example count."""

    vectors: np.ndarray
    output: np.ndarray
    examples: int

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1 for the full text. A null or empty text has no features and scores 0.5."""
        limit_arrow_batches(SparkSession.active())
        # Averaging and the output layer are both linear, so tasks need only each bucket's two logits.
        logits = np.ascontiguousarray((self.vectors @ self.output).T)

        @arrow_udf("double")
        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    _softmax(_mean_logits(logits, chunks))[1]
                    for chunks in features(texts)
                ],
                pa.float64(),
            )

        return predict_proba(text_bytes(text))


def features(texts: pa.Array | pa.ChunkedArray) -> Iterator[Iterator[np.ndarray]]:
    """Yield each text's word and character n-gram buckets in chunks. Only character n-grams are case-sensitive."""
    for _, batch in iter_text_batches(texts):
        words = hash_words(batch)
        for text, (start, end) in zip(batch, pairwise(words.bounds)):
            yield _iter_feature_chunks(text, words.hashes[start:end])


def _iter_feature_chunks(text: bytes, words: np.ndarray) -> Iterator[np.ndarray]:
    padded = f" {text.decode(errors='replace')} "
    for start in range(0, len(padded), _PIECE_CHARACTERS):
        word_ngrams = _word_ngrams(words) if start == 0 else ()
        hashes = np.concatenate([*word_ngrams, *_character_ngrams(padded, start)])
        yield (hashes >> 64 - BUCKET_BITS).view(np.int64)


def _mean_logits(logits: np.ndarray, chunks: Iterator[np.ndarray]) -> np.ndarray:
    total, count = np.zeros(len(logits)), 0
    for buckets in chunks:
        total += logits.take(buckets, axis=1).sum(axis=1, dtype=float)
        count += len(buckets)
    return total / max(count, 1)


def bucket_counts(chunks: Iterator[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct buckets and their counts for one text's chunks from :func:`features`."""

    def merge_counts(left: tuple, right: tuple) -> tuple:
        buckets, counts = map(np.concatenate, zip(left, right))
        unique_buckets, inverse = np.unique(buckets, return_inverse=True)
        return unique_buckets, np.bincount(inverse, counts)

    return reduce(
        merge_counts,
        (np.unique(buckets.astype(np.int32), return_counts=True) for buckets in chunks),
    )


def _word_ngrams(words: np.ndarray) -> Iterator[np.ndarray]:
    yield words
    yield hash_ngrams(words, 2)
    for length in REPEAT_NGRAMS:
        num_repeats = np.count_nonzero(words[length - 1 :] == words[: 1 - length])
        yield np.full(num_repeats, length, np.uint64) * GOLDEN_RATIO_64


def _character_ngrams(text: str, start: int) -> Iterator[np.ndarray]:
    """Yield hashes of the n-grams that begin in the chunk at ``start``. They may extend into the next chunk."""
    chunk = text[start : start + _PIECE_CHARACTERS + max(CHARACTER_NGRAMS) - 1]
    code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32).astype(np.uint64)
    hashes = code_points * GOLDEN_RATIO_64
    for length in range(2, max(CHARACTER_NGRAMS) + 1):
        hashes = (hashes[:-1] ^ code_points[length - 1 :]) * GOLDEN_RATIO_64
        if length in CHARACTER_NGRAMS:
            yield hashes[:_PIECE_CHARACTERS]


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    *,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels``. Features come from the text only.

    Sampling uses a hash of the id, so the model does not depend on partitioning. Null ids, empty texts, texts
    larger than ``max_bytes``, other label values and ids with conflicting labels are excluded from training.
    Duplicate ids count once, using their minimum text. With no training examples, the model scores everything 0.5.
    """
    label = col(label_column).cast("double")
    mean_labels_df = (
        labels.filter(label.isin(0, 1))
        .groupBy(col(id_column).alias("id"))
        .agg(avg(label).alias("label"))
    )
    texts_df = docs.select(
        col(id_column).alias("id"), text_bytes(text_column).alias("text")
    )
    valid_labels_df = mean_labels_df.filter("label IN (0, 1)").join(
        texts_df.select("id").distinct(), "id"
    )
    hashed_df = valid_labels_df.withColumn("draw", xxhash64("id", lit(config.seed)))
    sampled_labels_df = broadcast(
        materialize(hashed_df.orderBy("draw", "id").limit(config.max_examples))
    )
    min_text = F.min(
        when(F.length("text").between(1, config.max_bytes), col("text"))
    ).alias("text")
    sample_df = materialize(
        texts_df.join(sampled_labels_df, "id")
        .groupBy("draw", "label")
        .agg(min_text)
        .dropna()
    )

    sizes_df = sample_df.select("draw", F.length("text").alias("bytes"))
    cumulative_sizes_df = sizes_df.withColumn(
        "bytes", F.sum("bytes").over(Window.orderBy("draw"))
    )
    hash_cutoff = (
        cumulative_sizes_df.filter(col("bytes") <= config.max_bytes)
        .agg(F.max("draw"))
        .first()[0]
    )
    examples = (
        sample_df.filter(col("draw") <= lit(hash_cutoff)).toArrow().sort_by("draw")
    )
    return _fit_sgd(examples["text"], examples["label"].to_numpy().astype(int), config)


def filter_by_quality_score(
    docs: DataFrame,
    model: QualityModel,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return rows scoring at least ``min_score``, unchanged. A model with no training examples keeps all rows."""
    return (
        docs.filter(model.score(text_column) >= min_score) if model.examples else docs
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()


def _fit_sgd(
    texts: pa.ChunkedArray, labels: np.ndarray, config: TrainingConfig
) -> QualityModel:
    """Minimise cross-entropy with per-example SGD, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((2**BUCKET_BITS, config.dimensions), np.float32)
    output_layer = rng.normal(
        0, config.dimensions**-0.5, (config.dimensions, 2)
    ).astype(np.float32)
    lr_schedule = np.linspace(
        config.learning_rate,
        0,
        config.epochs * len(labels),
        endpoint=False,
        dtype=np.float32,
    )
    for epoch_lrs in lr_schedule.reshape(config.epochs, len(labels)):
        order = rng.permutation(len(labels))
        for chunks, label, lr in zip(
            features(texts.take(order)), labels[order], epoch_lrs
        ):
            buckets, counts = bucket_counts(chunks)
            weights = (counts / counts.sum()).astype(np.float32)
            bucket_embeddings = embeddings.take(buckets, axis=0)
            mean_embedding = weights @ bucket_embeddings
            error = _softmax(mean_embedding @ output_layer)
            error[label] -= 1
            # Divide by the squared norm of the weights so the mean embedding's update is independent of text length.
            embeddings[buckets] = bucket_embeddings - np.outer(
                weights / (weights @ weights), lr * (output_layer @ error)
            )
            output_layer -= (
                lr
                * np.outer(mean_embedding, error)
                / (1 + mean_embedding @ mean_embedding)
            )
    return QualityModel(embeddings, output_layer, len(labels))
