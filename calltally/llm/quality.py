"""A text quality classifier based on supervised subword embeddings.

A document is represented by the mean embedding of its hashed words, word bigrams and character n-grams, and a
softmax layer maps that mean to class probabilities (Joulin et al., "Bag of Tricks for Efficient Text
Classification", 2017).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from calltally.llm.features import (
    bucket_counts,
    hashes_to_buckets,
    combine_hashes,
    hash_character_ngrams,
    iter_texts,
    softmax,
    sparse_product,
    iter_text_chunks,
    hash_words,
)
from calltally.llm.samples import SampleLimit, sample_texts
from calltally.operators.arguments import require_columns

TRAINING_SAMPLE = SampleLimit(rows=4_000, characters=16_000_000)


def subword_features(text: str, bits: int) -> Iterator[np.ndarray]:
    """Yield hash buckets for words, word bigrams and character 3- and 4-grams, preserving case and punctuation.

    All bigrams of a repeated word share one embedding, so repetition is detected even for unseen words.
    """
    for chunk in iter_text_chunks(text):
        word_hashes = hash_words(chunk.encode().split())
        bigram_hashes = combine_hashes(word_hashes[:-1], word_hashes[1:]) * (
            word_hashes[:-1] != word_hashes[1:]
        )
        yield hashes_to_buckets(np.concatenate([word_hashes, bigram_hashes]), bits)
        for ngram_hashes in hash_character_ngrams(f" {chunk} ", 3, 4):
            yield hashes_to_buckets(ngram_hashes, bits)


@dataclass(frozen=True)
class QualityModel:
    #: Embedding matrix of shape (buckets, dimensions).
    embeddings: np.ndarray
    #: Output weights of shape (dimensions, 2), for classes 0 and 1.
    output: np.ndarray
    bias: np.ndarray
    bits: int


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    sample_limit: SampleLimit = TRAINING_SAMPLE,
    id_column: str = "doc_id",
    text_column: str = "text",
    seed: int = 0,
) -> QualityModel:
    """Fit the model on a random sample of the documents labelled 0 or 1, capped at ``sample_limit``.

    Null texts, null ids and other labels are ignored. Examples are deduplicated by text and label.
    With no training examples, every non-empty text scores 0.5.
    """
    require_columns(documents, [id_column, text_column])
    require_columns(labels, [id_column, label_column], "The table of labels")
    label = col(label_column)
    valid_labels = labels.filter(label.isin(0, 1)).select(
        id_column, label.cast("int").alias("label")
    )
    examples = sample_texts(
        documents, valid_labels, sample_limit, seed, id_column, text_column
    )
    return fit_embeddings(examples["text"], examples["label"].to_pylist(), seed=seed)


def fit_embeddings(
    texts: pa.Array,
    labels: Sequence[int],
    bits: int = 18,
    dimensions: int = 8,
    updates: int = 16_000,
    learning_rate: float = 1.0,
    seed: int = 0,
) -> QualityModel:
    """Minimise cross-entropy with SGD, using one text per update and linear learning rate decay."""
    examples = []
    for text, label in zip(iter_texts(texts), labels):
        buckets, counts = bucket_counts(subword_features(text, bits))
        if len(buckets):
            examples.append(
                (buckets, (counts / counts.sum()).astype(np.float32), label)
            )

    rng = np.random.default_rng(seed)
    embeddings = np.zeros((1 << bits, dimensions), np.float32)
    output = rng.normal(0, dimensions**-0.5, (dimensions, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    if not examples:
        return QualityModel(embeddings, output, bias, bits)
    # Mean pooling gives each embedding a tiny fraction of the gradient. Rescale so a typical text gets a full step.
    median_sq_norm = np.median([freqs @ freqs for _, freqs, _ in examples])
    order = np.concatenate(
        [rng.permutation(len(examples)) for _ in range(0, updates, len(examples))]
    )
    for step, example_index in enumerate(order):
        buckets, freqs, label = examples[example_index]
        vectors = embeddings.take(buckets, axis=0)
        pooled = freqs @ vectors
        error = softmax(pooled @ output + bias)
        error[label] -= 1
        rate = learning_rate * (1 - step / len(order))
        # Each layer's step grows with the other layer's norm. Damping prevents divergence on conflicting labels.
        error *= rate / (1 + rate * ((output * output).sum() + pooled @ pooled) / 16)
        embeddings[buckets] = vectors - np.outer(
            freqs, output @ error / max(median_sq_norm, freqs @ freqs)
        )
        output -= np.outer(pooled, error)
        bias -= error
    return QualityModel(embeddings, output, bias, bits)


def score_quality(
    documents: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the whole text is of good quality.

    Null and empty texts score 0. All rows are preserved, identical texts get identical scores, and an existing
    ``score`` column is replaced. Requires no shuffle.
    """
    require_columns(documents, [text_column])
    return documents.withColumn(
        "score", _score_column(documents.sparkSession, model, text_column)
    )


def keep_good_quality(
    documents: DataFrame,
    model: QualityModel,
    min_score: float = 0.3,
    text_column: str = "text",
) -> DataFrame:
    """Filter to rows whose :func:`score_quality` score is at least ``min_score``, leaving columns unchanged."""
    require_columns(documents, [text_column])
    return documents.filter(
        _score_column(documents.sparkSession, model, text_column) >= min_score
    )


def _score_column(spark: SparkSession, model: QualityModel, text_column: str) -> Column:
    # The output layer is linear, so it can be applied to each embedding before mean pooling.
    logits = spark.sparkContext.broadcast(model.embeddings @ model.output)
    bias = model.bias
    featurise = partial(subword_features, bits=model.bits)

    @arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        sums, counts = sparse_product(texts, featurise, logits.value)
        return pa.array(
            softmax(sums / np.maximum(counts, 1)[:, None] + bias)[:, 1] * (counts > 0)
        )

    return quality_score(text_column)
