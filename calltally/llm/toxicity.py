"""A toxicity classifier trained by positive-unlabelled (PU) learning, so it needs no labelled non-toxic examples.

Unlabelled text is a mix of both classes. Given the class prior, the loss on non-toxic text is the loss on the mix
minus the contribution of toxic text. A flexible model can drive that estimate below zero by overfitting, so it is
clipped at zero (Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk
Estimator", 2017).
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit

from calltally.llm.features import (
    bucket_counts,
    hashes_to_buckets,
    combine_hashes,
    iter_texts,
    sparse_product,
    iter_text_chunks,
    hash_words,
)
from calltally.llm.samples import SampleLimit, sample_texts
from calltally.operators.arguments import require_columns

TOXIC_SAMPLE = SampleLimit(rows=3_000, characters=12_000_000)
UNLABELLED_SAMPLE = SampleLimit(rows=8_000, characters=32_000_000)
#: Word prefixes of these lengths are also features, so inflected forms share weights.
STEM_LENGTHS = (4, 5, 6)
#: Term frequency cap. Repeats add evidence, but a single repeated term must not dominate the score.
MAX_REPEATS = 3

#: L2 regularisation that keeps the length penalty near 0 unless long non-toxic texts would be misclassified.
_LENGTH_SHRINKAGE = 0.5
_WORD = re.compile(r"\w+")


def terms(text: str, bits: int) -> Iterator[np.ndarray]:
    """Yield one array of hash buckets for lowercased words and stems, once per occurrence up to ``MAX_REPEATS``.

    Counts are not normalised by length, so padding cannot dilute an insult.
    """
    word_counts = Counter()
    for chunk in iter_text_chunks(text):
        word_counts.update(_WORD.findall(chunk.lower()))
    capped_counts = np.minimum(np.fromiter(word_counts.values(), np.int64), MAX_REPEATS)
    hashes = [np.repeat(hash_words(map(str.encode, word_counts)), capped_counts)]
    # A fixed-width string dtype truncates longer words and zero-pads shorter ones.
    width = max(STEM_LENGTHS)
    code_points = (
        np.array(list(word_counts), f"U{width}").view(np.uint32).reshape(-1, width)
    )
    stem_hashes = np.ones(len(word_counts), np.uint32)
    for length, chars in enumerate(code_points.T, 1):
        stem_hashes = combine_hashes(stem_hashes, chars)
        if length in STEM_LENGTHS:
            hashes.append(np.repeat(stem_hashes, capped_counts * (chars > 0)))
    buckets, counts = bucket_counts(hashes_to_buckets(part, bits) for part in hashes)
    yield np.repeat(buckets, np.minimum(counts, MAX_REPEATS))


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model with non-negative term weights and a penalty for longer-than-average texts."""

    weights: np.ndarray
    length_penalty: float
    #: The mean of log(1 + number of terms). Only lengths above it are penalised.
    usual_length: float
    bias: float
    bits: int


def train_toxicity_model(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    toxic_sample: SampleLimit = TOXIC_SAMPLE,
    unlabelled_sample: SampleLimit = UNLABELLED_SAMPLE,
    id_column: str = "doc_id",
    text_column: str = "text",
    seed: int = 0,
) -> ToxicityModel:
    """Fit the model on size-limited random samples of the confirmed toxic documents and of the full corpus.

    ``unlabelled`` is the corpus, including toxic documents; ``toxic`` holds the ids of those confirmed as toxic,
    and ``prior`` is the estimated toxic fraction of the corpus. Null texts and null ids are ignored, and
    texts are deduplicated. With no training examples, every text scores the prior.

    :raises ValueError: if ``prior`` is not strictly between 0 and 1.
    """
    require_columns(toxic, [id_column], "The table of toxic documents")
    require_columns(unlabelled, [id_column, text_column])
    if not 0 < prior < 1:
        raise ValueError(f"prior must lie between 0 and 1, not {prior!r}.")
    positive_labels = toxic.select(id_column, lit(1).alias("label"))
    positive_examples = sample_texts(
        unlabelled, positive_labels, toxic_sample, seed, id_column, text_column
    )
    unlabelled_examples = sample_texts(
        unlabelled, None, unlabelled_sample, seed, id_column, text_column
    )
    return fit_positive_unlabelled(
        positive_examples["text"], unlabelled_examples["text"], prior
    )


def fit_positive_unlabelled(
    positives: pa.Array,
    unlabelled: pa.Array,
    prior: float,
    bits: int = 22,
    min_z: float = 2.5,
    min_doc_freq: int = 3,
    l2_penalty: float = 0.006,
    steps: int = 300,
) -> ToxicityModel:
    """Select discriminative terms and fit their weights by minimising the non-negative PU risk.

    A term must occur in at least ``min_doc_freq`` positives and be overrepresented there with a z-score >= ``min_z``.
    """
    weights = np.zeros(1 << bits, np.float32)
    log_odds = float(np.log(prior / (1 - prior)))
    if not len(positives) or not len(unlabelled):
        return ToxicityModel(weights, 0.0, 0.0, log_odds, bits)
    docs = [
        next(terms(text, bits))
        for sample in (positives, unlabelled)
        for text in iter_texts(sample)
    ]
    is_positive = np.arange(len(docs)) < len(positives)
    log_lengths = np.log1p([len(doc) for doc in docs])
    excess_length = np.maximum(log_lengths - log_lengths.mean(), 0)

    vocabulary = _select_discriminative_terms(
        docs[: len(positives)], docs[len(positives) :], prior, min_z, min_doc_freq, bits
    )
    bucket_to_index = np.full(1 << bits, -1, np.int32)
    bucket_to_index[vocabulary] = np.arange(len(vocabulary))
    encoded = [indices[indices >= 0] for indices in map(bucket_to_index.take, docs)]
    rows = np.repeat(np.arange(len(docs)), [len(doc) for doc in encoded])
    columns = np.concatenate(encoded)
    # Scale each term's weight decay by the sampling noise of its frequency in the unlabelled texts.
    unlabelled_counts = np.bincount(
        columns[~is_positive[rows]], minlength=len(vocabulary)
    )
    decay = np.r_[
        l2_penalty * np.sqrt((unlabelled_counts + 1) * prior), _LENGTH_SHRINKAGE, 0
    ] / len(unlabelled)

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        coefs, length_penalty, bias = params[:-2], *params[-2:]
        logits = (
            np.bincount(rows, coefs[columns], len(docs))
            - length_penalty * excess_length
            + bias
        )
        _, grad = non_negative_risk(logits, is_positive, prior)
        return (
            np.r_[
                np.bincount(columns, grad[rows], len(coefs)),
                -grad @ excess_length,
                grad.sum(),
            ]
            + decay * params
        )

    zeros = np.zeros(len(vocabulary) + 1)
    fitted = _minimise_with_adam(
        compute_gradient, np.r_[zeros, log_odds], np.r_[zeros, -np.inf], steps
    )
    weights[vocabulary] = fitted[:-2]
    return ToxicityModel(
        weights, float(fitted[-2]), float(log_lengths.mean()), float(fitted[-1]), bits
    )


def non_negative_risk(
    logits: np.ndarray, is_positive: np.ndarray, prior: float
) -> tuple[float, np.ndarray]:
    """Return the non-negative PU risk under sigmoid loss and its gradient with respect to the logits."""
    probs = _sigmoid(logits)
    pos_weights = prior * is_positive / is_positive.sum()
    neg_weights = ~is_positive / (~is_positive).sum() - pos_weights
    if neg_weights @ probs < 0:
        neg_weights = np.zeros(len(logits))
    return pos_weights @ (1 - probs) + neg_weights @ probs, (
        neg_weights - pos_weights
    ) * probs * (1 - probs)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a ``score`` from 0 to 1, where 0.5 or higher means the whole text is more likely toxic than not.

    Null and empty texts have no terms and score like any short non-toxic text. All rows are preserved, identical
    texts get identical scores, and an existing ``score`` column is replaced. Requires no shuffle.
    """
    require_columns(documents, [text_column])
    weights = documents.sparkSession.sparkContext.broadcast(model.weights[:, None])
    length_penalty = model.length_penalty
    mean_log_length = model.usual_length
    bias = model.bias
    featurise = partial(terms, bits=model.bits)

    @arrow_udf("double")
    def toxicity_score(texts: pa.Array) -> pa.Array:
        weight_sums, counts = sparse_product(texts, featurise, weights.value)
        excess_length = np.maximum(np.log1p(counts) - mean_log_length, 0)
        return pa.array(
            _sigmoid(weight_sums[:, 0] - length_penalty * excess_length + bias)
        )

    return documents.withColumn("score", toxicity_score(text_column))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _select_discriminative_terms(
    positives: list[np.ndarray],
    unlabelled: list[np.ndarray],
    prior: float,
    min_z: float,
    min_doc_freq: int,
    bits: int,
) -> np.ndarray:
    """Return terms that are significantly more frequent in positives. Rare terms are excluded to avoid overfitting."""
    positive_counts, unlabelled_counts, doc_freq = np.zeros((3, 1 << bits), np.int32)
    for counts, docs in (
        (positive_counts, positives),
        (unlabelled_counts, unlabelled),
        (doc_freq, map(np.unique, positives)),
    ):
        for doc in docs:
            np.add.at(counts, doc, np.int32(1))
    candidates = np.flatnonzero(doc_freq >= min_doc_freq)
    # A term exclusive to toxic texts has a lift of 1 / prior in positives; a neutral term has a lift of 1.
    scaled_total = min(2, prior**-0.5) * positive_counts.sum()
    expected_rate = (scaled_total + 1) / (scaled_total + unlabelled_counts.sum() + 2)
    hits = positive_counts[candidates]
    trials = positive_counts[candidates] + unlabelled_counts[candidates]
    return candidates[
        hits - trials * expected_rate
        >= min_z * np.sqrt(trials * expected_rate * (1 - expected_rate))
    ]


def _minimise_with_adam(
    grad_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    lower_bounds: np.ndarray,
    steps: int,
    learning_rate: float = 0.2,
) -> np.ndarray:
    """Run Adam with linear learning rate decay, clipping parameters to ``lower_bounds`` after each step."""
    params = initial_params
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, steps + 1):
        grad = grad_fn(params)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        params = np.maximum(
            params - learning_rate * (1 - step / steps) * direction, lower_bounds
        )
    return params
