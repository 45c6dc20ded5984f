"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, isnotnull, lit, struct

from calltally.llm.columns import expand_struct
from calltally.llm.features import (
    hashes_to_buckets,
    hash_character_ngrams,
    iter_texts,
    softmax,
    sparse_product,
    iter_text_chunks,
)
from calltally.operators.arguments import require_columns

UNDETERMINED = "und"
#: Prior odds that a text is in none of the model's languages. This class has a uniform distribution over buckets.
UNKNOWN_ODDS = 0.001

#: Maps ASCII digits, punctuation and control characters to spaces, as they carry little language signal.
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


def letter_ngrams(text: str, longest: int, bits: int) -> Iterator[np.ndarray]:
    """Yield n-gram hash buckets for the lowercased text, normalized to one space before, between and after words."""
    for chunk in iter_text_chunks(text):
        words = chunk.lower().encode().translate(_LETTERS_ONLY).split()
        for hashes in hash_character_ngrams(
            b" ".join([b"", *words, b""]).decode(), 1, longest
        ):
            yield hashes_to_buckets(hashes, bits)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    log_priors: np.ndarray
    #: log P(bucket | language), with shape (buckets, languages).
    log_probabilities: np.ndarray
    longest: int
    bits: int


def train_language_model(
    documents: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    longest: int = 4,
    bits: int = 16,
    smoothing: float = 0.1,
    max_languages: int = 256,
) -> LanguageModel:
    """Train a model on the full texts, hashing n-grams of up to ``longest`` characters into ``2**bits`` buckets.

    Each task pre-aggregates its documents, so only counts are shuffled and a dominant language causes no skew.
    Rows with a null language or a text without letters are ignored, and duplicate rows are counted every time.
    Empty input produces a model with no languages.

    :raises ValueError: if there are more than ``max_languages`` languages. This limit bounds the model size.
    """
    require_columns(documents, [text_column, language_column])
    examples = documents.select(
        col(text_column).alias("text"),
        col(language_column).cast("string").alias("language"),
    ).filter(isnotnull("language"))
    languages = sorted(
        row.language
        for row in examples.select("language").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"{language_column} holds more than {max_languages} languages."
        )
    language_to_index = {language: index for index, language in enumerate(languages)}
    # The extra last column stores each language's document count.
    shape = (len(languages), (1 << bits) + 1)

    def count_ngrams(batches):
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            for text, language in zip(
                iter_texts(batch["text"]), batch["language"].to_pylist()
            ):
                if _has_letter(text):
                    language_counts = counts[language_to_index[language]]
                    language_counts[-1] += 1
                    for buckets in letter_ngrams(text, longest, bits):
                        np.add.at(language_counts, buckets, 1)
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "count": counts.ravel()[nonzero_indices]}
        )

    totals = (
        examples.mapInArrow(count_ngrams, "cell long, count long")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(shape)
    counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    observed_indices = np.flatnonzero(counts[:, -1])
    doc_counts = counts[observed_indices, -1]
    ngram_counts = counts[observed_indices, :-1] + smoothing
    log_probs = np.ascontiguousarray(
        np.log(ngram_counts / ngram_counts.sum(axis=1, keepdims=True)).T, np.float32
    )
    labels = tuple(languages[index] for index in observed_indices)
    return LanguageModel(
        labels, np.log(doc_counts / doc_counts.sum()), log_probs, longest, bits
    )


def identify_language(
    documents: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full text, and ``score``, its posterior probability.

    Text that matches none of the model's languages, such as text in an unseen script, scores near 0.
    Null text and text without letters get ``und`` with score 0, as does all text if the model has no languages.
    Ties are broken by language name in code point order. All rows are preserved, including duplicates, and
    existing columns with either output name are overwritten. No shuffle is required.
    """
    require_columns(documents, [text_column])
    return expand_struct(
        documents, _prediction_column(documents.sparkSession, model, text_column)
    )


def keep_languages(
    documents: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Filter to rows that :func:`identify_language` classifies as one of ``languages`` with at least ``min_score``.

    ``languages`` defaults to all of the model's languages. Rows with an undetermined language, including null
    and empty texts, are dropped. Matching rows are returned unchanged.
    """
    require_columns(documents, [text_column])
    allowed_languages = sorted(
        set(model.languages if languages is None else languages) - {UNDETERMINED}
    )
    prediction = _prediction_column(documents.sparkSession, model, text_column)
    return documents.filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _prediction_column(
    spark: SparkSession, model: LanguageModel, text_column: str
) -> Column:
    if not model.languages:
        return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    log_probs_bc = spark.sparkContext.broadcast(model.log_probabilities)
    labels = np.array(model.languages, object)
    log_priors = model.log_priors
    featurise = partial(letter_ngrams, longest=model.longest, bits=model.bits)

    @arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        log_likelihoods, ngram_counts = sparse_product(
            texts, featurise, log_probs_bc.value
        )
        logits = log_likelihoods + log_priors
        unknown_logits = np.log(UNKNOWN_ODDS) - ngram_counts * np.log(
            len(log_probs_bc.value)
        )
        posteriors = softmax(np.c_[logits, unknown_logits])[:, :-1]
        has_letters = np.fromiter(map(_has_letter, iter_texts(texts)), bool)
        predictions = pa.array(
            np.where(has_letters, labels[logits.argmax(axis=1)], UNDETERMINED),
            pa.string(),
        )
        return pa.StructArray.from_arrays(
            [predictions, pa.array(posteriors.max(axis=1) * has_letters)],
            ["lang_pred", "score"],
        )

    return predict_language(text_column)
