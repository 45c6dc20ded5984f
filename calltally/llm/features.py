"""Text feature hashing and sparse multiplication by a model's weight matrix, for use on executors.

A featuriser yields a text's bucket indices in chunks, so texts of any length are processed without truncation while
the arrays stay small.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Number of characters featurised per chunk.
STRETCH = 1 << 16
#: Target number of features per sparse batch.
BATCH_FEATURES = 1 << 16

Featuriser = Callable[[str], Iterable[np.ndarray]]

_SPACE = re.compile(r"[\x20\x09-\x0D]")
#: 2**32 divided by the golden ratio, the standard constant for multiplicative hashing.
_FACTOR = np.uint32(0x9E3779B1)


def iter_texts(texts: pa.Array) -> Iterator[str]:
    """Yield each text, treating null as empty. Invalid UTF-8, which Spark allows, is decoded as U+FFFD."""
    return (
        str(text.as_buffer(), "utf-8", "replace") if text.is_valid else ""
        for text in texts
    )


def iter_text_chunks(text: str) -> Iterator[str]:
    """Yield consecutive chunks of about ``STRETCH`` characters, split at word boundaries."""
    start = 0
    while start < len(text):
        space_match = _SPACE.search(text, start + STRETCH)
        end = space_match.end() if space_match else len(text)
        yield text[start:end]
        start = end


def hash_words(words: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), np.uint32) * _FACTOR


def combine_hashes(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Extend each sequence hash with its next element."""
    return ((hashes ^ (hashes >> 15)) + next_values) * _FACTOR


def hash_character_ngrams(
    text: str, shortest: int, longest: int
) -> Iterator[np.ndarray]:
    """Yield the hashes of all character n-grams of ``shortest`` to ``longest`` code points."""
    for start in range(0, len(text), STRETCH):
        code_points = np.frombuffer(
            text[start : start + STRETCH + longest - 1].encode("utf-32-le"), np.uint32
        )
        hashes = code_points * _FACTOR
        for length in range(1, longest + 1):
            if length > 1:
                hashes = combine_hashes(hashes[:-1], code_points[length - 1 :])
            if length >= shortest:
                yield hashes[:STRETCH]


def hashes_to_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    return hashes >> (32 - bits)


def bucket_counts(chunks: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct buckets of a training text and their counts."""
    return np.unique(
        np.concatenate([np.empty(0, np.uint32), *chunks]), return_counts=True
    )


def sparse_product(
    texts: pa.Array, featurise: Featuriser, matrix: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' sparse count matrix times ``matrix`` (buckets, outputs), and each text's feature count."""
    sums = np.zeros((len(texts), matrix.shape[1]))
    counts = np.zeros(len(texts))
    for row_indices, chunks in _sparse_batches(texts, featurise):
        lengths = np.fromiter(map(len, chunks), np.int64)
        feature_weights = matrix.take(np.concatenate(chunks), axis=0)
        np.add.at(
            sums,
            row_indices,
            np.add.reduceat(
                feature_weights, lengths.cumsum() - lengths, dtype=np.float64
            ),
        )
        np.add.at(counts, row_indices, lengths)
    return sums, counts


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _sparse_batches(
    texts: pa.Array, featurise: Featuriser
) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    row_indices, chunks, feature_count = [], [], 0
    for row_index, text in enumerate(iter_texts(texts)):
        for chunk in filter(len, featurise(text)):
            row_indices.append(row_index)
            chunks.append(chunk)
            feature_count += len(chunk)
            if feature_count >= BATCH_FEATURES:
                yield row_indices, chunks
                row_indices, chunks, feature_count = [], [], 0
    if row_indices:
        yield row_indices, chunks
