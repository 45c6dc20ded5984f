"""FracMinHash text sketches, implemented using only built-in Spark functions.

A sketch holds every shingle hash in the lowest fixed fraction of the hash range. Unlike a fixed-size sketch, it
grows with its text, so all texts are sampled at the same rate. The fraction of a short text's hashes that also
occur in a long text therefore estimates containment, and the sketch of several texts is the union of their
sketches (Irber et al., "Lightweight compositional analysis of metagenomes with FracMinHash", 2022).

A short text may have no hash below the threshold. Its minimum hash is then kept, so that different short texts still
have different sketches. Merging preserves this rule, since the minimum of a union is the minimum of one of its inputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_join,
    array_min,
    array_union,
    coalesce,
    col,
    concat,
    count,
    explode,
    explode_outer,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from calltally.llm.columns import WORD, let
from calltally.operators import salted_join
from calltally.operators.arguments import require_columns, require_positive
from calltally.workspace import materialize

SKETCH_FRACTION = 1 / 8
SHINGLE_WORDS = 5

_HASH_RANGE = 1 << 63


def sketch(
    text: Column | str,
    fraction: float = SKETCH_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> Column:
    """Compute a text's sketch as a sorted array of distinct, sampled shingle hashes.

    Case and whitespace differences are ignored. A text shorter than ``shingle_words`` words forms one shingle; null
    or blank text has an empty sketch. Sketches are comparable only if built with the same parameters.
    """
    require_positive("shingle_words", shingle_words)
    words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(WORD), 0)

    def hash_shingles(word_hashes: Column) -> Column:
        starts = sequence(lit(0), greatest(size(word_hashes) - shingle_words, lit(0)))

        def hash_at(start: Column) -> Column:
            return shiftrightunsigned(
                xxhash64(*(get(word_hashes, start + n) for n in range(shingle_words))),
                1,
            )

        return when(size(word_hashes) > 0, transform(starts, hash_at)).otherwise(
            word_hashes
        )

    return _downsample_hashes(
        let(transform(words, lambda word: xxhash64(word)), hash_shingles), fraction
    )


def merge_sketches(
    *sketches: Column | str, fraction: float = SKETCH_FRACTION
) -> Column:
    """Return the union of the sketches, treating null as empty. A smaller ``fraction`` downsamples the result."""
    return _downsample_hashes(concat(*map(_coalesce_to_empty, sketches)), fraction)


def containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction (0 to 1) of the query's shingles that also occur in the reference.

    An empty or null query sketch scores 1 against an empty or null reference, and 0 otherwise.
    """
    query = _coalesce_to_empty(query)
    reference = _coalesce_to_empty(reference)
    overlap_ratio = try_divide(size(array_intersect(query, reference)), size(query))
    return coalesce(overlap_ratio, (size(reference) == 0).cast("double"))


def sketch_to_hex(hashes: Column | str) -> Column:
    """Encode a sketch as a string of 16 hex digits per hash."""
    return lower(
        array_join(transform(hashes, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def fingerprint_documents(
    documents: DataFrame,
    text_column: str = "text",
    output_column: str = "sketch",
    fraction: float = SKETCH_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add each row's :func:`sketch` as ``output_column``, replacing any existing column of that name.

    All rows are preserved, including duplicates. No shuffle is required.
    """
    require_columns(documents, [text_column])
    return documents.withColumn(
        output_column, sketch(text_column, fraction, shingle_words)
    )


def containment_in_corpus(
    documents: DataFrame,
    corpus: DataFrame,
    id_column: str = "doc_id",
    sketch_column: str = "sketch",
) -> DataFrame:
    """Estimate ``containment`` for each id: the fraction of its shingles that occur anywhere in ``corpus``.

    Both inputs come from :func:`fingerprint_documents`. The merged corpus sketch is a DataFrame with one row per
    hash, so it scales to any size. Rows are grouped by id, with null ids forming one group; empty sketches score 0.
    """
    require_columns(documents, [id_column, sketch_column])
    require_columns(corpus, [sketch_column], "The corpus")
    corpus_hashes = corpus.select(
        explode(sketch_column).alias("hash"), lit(1).alias("found")
    ).distinct()
    hashes = materialize(
        documents.select(
            col(id_column).alias("id"), explode_outer(sketch_column).alias("hash")
        )
    )
    scores = (
        salted_join(hashes, corpus_hashes, "hash", "left")
        .groupBy("id")
        .agg(count("found") / count("*"))
    )
    return scores.toDF(id_column, "containment")


def _coalesce_to_empty(hashes: Column | str) -> Column:
    return coalesce(hashes, array().cast("array<bigint>"))


def _downsample_hashes(hashes: Column, fraction: float) -> Column:
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be above 0 and at most 1, not {fraction!r}.")
    max_hash = int(fraction * _HASH_RANGE) - 1

    def select_hashes(values: Column) -> Column:
        return array_union(
            F.filter(values, lambda value: value <= max_hash), array(array_min(values))
        )

    return sort_array(array_compact(let(hashes, select_hashes)))
