"""Deterministic, size-limited sampling for training small models."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, broadcast, col, lit, xxhash64

from calltally.operators.arguments import require_positive
from calltally.workspace import materialize, release


@dataclass(frozen=True)
class SampleLimit:
    """Size limits for a training sample. Texts that exceed the remaining budget are skipped, never truncated."""

    rows: int
    characters: int

    def __post_init__(self):
        require_positive("rows", self.rows)
        require_positive("characters", self.characters)


def collect_bottom_k_by_hash(df: DataFrame, count: int) -> list[Row]:
    """Collect the ``count`` distinct rows with the smallest ``lot`` (a 64-bit hash), in ascending order.

    Hashes are uniform, so their distinct count gives a cutoff for candidate rows. Only candidates are shuffled,
    and the amount collected does not grow with the number of rows or tasks.
    """
    materialized = materialize(df)
    (distinct_count,) = materialized.agg(approx_count_distinct("lot")).first()
    cutoff = min(2**64 * (2 * count + 100) // max(distinct_count, 1), 2**64 - 1) - 2**63
    bottom_k = (
        materialized.filter(col("lot") <= cutoff)
        .distinct()
        .orderBy("lot", *df.columns)
        .take(count)
    )
    release(materialized)
    return bottom_k


def sample_by_hash(df: DataFrame, count: int) -> DataFrame:
    """Return the rows whose ``lot`` is among the ``count`` smallest (see :func:`collect_bottom_k_by_hash`)."""
    bottom_k = collect_bottom_k_by_hash(df.select("lot"), count)
    return df.filter(col("lot") <= bottom_k[-1].lot) if bottom_k else df.limit(0)


def sample_texts(
    documents: DataFrame,
    labels: DataFrame | None,
    limit: SampleLimit,
    seed: int,
    id_column: str,
    text_column: str,
) -> pa.Table:
    """Return a random sample of distinct ``(text, label)`` pairs, ordered independently of partitioning.

    ``labels`` has ``id_column`` and ``label``; if it is None, all documents are eligible and get label 0. Null texts
    and null labels are excluded. Sampling runs on hashes, so only the selected texts are shuffled, and
    duplicates count once no matter how many there are.
    """
    non_null = (
        documents.select(id_column, text_column)
        .toDF("id", "text")
        .dropna(subset="text")
    )
    texts = non_null.withColumn("lot", xxhash64(lit(seed), "text"))
    hashes = texts.select("id", "lot", F.length("text").alias("length"))
    if labels is None:
        hashes = hashes.withColumn("label", lit(0))
    else:
        hashes = hashes.join(
            labels.select(col(id_column).alias("id"), "label").dropna().distinct(), "id"
        )

    selected, remaining_chars = [], limit.characters
    for text_hash, label, length in collect_bottom_k_by_hash(
        hashes.select("lot", "label", "length"), limit.rows
    ):
        if length <= remaining_chars:
            selected.append({"lot": text_hash, "label": label})
            remaining_chars -= length
    lookup = pa.Table.from_pylist(
        selected, pa.schema({"lot": pa.int64(), "label": pa.int64()})
    )
    sample = (
        texts.join(broadcast(documents.sparkSession.createDataFrame(lookup)), "lot")
        .drop("id")
        .distinct()
    )
    return (
        sample.toArrow()
        .sort_by([("lot", "ascending"), ("label", "ascending")])
        .drop_columns("lot")
    )
