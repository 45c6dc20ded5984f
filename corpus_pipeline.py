"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the directory with the ``documents`` and ``labels``
tables used to train the models. Every stage but the last preserves its input columns, regardless of their names.
Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from calltally.llm.corpus import MIN_QUALITY, MIXTURE, Corpus
from calltally.llm.language import keep_languages
from calltally.llm.mixing import mix_documents
from calltally.llm.packing import pack_texts
from calltally.llm.quality import keep_good_quality
from calltally.llm.simhash import drop_near_duplicates
from calltally.workspace import materialize_job, release


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows where one trained language has a probability above 0.5. Drop null texts and texts without letters."""
    return keep_languages(docs, Corpus(spark, sf_dir).language_model())


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that pass the quality classifier. Drop null and empty texts. Duplicate texts get the same result."""
    return keep_good_quality(docs, Corpus(spark, sf_dir).quality_model(), MIN_QUALITY)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each group of near-duplicates. Null IDs sort last."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to its target share. Drop texts without words."""
    return mix_documents(docs, MIXTURE, position_column=None)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its text and spans. Pack all words, including duplicate rows."""
    return pack_texts(docs)


STAGES = [
    ("language_id", filter_by_language),
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared checkpoint directory, so losing an executor only
    requires retrying its running tasks. The stage's intermediate tables and the previous output are then deleted.
    """
    docs = Corpus(spark, sf_dir).table("documents")
    for _, stage in STAGES:
        output_df = materialize_job(stage, spark, docs, sf_dir)
        release(docs)
        docs = output_df
    return docs
