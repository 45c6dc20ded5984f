"""Queries that run each corpus operator with production settings on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length

from calltally.llm.columns import word_count
from calltally.llm.corpus import (
    LABEL_FOLD,
    LANGUAGE_FOLD,
    MIN_QUALITY,
    MIN_TOXICITY,
    MIXTURE,
    URL_RULES,
    Corpus,
)
from calltally.llm.extraction import extract_main_text, learn_token_weights
from calltally.llm.language import identify_language
from calltally.llm.mixing import schedule_mix
from calltally.llm.neighbours import build_index, search_index
from calltally.llm.packing import plan_sequences
from calltally.llm.quality import score_quality
from calltally.llm.simhash import near_duplicate_groups
from calltally.llm.toxicity import score_toxicity
from calltally.llm.urls import filter_urls


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (4-word shingles) and its component's minimum id (links of up to 4 bits)."""
    return near_duplicate_groups(
        Corpus(spark, data_dir).table("documents"), shingle_words=4, max_distance=4
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word spans that make up each training sequence of 256 to 4,096 words."""
    return plan_sequences(
        Corpus(spark, data_dir).table("documents"), word_count("text")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether each page's URL is allowed by the longest matching rule, falling back to host reputation."""
    verdicts = filter_urls(Corpus(spark, data_dir).table("pages"), URL_RULES)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out fifth of the data."""
    corpus = Corpus(spark, data_dir)
    return _predictions(
        score_toxicity(corpus.table("documents"), corpus.toxicity_model()), MIN_TOXICITY
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    documents = Corpus(spark, data_dir).table("documents")
    schedule = schedule_mix(
        documents, MIXTURE, col("doc_id"), col("source"), word_count("text")
    )
    usage = schedule.groupBy(
        "ticket", col("key").alias("doc_id"), "size", "source_size", "target"
    ).agg(
        (count("position") * col("size")).alias("taken"),
        F.min("position").alias("first_position"),
    )
    return usage.drop("ticket")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest other vectors by cosine similarity for each vector whose id is divisible by 50."""
    embeddings = Corpus(spark, data_dir).table("embeddings")
    return search_index(
        build_index(embeddings), embeddings.filter(col("vec_id") % 50 == 0), k=5
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using token weights learned from pages that mark up their article."""
    pages = Corpus(spark, data_dir).table("pages")
    extracted = extract_main_text(pages, learn_token_weights(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out fifth of the data."""
    corpus = Corpus(spark, data_dir)
    return _predictions(
        score_quality(corpus.table("documents"), corpus.quality_model()), MIN_QUALITY
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out third of the data."""
    corpus = Corpus(spark, data_dir)
    predictions = identify_language(corpus.table("documents"), corpus.language_model())
    return predictions.select("doc_id", LANGUAGE_FOLD.held_out(), "lang_pred", "score")


def _predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", LABEL_FOLD.held_out(), "score", predicted)
