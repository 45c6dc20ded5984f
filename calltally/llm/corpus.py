"""Corpus table access, production settings, and the models trained on the corpus."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, crc32

from calltally.llm.language import LanguageModel, train_language_model
from calltally.llm.mixing import Mixture, round_robin_weights
from calltally.llm.quality import QualityModel, train_quality_model
from calltally.llm.toxicity import ToxicityModel, train_toxicity_model
from calltally.llm.urls import ALLOW, BLOCK, Rule

MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5
MIXTURE = Mixture(round_robin_weights([5, 2, 1]), budget_share=1.5, max_epochs=2)
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


@dataclass(frozen=True)
class HoldoutFold:
    """A fold of documents excluded from training and reserved for model evaluation."""

    folds: int
    remainder: int

    def held_out(self) -> Column:
        """Flag held-out rows using the CRC-32 of ``doc_id`` cast to string. Null ids are never held out."""
        checksum = crc32(col("doc_id").cast("string").cast("binary"))
        return (checksum % self.folds).eqNullSafe(self.remainder).alias("held_out")


LANGUAGE_FOLD = HoldoutFold(3, 1)
LABEL_FOLD = HoldoutFold(5, 0)


@dataclass(frozen=True)
class Corpus:
    """A directory containing the Parquet tables ``documents``, ``labels``, ``pages`` and ``embeddings``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def language_model(self) -> LanguageModel:
        return train_language_model(
            self.table("documents").filter(~LANGUAGE_FOLD.held_out())
        )

    def quality_model(self) -> QualityModel:
        return train_quality_model(
            self._for_training("documents"), self._for_training("labels")
        )

    def toxicity_model(self) -> ToxicityModel:
        """Train on confirmed toxic and unlabelled documents (no negatives), with the smoothed toxic rate as prior."""
        labels = self._for_training("labels")
        toxic_count, labelled_count = labels.agg(
            count_if(col("toxic") == 1), count("toxic")
        ).first()
        prior = (toxic_count + 0.5) / (labelled_count + 5)
        return train_toxicity_model(
            labels.filter(col("toxic") == 1), self._for_training("documents"), prior
        )

    def _for_training(self, name: str) -> DataFrame:
        return self.table(name).filter(~LABEL_FOLD.held_out())
