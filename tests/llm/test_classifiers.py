"""Tests for the language, quality and toxicity classifiers. All languages, junk text and insults are synthetic."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from calltally.llm import queries
from calltally.llm.corpus import LABEL_FOLD, LANGUAGE_FOLD, Corpus
from calltally.llm.language import (
    UNKNOWN_ODDS,
    identify_language,
    keep_languages,
    train_language_model,
)
from calltally.llm.quality import (
    fit_embeddings,
    keep_good_quality,
    score_quality,
    train_quality_model,
)
from calltally.llm.toxicity import (
    fit_positive_unlabelled,
    non_negative_risk,
    score_toxicity,
    terms,
    train_toxicity_model,
)
from tests.llm.texts import (
    assert_colliding_columns_preserved,
    column,
    documents,
    create_documents_df,
    make_edge_case_documents,
    make_text,
    with_colliding_columns,
)
from tests.support import assert_rows_equal, create_df, get_executed_plan, collect_rows

OTHER_SYLLABLES = ("zhu", "wé", "xi", "qö", "yyg")
INSULTS = ("grubnose", "mudwit", "snarlfug")


def held_out_confusion_matrix(predictions_df, spark, data_dir, label_column):
    """Count the (label, prediction) pairs in the 20% held-out split."""
    rows = predictions_df.join(
        Corpus(spark, data_dir).table("labels"), "doc_id", "left"
    ).collect()
    assert len(rows) == Corpus(spark, data_dir).table("documents").count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    return Counter(
        (row[label_column], row.predicted)
        for row in rows
        if row.held_out and row[label_column] is not None
    )


def test_language_posteriors_match_unhashed_naive_bayes(spark):
    def extract_ngrams(text):
        return [
            f" {text} "[start : start + n]
            for n in (1, 2)
            for start in range(len(text) + 3 - n)
        ]

    train_texts = {"aa": ["abab", "ba b"], "bb": ["bcb"]}
    rows = [
        (0, text, language, None)
        for language, texts in train_texts.items()
        for text in texts
    ]
    model = train_language_model(documents(spark, rows).repartition(3), longest=2)
    odds = {}
    for language, texts in train_texts.items():
        counts = Counter(ngram for text in texts for ngram in extract_ngrams(text))
        likelihoods = [
            (counts[ngram] + 0.1) / (counts.total() + 0.1 * 2**16)
            for ngram in extract_ngrams("c b")
        ]
        odds[language] = len(texts) * math.prod(likelihoods)
    prediction = identify_language(
        create_documents_df(spark, ["C, 12 b!"]), model
    ).first()
    assert prediction.lang_pred == max(odds, key=odds.get)
    unknown_odds = 3 * UNKNOWN_ODDS * 2 ** (-16 * len(extract_ngrams("c b")))
    assert prediction.score == pytest.approx(
        max(odds.values()) / (sum(odds.values()) + unknown_odds), rel=1e-4
    )


def test_language_accuracy_on_held_out_split(spark, medium_dir):
    result_df = queries.document_languages(spark, medium_dir)
    assert "Exchange" not in get_executed_plan(result_df)
    rows = result_df.join(
        Corpus(spark, medium_dir).table("documents"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98


def test_language_filter_rejects_unseen_scripts(spark, small_dir):
    corpus = Corpus(spark, small_dir)
    model = corpus.language_model()
    unseen_scripts_df = create_documents_df(
        spark, ["это не английский текст", "これは別の言語です"]
    )
    assert keep_languages(unseen_scripts_df, model).isEmpty()
    assert set(column(identify_language(unseen_scripts_df, model), "lang_pred")) <= set(
        model.languages
    )
    assert (
        keep_languages(corpus.table("documents"), model).count()
        == corpus.table("documents").count()
    )


def test_language_identification_handles_edge_cases(spark):
    train_rows = [
        (0, make_text(0, 500), "ka", None),
        (1, make_text(1, 500, OTHER_SYLLABLES), "zh", None),
        (2, "1", "no", None),
    ]
    train_rows += [(3, None, "ka", None), (4, "x", None, None)]
    model = train_language_model(with_colliding_columns(documents(spark, train_rows)))
    assert model.languages == ("ka", "zh")
    mixed_language_text = (
        f"{make_text(2, 15_000)} {make_text(3, 45_000, OTHER_SYLLABLES)}"
    )
    docs_df = with_colliding_columns(
        create_documents_df(
            spark,
            [None, "", "12 _ ² ?! \U0001f600", "kalo", "kalo", mixed_language_text],
        )
    )
    result_df = identify_language(docs_df, model)
    assert column(result_df, "lang_pred") == ["und", "und", "und", "ka", "ka", "zh"]
    assert column(result_df, "score")[:3] == [0, 0, 0]
    assert_colliding_columns_preserved(result_df, replaced=["lang_pred", "score"])
    assert column(keep_languages(docs_df, model), "doc_id") == [3, 4, 5]
    assert column(keep_languages(docs_df, model, ["zh"]), "doc_id") == [5]
    assert_colliding_columns_preserved(keep_languages(docs_df, model))


def test_language_model_handles_ties_empty_training_set_and_language_limit(spark):
    duplicates_df = documents(spark, [(1, "same", "b", None), (2, "same", "a", None)])
    for train_df, expected in (
        (duplicates_df, ("a", 0.5)),
        (duplicates_df.limit(0), ("und", 0.0)),
    ):
        predictions_df = identify_language(
            duplicates_df, train_language_model(train_df)
        )
        assert_rows_equal(predictions_df.select("lang_pred", "score"), [expected] * 2)
    with pytest.raises(ValueError, match="more than 1 languages"):
        train_language_model(duplicates_df, max_languages=1)


def test_quality_accuracy_on_held_out_split(spark, medium_dir):
    confusion = held_out_confusion_matrix(
        queries.quality_scores(spark, medium_dir), spark, medium_dir, "quality"
    )
    assert (
        confusion[1, 0] == 0
        and confusion[0, 0] >= 5 * confusion[0, 1]
        and confusion[0, 0] > 0
    )


def test_quality_scoring_uses_full_text_and_handles_edge_cases(spark):
    good_texts = [make_text(n, 80) for n in range(30)]
    junk_texts = [text.replace(" ", "$$$ ") for text in good_texts[:10]] + [
        f"{make_text(n, 1)} " * 80 for n in range(10)
    ]
    model = fit_embeddings(
        pa.array([*good_texts, *junk_texts, ""]), [1] * 30 + [0] * 21, updates=2_000
    )
    trailing_junk_text = (
        f"{make_text(50, 12_000)} {make_text(51, 60_000).replace(' ', '$$$ ')}"
    )
    texts = [
        make_text(40, 50),
        make_text(40, 50),
        make_text(41, 40_000),
        "unseen " * 50,
        trailing_junk_text,
        "",
        None,
    ]
    docs_df = with_colliding_columns(create_documents_df(spark, texts))
    scores = column(score_quality(docs_df, model), "score")
    assert scores[0] == scores[1] and min(scores[:3]) > 0.9 and scores[5:] == [0, 0]
    assert column(keep_good_quality(docs_df, model), "doc_id") == [0, 1, 2]
    assert_colliding_columns_preserved(keep_good_quality(docs_df, model))
    assert score_quality(docs_df.limit(0), model).isEmpty()


def test_conflicting_quality_labels_score_near_one_half(spark):
    texts = [make_text(n, 1 + n) for n in range(20)]
    model = fit_embeddings(pa.array(texts * 2), [0] * 20 + [1] * 20)
    assert column(
        score_quality(create_documents_df(spark, texts), model), "score"
    ) == pytest.approx([0.5] * 20, abs=0.1)


def test_quality_training_ignores_invalid_labels(spark):
    docs_df = with_colliding_columns(documents(spark, make_edge_case_documents()))
    labels_df = create_df(
        spark,
        [(1, 1), (2, 0), (4, None), (5, 7), (None, 1), (99, 0)],
        "doc_id long, quality int",
    )
    assert set(
        column(score_quality(docs_df, train_quality_model(docs_df, labels_df)), "score")
    ) == {0, 0.5}


def test_risk_is_prior_corrected_and_bounded_below_by_positive_loss():
    is_positive = np.array([True, True, False, False])
    logit = math.log(3)
    risk, _ = non_negative_risk(np.array([logit, logit, 0, -logit]), is_positive, 0.2)
    assert risk == pytest.approx(0.2 * 0.25 + (0.375 - 0.2 * 0.75))
    risk, gradient = non_negative_risk(
        np.array([logit, logit, -9, -9]), is_positive, 0.2
    )
    assert risk == pytest.approx(0.2 * 0.25) and not gradient[2:].any()


def test_risk_gradient_matches_finite_differences():
    logits = np.random.default_rng(0).normal(size=9)
    is_positive = np.arange(9) < 3
    risk, gradient = non_negative_risk(logits, is_positive, 0.3)
    perturbed_risks = [
        non_negative_risk(logits + 1e-7 * step, is_positive, 0.3)[0]
        for step in np.eye(9)
    ]
    assert (np.array(perturbed_risks) - risk) / 1e-7 == pytest.approx(
        gradient, abs=1e-6
    )


def test_toxicity_model_detects_unlabelled_positives(spark):
    texts = [
        make_text(n, 60) + (f" {INSULTS[n % 3]}" if n < 150 else "") for n in range(600)
    ]
    positives_df = create_df(
        spark, [*((n,) for n in range(75)), (0,), (None,)], "doc_id long"
    )
    model = train_toxicity_model(
        positives_df,
        with_colliding_columns(create_documents_df(spark, [*texts, None, ""])),
        prior=0.25,
    )
    edge_cases = {
        None: False,
        "": False,
        make_text(1, 40_000): False,
        f"{make_text(1, 40_000)} “Mudwit!” Grubnoses.": True,
    }
    result_df = score_toxicity(
        with_colliding_columns(create_documents_df(spark, [*texts, *edge_cases])), model
    )
    assert [score >= 0.5 for score in column(result_df, "score")] == [
        n < 150 for n in range(600)
    ] + list(edge_cases.values())
    assert_colliding_columns_preserved(result_df, replaced=["score"])


def test_word_and_stem_counts_are_capped_at_three():
    def count_terms(text):
        return sorted(np.unique(next(terms(text, 22)), return_counts=True)[1])

    assert (
        count_terms("") == []
        and count_terms("ox Ox, cat") == [1, 2]
        and count_terms("ox " * 1_000) == [3]
    )
    # Two words, their shared stems "crêp" and "crêpe", and the stem "crêpes".
    assert count_terms("crêpe crêpes") == [1, 1, 1, 2, 2]


def test_toxicity_model_ignores_terms_in_only_two_positives(spark):
    toxic_texts = [
        f"{make_text(n, 60)} {INSULTS[0]} {'harbour ' * 3 * (n < 2)}" for n in range(30)
    ]
    unlabelled_texts = [*toxic_texts, *(make_text(n, 60) for n in range(30, 600))]
    model = fit_positive_unlabelled(
        pa.array(toxic_texts), pa.array(unlabelled_texts), prior=0.05
    )
    scored_df = score_toxicity(
        create_documents_df(
            spark, ["", "harbour " * 3, INSULTS[0], f"{INSULTS[0]} " * 2]
        ),
        model,
    )
    empty_score, benign_score, one_insult_score, two_insults_score = column(
        scored_df, "score"
    )
    assert empty_score == benign_score < 0.5 < one_insult_score < two_insults_score


def test_toxicity_accuracy_on_held_out_split(spark, large_dir):
    confusion = held_out_confusion_matrix(
        queries.toxicity_scores(spark, large_dir), spark, large_dir, "toxic"
    )
    assert confusion[1, 1] > 0.9 * (confusion[1, 1] + confusion[1, 0])
    assert confusion[0, 1] < 0.01 * confusion[0, 0]


def test_toxicity_score_defaults_to_prior_without_positives(spark):
    docs_df = documents(spark, make_edge_case_documents())
    model = train_toxicity_model(docs_df.limit(0), docs_df, prior=0.1)
    assert column(score_toxicity(docs_df, model), "score") == pytest.approx(
        [0.1] * docs_df.count()
    )
    assert score_toxicity(docs_df.limit(0), model).isEmpty()
    with pytest.raises(ValueError, match="prior"):
        train_toxicity_model(docs_df, docs_df, prior=1)


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    corpus = Corpus(spark, small_dir)
    masked_language = when(LANGUAGE_FOLD.held_out(), "xx").otherwise(col("lang"))
    corpus.table("documents").withColumn("lang", masked_language).repartition(
        3
    ).write.parquet(f"{tmp_path}/documents.parquet")
    flipped_labels = {
        name: col(name).bitwiseXOR(LABEL_FOLD.held_out().cast("int"))
        for name in ("quality", "toxic")
    }
    corpus.table("labels").withColumns(flipped_labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    for query in (
        queries.document_languages,
        queries.quality_scores,
        queries.toxicity_scores,
    ):
        assert_rows_equal(
            query(spark, str(tmp_path)), collect_rows(query(spark, small_dir))
        )
