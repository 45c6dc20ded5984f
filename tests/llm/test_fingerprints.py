import pytest
from pyspark.sql.functions import lit

from calltally.llm.fingerprints import (
    containment,
    containment_in_corpus,
    fingerprint_documents,
    merge_sketches,
    sketch,
    sketch_to_hex,
)
from tests.llm.texts import (
    assert_colliding_columns_preserved,
    documents,
    create_documents_df,
    make_edge_case_documents,
    make_text,
    with_colliding_columns,
    split_words,
)
from tests.support import assert_rows_equal, create_df, get_executed_plan, collect_rows


def shingles(text):
    words = split_words((text or "").lower())
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def test_sketch_keeps_hashes_below_threshold_or_falls_back_to_minimum(spark):
    docs_df = documents(
        spark, make_edge_case_documents() + [(9, "a b c d e " * 50, "en", "a")]
    )
    sketches_df = docs_df.select(
        "text", sketch("text", 1), sketch("text"), sketch_to_hex(sketch("text"))
    )
    for text, all_hashes, sampled_hashes, sketch_hex in collect_rows(sketches_df):
        assert len(all_hashes) == len(shingles(text))
        assert sampled_hashes == (
            [value for value in all_hashes if value < 2**60] or all_hashes[:1]
        )
        assert sketch_hex == "".join(
            f"{value:016x}" for value in sorted(sampled_hashes)
        )


def test_estimates_containment_for_texts_of_very_different_lengths(spark):
    passage = make_text(1, 1_200)
    book = make_text(2, 60_000)
    half_passage = " ".join(passage.split()[:600])
    pairs = [
        (passage, text)
        for text in (f"{book} {passage.upper()}", f"{half_passage}\n{book}", book)
    ]
    pairs.append((f"{book} {half_passage}", half_passage))
    estimates = collect_rows(
        create_df(spark, pairs, "a string, b string").select(
            containment(sketch("a"), sketch("b"))
        )
    )
    expected = [len(shingles(a) & shingles(b)) / len(shingles(a)) for a, b in pairs]
    assert estimates[0] == (1.0,)
    assert [estimate for (estimate,) in estimates] == pytest.approx(
        expected, rel=0.25, abs=0.003
    )


def test_containment_handles_short_empty_and_null_texts(spark):
    cases = [
        ("a b", "A\tb", 1.0),
        ("a b", "a c", 0.0),
        (None, "", 1.0),
        ("", "a", 0.0),
        ("a", None, 0.0),
    ]
    pairs_df = create_df(spark, [case[:2] for case in cases], "a string, b string")
    assert_rows_equal(
        pairs_df.select("*", containment(sketch("a"), sketch("b"))), cases
    )


def test_merged_sketches_match_full_text_sketch_even_when_downsampled(spark):
    word_lists = [
        make_text(n, size).split() for n, size in enumerate([10] * 20 + [2_000])
    ]
    split_texts = [
        (" ".join(words[:7]), " ".join(words[3:]), " ".join(words))
        for words in word_lists
    ]
    df = create_df(spark, split_texts, "a string, b string, whole string")
    for fraction in (1 / 8, 1 / 64):
        merged = merge_sketches(sketch("a"), sketch("b"), lit(None), fraction=fraction)
        assert df.filter(merged == sketch("whole", fraction)).count() == len(word_lists)


def test_corpus_containment_matches_passages_across_documents(spark, spread_out):
    passages = [make_text(n, 800) for n in range(3)]
    corpus_df = fingerprint_documents(
        create_documents_df(spark, [passages[0]] * 20 + [passages[1], None])
    )
    texts = [f"{passages[0]} {passages[1]}"] * 10 + [
        f"{passages[1]} {passages[2]}",
        passages[2],
        None,
    ]
    containment_by_id = dict(
        collect_rows(
            containment_in_corpus(
                fingerprint_documents(create_documents_df(spark, texts)), corpus_df
            )
        )
    )
    assert [containment_by_id[n] for n in range(13)] == pytest.approx(
        [1] * 10 + [0.5, 0, 0], abs=0.1
    )


def test_fingerprinting_preserves_rows_and_columns_without_python_udfs_or_shuffles(
    spark, small_dir
):
    result_df = fingerprint_documents(
        with_colliding_columns(documents(spark, make_edge_case_documents()))
    )
    assert result_df.count() == len(make_edge_case_documents())
    assert_colliding_columns_preserved(result_df, replaced=["sketch"])
    assert fingerprint_documents(documents(spark, [])).isEmpty()
    plan = get_executed_plan(
        fingerprint_documents(spark.read.parquet(f"{small_dir}/documents.parquet"))
    )
    assert "Python" not in plan and "Exchange" not in plan
