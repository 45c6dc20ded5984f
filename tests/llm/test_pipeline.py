from collections import Counter
from unittest import mock

from pyspark.sql.functions import concat, lit, unhex

import corpus_pipeline
from calltally.llm import queries
from calltally.llm.corpus import Corpus
from calltally.workspace import materialize
from tests.llm.texts import (
    assert_colliding_columns_preserved,
    column,
    documents,
    make_edge_case_documents,
    with_colliding_columns,
    split_words,
)


def test_each_stage_processes_previous_stage_output(spark, medium_dir, large_dir):
    corpus = Corpus(spark, medium_dir)
    high_quality_df = corpus.table("documents").join(
        corpus.table("labels").filter("quality = 1"), "doc_id", "left_semi"
    )
    clean_rows = list(
        {
            row.text: tuple(row)
            for row in high_quality_df.filter("n_chars > 200").drop("n_chars").collect()
        }.values()
    )
    original = max(clean_rows, key=lambda row: len(row[1]))
    # Synthetic bad records: no detectable language, low-quality text, an exact duplicate and a near duplicate.
    bad_texts = [
        "123 456 !!!",
        original[1].replace(" ", "### "),
        original[1],
        f"{original[1]} postscript",
    ]
    bad_rows = [(10_000 + n, text, "en", "src0") for n, text in enumerate(bad_texts)]
    edge_case_rows = [
        (doc_id and 20_000 + doc_id, *rest)
        for doc_id, *rest in make_edge_case_documents()
    ]

    results = [
        with_colliding_columns(documents(spark, clean_rows + bad_rows + edge_case_rows))
    ]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], large_dir)))
    *document_dfs, sequences_df = results
    for df in document_dfs:
        assert df.dtypes == results[0].dtypes
        assert_colliding_columns_preserved(df)

    _, identified, accepted, deduplicated, mixed = (
        Counter(column(df, "doc_id")) for df in document_dfs
    )
    assert [
        [10_000 + n in ids for n in range(4)]
        for ids in (identified, accepted, deduplicated)
    ] == [
        [False, True, True, True],
        [False, False, True, True],
        [False, False, False, False],
    ]
    assert {row[0] for row in clean_rows} <= set(accepted) and original[
        0
    ] in deduplicated
    assert set(mixed) < set(deduplicated) and 2 in mixed.values()
    packed_words, expected_words = (
        split_words(" ".join(column(df, "text")))
        for df in (sequences_df, document_dfs[-1])
    )
    assert Counter(packed_words) == Counter(expected_words)


def test_run_leaves_only_final_output_in_shared_folder(spark, small_dir, tmp_path):
    with mock.patch("calltally.workspace.shared_folder", return_value=str(tmp_path)):
        sequences_df = corpus_pipeline.run(spark, small_dir)
    assert len(list(tmp_path.iterdir())) == 1
    assert (
        sum(column(sequences_df, "tokens"))
        == len(split_words(" ".join(column(sequences_df, "text"))))
        > 0
    )


def test_jobs_tolerate_invalid_utf8(spark, small_dir, tmp_path):
    # Simulate corruption by appending a single Latin-1 byte to every document and page.
    corpus = Corpus(spark, small_dir)
    invalid_byte = unhex(lit("E9")).cast("string")
    data_dir = str(tmp_path)
    for table, col_name in (("documents", "text"), ("pages", "html")):
        corpus.table(table).withColumn(
            col_name, concat(col_name, invalid_byte)
        ).write.parquet(f"{data_dir}/{table}.parquet")
    corpus.table("labels").write.parquet(f"{data_dir}/labels.parquet")
    assert not corpus_pipeline.run(spark, data_dir).isEmpty()
    assert (
        len(column(queries.toxicity_scores(spark, data_dir), "score"))
        == corpus.table("documents").count()
    )
    assert min(column(queries.main_texts(spark, data_dir), "n_chars")) > 0


def test_empty_corpus_returns_no_sequences(spark, small_dir, tmp_path):
    for name in ("documents", "labels"):
        Corpus(spark, small_dir).table(name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() and "text" in result_df.columns
