from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from calltally.llm import features
from calltally.llm.quality import subword_features
from calltally.llm.samples import SampleLimit, collect_bottom_k_by_hash, sample_texts
from calltally.llm.tiles import in_tiles, iter_complete_tiles
from tests.llm.texts import create_documents_df, make_text, split_words
from tests.support import create_df, collect_rows


@given(st.text("ab \né\U0001f600", max_size=40))
def test_chunking_preserves_words_and_ngrams(text):
    unchunked_hashes = sorted(
        value for chunk in features.hash_character_ngrams(text, 1, 4) for value in chunk
    )
    with mock.patch.object(features, "STRETCH", 5):
        assert [
            word
            for chunk in features.iter_text_chunks(text)
            for word in split_words(chunk)
        ] == split_words(text)
        assert (
            sorted(
                value
                for chunk in features.hash_character_ngrams(text, 1, 4)
                for value in chunk
            )
            == unchunked_hashes
        )
    ngram_counts = Counter(
        text[start : start + n]
        for n in range(1, 5)
        for start in range(len(text) - n + 1)
    )
    assert sorted(Counter(unchunked_hashes).values()) == sorted(ngram_counts.values())


def test_long_text_without_spaces_yields_all_subwords_in_bounded_chunks():
    chunk_sizes = [len(chunk) for chunk in subword_features("字" * 1_000_000, 18)]
    assert (
        max(chunk_sizes) <= features.STRETCH
        and sum(chunk_sizes) == 1 + 1_000_000 + 999_999
    )


def test_sparse_product_matches_dense_product():
    def featurise(text):
        return (
            features.hashes_to_buckets(chunk, 6)
            for chunk in features.hash_character_ngrams(text, 2, 3)
        )

    texts = [make_text(1, 30_000), None, "", "x", make_text(2, 5)]
    matrix = np.random.default_rng(0).normal(size=(64, 3))
    dense = np.zeros((len(texts), 64))
    for i, text in enumerate(texts):
        for chunk in featurise(text or ""):
            dense[i] += np.bincount(chunk, minlength=64)
    sums, counts = features.sparse_product(pa.array(texts), featurise, matrix)
    assert np.allclose(sums, dense @ matrix)
    assert counts.tolist() == dense.sum(axis=1).tolist()


def test_sample_returns_distinct_untruncated_texts_within_limits_regardless_of_partitioning(
    spark,
):
    texts = (
        [make_text(n, 10) for n in range(60)]
        + ["copy"] * 100
        + [None, make_text(99, 1_000)]
    )
    docs_df = create_documents_df(spark, texts)

    def collect_sample(df, limit):
        return sample_texts(df, None, limit, 0, "doc_id", "text")["text"].to_pylist()

    row_limited_sample = collect_sample(docs_df, SampleLimit(20, 100_000))
    assert len(set(row_limited_sample)) == 20 and set(row_limited_sample) <= set(texts)
    assert row_limited_sample == collect_sample(
        docs_df.repartition(5), SampleLimit(20, 100_000)
    )
    size_limited_sample = collect_sample(docs_df, SampleLimit(1_000, 2_000))
    assert 1_900 < sum(map(len, size_limited_sample)) <= 2_000 and set(
        size_limited_sample
    ) <= set(texts)


def test_prefiltered_bottom_k_matches_full_sort(spark):
    hashes_df = spark.range(200_000).selectExpr("xxhash64(least(id, 130000)) AS lot")
    assert collect_bottom_k_by_hash(hashes_df, 300) == hashes_df.distinct().orderBy(
        "lot"
    ).take(300)


def test_tiles_are_bounded_and_cover_each_probe_entry_pair_in_a_cell_once(spark):
    rows = [
        (cell, is_probe, n)
        for cell, size in ((1, 200), (2, 3))
        for is_probe in (False, True)
        for n in range(size)
    ]
    df = create_df(
        spark,
        [(*row, row[0]) for row in rows],
        "cell long, is_probe boolean, n long, origin long",
    )
    cell_sizes_df = create_df(
        spark, [(1, 200, 200)], "cell long, entries long, probes long"
    )
    tiles = {}
    for tile, is_probe, n, cell in collect_rows(in_tiles(df, cell_sizes_df, "n", 25)):
        tiles.setdefault((tile, cell), ([], []))[is_probe].append(n)
    pair_counts = Counter(
        (cell, a, b)
        for (_, cell), (entries, probes) in tiles.items()
        for a in entries
        for b in probes
    )
    assert len(pair_counts) == 200 * 200 + 3 * 3 and set(pair_counts.values()) == {1}
    assert max(len(side) for tile in tiles.values() for side in tile) < 50


@given(st.lists(st.integers(0, 5)), st.integers(1, 6))
def test_batches_split_only_at_tile_boundaries(tile_ids, batch_size):
    table = pa.table({"tile": pa.array(sorted(tile_ids), pa.int64())})
    batches = [
        batch["tile"].to_pylist()
        for batch in iter_complete_tiles(table.to_batches(batch_size))
    ]
    assert [tile_id for batch in batches for tile_id in batch] == sorted(tile_ids)
    assert sum(len(set(batch)) for batch in batches) == len(set(tile_ids))
