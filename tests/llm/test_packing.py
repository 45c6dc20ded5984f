import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from calltally.llm import queries
from calltally.llm.packing import LENGTHS, pack_best_fit, pack_texts, plan_sequences
from tests.llm.texts import (
    documents,
    make_edge_case_documents,
    with_colliding_columns,
    split_words,
)
from tests.support import create_df, collect_rows

#: Cost by sequence length. The cost per token is lowest at length 10 and highest at length 4.
COSTS = {4: 6.0, 10: 11.0, 20: 25.0}


def reference_best_fit(sizes):
    bins, assignments = [], []
    for size in sizes:
        candidates = [
            (length - load, n)
            for n, (length, load) in enumerate(bins)
            if load + size <= length
        ]
        if not candidates:
            bins.append([10 if size <= 10 else 20, 0])
        assignments.append(min(candidates)[1] if candidates else len(bins) - 1)
        bins[assignments[-1]][1] += size
    return assignments, [
        min(length for length in COSTS if length >= load) for _, load in bins
    ]


def assert_valid_packing(sequences, sizes, lengths):
    """Assert that each token is packed once, documents are split only when necessary, and capacities are minimal."""
    max_len = max(lengths)
    expected = [
        (doc, start, min(max_len, size - start))
        for doc, size in sizes
        for start in range(0, size or 0, max_len)
    ]
    chunks = [
        chunk
        for row in sequences
        for chunk in zip(row.doc_ids, row.starts, row.lengths)
    ]
    assert Counter(chunks) == Counter(expected)
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    for row in sequences:
        assert row.tokens == sum(row.lengths)
        assert row.capacity == min(length for length in lengths if length >= row.tokens)


def test_best_fit_picks_tightest_bin_opens_cheapest_length_and_shrinks_last_bin():
    assert pack_best_fit([14, 7, 5, 3, 2, 1], COSTS) == (
        [0, 1, 0, 1, 2, 0],
        [20, 10, 4],
    )


@given(st.lists(st.integers(1, 20)))
def test_best_fit_matches_brute_force(sizes):
    assert pack_best_fit(sizes, COSTS) == reference_best_fit(sizes)


def test_packs_sample_documents_with_little_padding(spark, medium_dir):
    sizes = [
        (row[0], len(split_words(row[1])))
        for row in collect_rows(spark.read.parquet(f"{medium_dir}/documents.parquet"))
    ]
    sequences = queries.packed_sequences(spark, medium_dir).collect()
    assert_valid_packing(sequences, sizes, LENGTHS)
    assert sum(row.tokens for row in sequences) > 0.99 * sum(
        row.capacity for row in sequences
    )
    assert len({row.capacity for row in sequences}) > 2


def test_multi_batch_packing_is_independent_of_partitioning(spark):
    rng = random.Random(0)
    sizes = [(n, rng.randint(1, 45)) for n in range(300)]
    sizes_df = create_df(spark, sizes, "doc_id long, n int")
    input_dfs = (sizes_df, sizes_df.repartition(7))
    first, second = (
        plan_sequences(df, "n", COSTS, load_tokens=200).collect() for df in input_dfs
    )
    assert_valid_packing(first, sizes, COSTS)
    assert sorted(first) == sorted(second)


def test_handles_edge_case_sizes_and_heavily_duplicated_row(spark, spread_out):
    sizes = [
        (1, None),
        (2, 0),
        (3, -5),
        (4, 20),
        (5, 21),
        (None, 3),
        (None, 3),
        *[(6, 7)] * 400,
    ]
    sizes_df = with_colliding_columns(create_df(spark, sizes, "doc_id long, n int"))
    assert_valid_packing(
        plan_sequences(sizes_df, "n", COSTS, load_tokens=100).collect(), sizes, COSTS
    )


def test_packed_texts_round_trip(spark):
    rows = make_edge_case_documents() + [(9, " lead\n\nand " * 3_000, "en", "a")]
    sequences = pack_texts(
        with_colliding_columns(documents(spark, rows)), separator="\x00"
    ).collect()
    assert_valid_packing(
        sequences, [(row[0], len(split_words(row[1]))) for row in rows], LENGTHS
    )
    chunks = [
        chunk
        for row in sequences
        for chunk in zip(row.starts, row.doc_ids, row.lengths, row.text.split("\x00"))
    ]
    assert all(len(split_words(text)) == length for _, _, length, text in chunks)
    for doc_id, text, *_ in rows:
        if doc_id in (4, 5, 6, 9):
            assert (
                "".join(
                    chunk[3]
                    for chunk in sorted(chunk for chunk in chunks if chunk[1] == doc_id)
                )
                == text
            )


def test_empty_input_returns_no_sequences(spark):
    assert pack_texts(documents(spark, [])).isEmpty()


def test_requires_at_least_one_sequence_length(spark):
    with pytest.raises(ValueError, match="shortest length"):
        pack_texts(documents(spark, []), costs={})
