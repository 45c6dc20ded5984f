import itertools
import random
import re

import pytest
import xxhash

from calltally.llm import queries
from calltally.llm.simhash import (
    TILE_ROWS,
    choose_segments_by_cost,
    split_into_segments,
    drop_near_duplicates,
    find_hamming_edges,
    near_duplicate_groups,
)
from tests.llm.texts import (
    assert_colliding_columns_preserved,
    documents,
    make_edge_case_documents,
    make_text,
    with_colliding_columns,
    split_words,
)
from tests.support import (
    assert_rows_equal,
    create_df,
    brute_force_components,
    collect_rows,
)


def reference_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [" ".join(words[n : n + 4]) for n in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows]
    component_ids = {}
    for component in brute_force_components(
        {value for _, value in fingerprints}, lambda a, b: (a ^ b).bit_count() <= 4
    ):
        ids = [
            doc_id
            for doc_id, value in fingerprints
            if value in component and doc_id is not None
        ]
        component_ids.update(dict.fromkeys(component, min(ids, default=None)))
    return [
        (doc_id, f"{value:016x}", component_ids[value])
        for doc_id, value in fingerprints
    ]


def make_near_duplicates():
    words = make_text(1, 1_500).split()
    return [
        (100 + n, " ".join([*words[: 30 * n], "edit", *words[30 * n :]]), "en", "a")
        for n in range(40)
    ]


def test_groups_match_brute_force_on_sample_documents(spark, small_dir):
    rows = collect_rows(spark.read.parquet(f"{small_dir}/documents.parquet"))
    expected = reference_groups(rows)
    assert len({component for _, _, component in expected}) < len(rows)
    assert_rows_equal(queries.simhash_groups(spark, small_dir), expected)


def test_groups_match_brute_force_on_edge_cases_and_large_duplicate_group(
    spark, spread_out
):
    rows = (
        make_edge_case_documents()
        + make_near_duplicates()
        + [(200 + n, "The  SAME\ntext", "en", "a") for n in range(30)]
    )
    assert_rows_equal(
        near_duplicate_groups(with_colliding_columns(documents(spark, rows))),
        reference_groups(rows),
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    input_df = with_colliding_columns(
        documents(
            spark,
            make_edge_case_documents() + [(9, make_text(7, 60).upper(), "de", "z")],
        )
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        [(1,), (4,), (5,), (6,), (7,), (8,), (8,), (None,)],
    )
    assert_colliding_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(("segments", "max_distance"), [(2, 4), (3, 4), (4, 6)])
def test_index_matches_all_pairs_components_with_fewer_edges(
    spark, segments, max_distance
):
    rng = random.Random(segments)

    def flip_random_bits(value, bits, count):
        return value ^ sum(1 << bit for bit in rng.sample(bits, count))

    steps = rng.choices([max_distance, max_distance + 1], [4, 1], k=150)
    chain = itertools.accumulate(
        steps, lambda prev, step: flip_random_bits(prev, range(64), step), initial=0
    )
    center = rng.getrandbits(64)
    values = {
        *chain,
        *(flip_random_bits(center, range(12), rng.randint(0, 5)) for _ in range(600)),
    }
    df = create_df(
        spark, [(value - (value >> 63 << 64),) for value in values], "fingerprint long"
    )
    edges = {
        (a % 2**64, b % 2**64)
        for a, b in collect_rows(
            find_hamming_edges(df, max_distance, segments, tile_rows=60)
        )
    }

    expected = brute_force_components(
        values, lambda a, b: (a ^ b).bit_count() <= max_distance
    )
    assert set(
        brute_force_components(values, lambda a, b: (a, b) in edges or (b, a) in edges)
    ) == set(expected)
    assert len(edges) < 10 * len(values)


@pytest.mark.parametrize("max_distance", range(9))
def test_segments_are_contiguous_and_satisfy_pigeonhole_bound(max_distance):
    for count in range(2, 7):
        segments = split_into_segments(count, max_distance)
        assert sum(segment.radius + 1 for segment in segments) == max_distance + 1
        assert all(
            a.offset + a.width == b.offset for a, b in itertools.pairwise(segments)
        )


def test_segment_width_grows_with_row_count():
    assert [segment.width for segment in choose_segments_by_cost(10**6, 4)] == [
        22,
        21,
        21,
    ]
    assert [segment.width for segment in choose_segments_by_cost(10**11, 4)] == [32, 32]


@pytest.mark.parametrize("min_cells", [0, 2**12, 2**23, 2**40])
def test_each_flip_mask_belongs_to_one_sector_and_preserves_fixed_bits(min_cells):
    for segment in [
        *split_into_segments(2, 4),
        *split_into_segments(3, 4),
        *split_into_segments(64, 2),
    ]:
        sectors = segment.sectors(min_cells)
        assert sorted(mask for sector in sectors for mask in sector.flips) == sorted(
            segment.flips()
        )
        assert not any(
            mask & sector.fixed for sector in sectors for mask in sector.flips
        )


@pytest.mark.parametrize(("fingerprints", "copies"), [(10**6, 5), (10**11, 32)])
def test_shuffle_replication_is_bounded_and_buckets_fit_in_one_tile(
    fingerprints, copies
):
    segments = choose_segments_by_cost(fingerprints, 4)
    sectors = [
        sector
        for segment in segments
        for sector in segment.sectors(2 * fingerprints / TILE_ROWS)
    ]
    assert len(sectors) == copies
    assert all(
        fingerprints / 2 ** sector.fixed.bit_count() <= TILE_ROWS for sector in sectors
    )


@pytest.mark.parametrize("segments", [2, 3])
def test_finds_isolated_pairs_regardless_of_differing_bit_positions(spark, segments):
    rng = random.Random(0)
    base_values = [rng.getrandbits(64) for _ in range(5_000)]
    pairs = [
        (a, a ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))))
        for a in base_values
    ]
    df = create_df(
        spark,
        [(value - (value >> 63 << 64),) for pair in pairs for value in pair],
        "fingerprint long",
    )
    edges = {
        frozenset((a % 2**64, b % 2**64))
        for a, b in collect_rows(find_hamming_edges(df, 4, segments))
    }
    assert edges == {frozenset((a, b)) for a, b in pairs if (a ^ b).bit_count() <= 4}
