import itertools
import math
from unittest import mock

import numpy as np
import pytest

from calltally.llm import queries
from calltally.llm.forest import Forest
from calltally.llm.neighbours import (
    build_index,
    estimate_leaves_for_recall,
    search_index,
)
from calltally.llm.tiles import in_tiles
from calltally.session import BROADCAST_ROWS
from tests.llm.texts import with_colliding_columns
from tests.support import assert_rows_equal, create_df, collect_rows, settings

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(rows, query_ids, k):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows])
    normalised = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    result = []
    for query_id in query_ids:
        scores = (normalised * normalised[ids == query_id]).sum(axis=1)
        top_k_indices = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][
            :k
        ]
        result += [
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_k_indices, 1)
        ]
    return result


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def unit_vectors(count, dimensions):
    vectors = np.random.default_rng(0).normal(size=(count, dimensions))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_leaf_traversal_starts_at_assigned_leaves_and_visits_each_leaf_once():
    sample = unit_vectors(64, 4)
    forest = Forest.grow(sample, trees=3, depth=7, seed=0)
    for vector, assigned_leaves in zip(sample, forest.leaves_of(sample)):
        visit_order = list(forest.leaves_near(vector))
        assert visit_order[:3] == assigned_leaves.tolist()
        assert sorted(visit_order) == list(range(3 * 2**7))


def test_tree_splits_are_balanced():
    sample = unit_vectors(512, 16)
    assert set(
        np.bincount(
            Forest.grow(sample, trees=2, depth=4, seed=1).leaves_of(sample).ravel()
        )
    ) == {32}


def test_search_has_high_recall_and_exact_scores_on_sample_embeddings(
    spark, medium_dir
):
    rows = collect_rows(spark.read.parquet(f"{medium_dir}/embeddings.parquet"))
    query_ids = [row[0] for row in rows if row[0] % 50 == 0]
    result_df = queries.nearest_neighbours(spark, medium_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    neighbours = collect_rows(result_df)
    assert sorted(row[:2] for row in neighbours) == list(
        itertools.product(sorted(query_ids), range(1, 6))
    )
    assert recall(neighbours, brute_force_knn(rows, query_ids, 5)) >= 0.9
    exact_scores = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in brute_force_knn(rows, query_ids, len(rows))
    }
    assert all(
        score == pytest.approx(exact_scores[query_id, vec_id], abs=1e-14)
        for query_id, _, vec_id, score in neighbours
    )


def test_clustered_vectors_need_few_leaves_despite_many_duplicates(spark, spread_out):
    rng = np.random.default_rng(1)
    vectors = np.repeat(unit_vectors(100, 24), 20, axis=0) + rng.normal(
        0, 0.05, (2_000, 24)
    )
    rows = list(enumerate([*vectors.tolist(), *[vectors[0].tolist()] * 1_000]))
    embeddings_df = create_df(spark, rows, EMBEDDINGS_SCHEMA)
    index = build_index(embeddings_df, leaf_rows=16, sample_rows=1_000)
    num_leaves = estimate_leaves_for_recall(index, 5)
    assert num_leaves < index.forest.leaf_count / 20

    neighbours = collect_rows(
        search_index(
            index, embeddings_df.filter("vec_id % 25 = 0"), 5, num_leaves, tile_rows=300
        )
    )
    assert recall(neighbours, brute_force_knn(rows, range(0, 3_000, 25), 5)) >= 0.9
    assert [row[2] for row in sorted(neighbours) if row[0] == 2_000] == [
        0,
        2_001,
        2_002,
        2_003,
        2_004,
    ]


def test_single_query_shuffles_only_probed_cells(spark):
    embeddings_df = create_df(
        spark, list(enumerate(unit_vectors(4_096, 16).tolist())), EMBEDDINGS_SCHEMA
    )
    index = build_index(embeddings_df, trees=4, leaf_rows=4)
    query_df = embeddings_df.filter("vec_id = 0")
    with mock.patch(
        "calltally.llm.neighbours.in_tiles", wraps=in_tiles
    ) as in_tiles_spy:
        with mock.patch("calltally.llm.neighbours.release"):
            neighbours = collect_rows(search_index(index, query_df, 2, leaves=4))
        with settings(spark, {BROADCAST_ROWS.key: 3}):
            assert_rows_equal(search_index(index, query_df, 2, leaves=4), neighbours)
    assert [
        call.args[0].filter("not is_probe").count()
        for call in in_tiles_spy.call_args_list
    ] == [4 * 512, 4 * 4_096]


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_index_deduplicates_ids_and_counts_preceding_duplicate_vectors(
    spark, broadcast_rows
):
    common_vec = [1.0, 0.0]
    other_vec = [2.0, 1.0]
    unique_vec = [3.0, 1.0]
    rows = [
        (5, common_vec),
        (1, other_vec),
        (1, common_vec),
        (3, [1.0, -0.0]),
        (4, other_vec),
        (4, other_vec),
        (2, unique_vec),
    ]
    with settings(spark, {BROADCAST_ROWS.key: broadcast_rows}):
        indexed_df = build_index(create_df(spark, rows, EMBEDDINGS_SCHEMA)).rows.select(
            "id", "vector", "earlier_copies"
        )
    assert sorted(collect_rows(indexed_df)) == [
        (1, common_vec, 0),
        (2, unique_vec, 0),
        (3, common_vec, 1),
        (4, other_vec, 0),
        (5, common_vec, 2),
    ]


def test_search_expands_when_query_has_too_few_candidates(spark):
    rows = list(enumerate(unit_vectors(32, 5).tolist()))
    embeddings_df = create_df(spark, rows, EMBEDDINGS_SCHEMA)
    neighbours_df = search_index(
        build_index(embeddings_df, trees=1, leaf_rows=8), embeddings_df, 31, leaves=1
    )
    assert_rows_equal(neighbours_df, brute_force_knn(rows, range(32), 31))


def test_search_excludes_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [(0, [1.0, 0.0]), (2, [1.0, 1.0]), (2, [1.0, 1.0]), (1, [4.0, 4.0])]
    valid_rows += [(3, [2e200, 2e200]), (4, [-1e-200, 0.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, -math.inf],
        [1.0, 0.0, 0.0],
    ]
    embeddings_df = with_colliding_columns(
        create_df(
            spark,
            [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])],
            EMBEDDINGS_SCHEMA,
        )
    )
    neighbours = sorted(
        collect_rows(
            search_index(
                build_index(embeddings_df),
                embeddings_df.filter("vec_id = 0 or vec_id > 9"),
                5,
            )
        )
    )
    assert [row[:2] for row in neighbours] == [(0, 1), (0, 2), (0, 3), (0, 4)]
    assert [row[2] for row in neighbours if row[2] != 3] == [1, 2, 4]
    assert [row[3] for row in neighbours] == pytest.approx([0.5**0.5] * 3 + [-1])


def test_empty_input_returns_no_neighbours(spark):
    embeddings_df = create_df(spark, [], EMBEDDINGS_SCHEMA)
    assert search_index(build_index(embeddings_df), embeddings_df, 5).isEmpty()
