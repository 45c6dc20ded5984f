"""Approximate nearest neighbour search by cosine similarity, using random-projection trees and exact reranking.

The trees' splits are fitted on a bounded sample, and every row is then indexed in one leaf of each tree. A query
selects its best leaves from a priority queue shared by all trees. Queries and rows are shuffled into cells of
neighbouring leaves, where each query is scored exactly against the rows in its selected leaves. Neither side is
broadcast or collected, and oversized cells are split into tiles. A search that probes a small part of the index
shuffles only that part.

The number of leaves to probe depends on the data, so it is calibrated against brute force on a small sample.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    broadcast,
    col,
    collect_list,
    count_if,
    desc,
    exists,
    explode,
    isnotnull,
    isnull,
    lit,
    shiftright,
    size,
    xxhash64,
)

from calltally.llm.cosine import Vectors, find_top_k_neighbours
from calltally.llm.forest import Forest
from calltally.llm.samples import sample_by_hash
from calltally.llm.tiles import in_tiles, iter_equal_runs, iter_complete_tiles
from calltally.operators import running_per_key, top_n_per_group
from calltally.operators.arguments import require_columns, require_positive
from calltally.session import BROADCAST_ROWS, get_shuffle_partitions
from calltally.workspace import materialize, materialize_job, release

#: A cell is a subtree of 2**CELL_LEVELS leaves. A query's vector is shuffled once per cell rather than per leaf.
CELL_LEVELS = 7

_TRIALS_PER_TASK = 32
_MATCH_SCHEMA = "query_id long, id long, score double"


@dataclass(frozen=True)
class ForestIndex:
    forest: Forest
    #: All valid rows, materialized: ``id``, ``vector``, ``earlier_copies`` (the number of smaller ids with an
    #: identical vector) and ``leaves`` (the row's leaf in each tree).
    rows: DataFrame
    #: The random sample used to fit the splits, in random order.
    sample: pa.Table


def build_index(
    embeddings: DataFrame,
    trees: int = 8,
    leaf_rows: int = 32,
    sample_rows: int = 16_384,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    seed: int = 0,
) -> ForestIndex:
    """Build an index of ``trees`` trees with about ``leaf_rows`` rows per leaf, fitted on at most ``sample_rows`` rows.

    Ids must be integers. A row is excluded if its id is null, or if its vector is null, is all zeros, contains a null
    or non-finite component, or does not have the most common length. Duplicate ids keep the smallest vector.
    Other columns are ignored, and empty input produces an index that returns no matches.
    """
    for name, value in {
        "trees": trees,
        "leaf_rows": leaf_rows,
        "sample_rows": sample_rows,
    }.items():
        require_positive(name, value)
    valid_df = _select_valid_vectors(embeddings, id_column, vector_column)
    length_counts = (
        valid_df.groupBy(size("vector").alias("length"))
        .count()
        .orderBy(desc("count"), "length")
    )
    dimensions, count = length_counts.first() or (1, 0)
    vectors = valid_df.filter(size("vector") == dimensions)

    sample_hash = xxhash64(lit(seed), "id")
    sampled_df = sample_by_hash(vectors.withColumn("lot", sample_hash), sample_rows)
    sample = (
        _deduplicate_by_id(sampled_df)
        .withColumn("lot", sample_hash)
        .toArrow()
        .sort_by("lot")
    )
    depth = max(0, round(math.log2(max(count, 1) / leaf_rows)))
    forest = Forest.grow(Vectors.of(sample, dimensions).units(), trees, depth, seed)

    def assign_leaves(batches):
        for batch in batches:
            leaves = forest.leaves_of(Vectors.of(batch, dimensions).units())
            yield batch.append_column(
                "leaves",
                _to_list_array(np.arange(len(batch) + 1) * trees, leaves.ravel()),
            )

    def build_index_rows() -> DataFrame:
        ranked = _with_duplicate_rank(vectors)
        return ranked.mapInArrow(
            assign_leaves, f"{_schema_ddl(ranked)}, leaves array<long>"
        )

    return ForestIndex(
        forest, materialize_job(build_index_rows), sample.drop_columns("lot")
    )


def estimate_leaves_for_recall(
    index: ForestIndex, k: int, recall: float = 0.97, trial_queries: int = 256
) -> int:
    """Estimate how many leaves a query must probe to reach the given average ``recall`` at ``k``.

    Ground truth is computed in a single scan by comparing ``trial_queries`` sampled rows with all rows.
    """
    require_positive("k", k)
    forest = index.forest
    trials = Vectors.of(index.sample.slice(0, trial_queries), forest.dimensions)

    def search_brute_force(batches):
        for batch in batches:
            all_pairs = [(np.arange(len(trials.ids)), np.arange(len(batch)))]
            yield find_top_k_neighbours(
                trials, Vectors.of(batch, forest.dimensions), all_pairs, k
            )

    ground_truth = _rank_matches(
        index.rows.select("id", "vector").mapInArrow(search_brute_force, _MATCH_SCHEMA),
        k,
    )
    neighbours = index.rows.join(broadcast(ground_truth), "id")
    neighbour_leaves = materialize(
        neighbours.groupBy("query_id").agg(collect_list("leaves").alias("homes"))
    )
    required_hits = math.ceil(
        min(recall, 1) * (neighbour_leaves.agg(F.sum(size("homes"))).first()[0] or 0)
    )
    unit_vectors = dict(zip(trials.ids.tolist(), trials.units()))

    def compute_hit_depths(batches, max_leaves: int):
        for batch in batches:
            for trial in batch.to_pylist():
                probe_order = itertools.islice(
                    forest.leaves_near(unit_vectors[trial["query_id"]]), max_leaves
                )
                yield pa.record_batch(
                    [
                        pa.array(
                            _first_hit_depths(probe_order, trial["homes"]), pa.int64()
                        )
                    ],
                    ["visits"],
                )

    # A few neighbours may be very deep in the priority queue, so raise the probe limit only as needed.
    repartitioned, hit_depths, max_leaves = (
        neighbour_leaves.repartition(math.ceil(trial_queries / _TRIALS_PER_TASK)),
        [],
        4_096,
    )
    while len(hit_depths) < required_hits:
        hits = repartitioned.mapInArrow(
            partial(compute_hit_depths, max_leaves=max_leaves), "visits long"
        )
        hit_depths, max_leaves = (
            sorted(row.visits for row in hits.collect()),
            8 * max_leaves,
        )
    release(neighbour_leaves)
    return max([forest.trees, *hit_depths[:required_hits]])


def search_index(
    index: ForestIndex,
    queries: DataFrame,
    k: int,
    leaves: int | None = None,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    tile_rows: int = 8_192,
) -> DataFrame:
    """Find each query's ``k`` nearest neighbours by probing its best ``leaves`` leaves.

    The output columns are ``query_id``, a 1-based ``rank``, the neighbour's id and ``score``.

    ``leaves`` defaults to the result of :func:`estimate_leaves_for_recall`. The score is the exact cosine similarity
    in double precision, with ties broken by the smaller id. A query never matches a row with its own id. Queries
    with fewer than ``k`` matches are retried with more leaves until the index is exhausted. Queries that
    :func:`build_index` would exclude return no rows.
    """
    require_positive("k", k)
    leaves = leaves or estimate_leaves_for_recall(index, k)
    valid_df = _select_valid_vectors(queries, id_column, vector_column).filter(
        size("vector") == index.forest.dimensions
    )
    pending = materialize(_deduplicate_by_id(valid_df))
    # Identical vectors tie, so only the k + 1 smallest ids can be returned, regardless of the number of duplicates.
    entries = index.rows.filter(col("earlier_copies") <= k)

    results = []
    while True:
        matches = _search_leaves(index.forest, entries, pending, k, leaves, tile_rows)
        completed_ids = matches.filter(col("rank") == k).select("query_id")
        pending = materialize(pending.join(completed_ids.toDF("id"), "id", "left_anti"))
        if leaves >= index.forest.leaf_count or pending.isEmpty():
            break
        results.append(matches.join(completed_ids, "query_id", "left_semi"))
        leaves *= 4
    release(pending)
    for result in results:
        matches = matches.unionByName(result)
    return matches.select(
        "query_id", col("rank").cast("int"), col("id").alias(id_column), "score"
    )


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    require_columns(df, [id_column, vector_column])
    vector = col("vector")
    # NaN sorts above infinity, so checking the min and max detects any non-finite component.
    min_value = array_min(vector)
    max_value = array_max(vector)
    is_finite = (
        (min_value > -math.inf) & (max_value < math.inf) & ~exists(vector, isnull)
    )
    renamed = df.select(col(id_column).cast("long"), vector_column).toDF("id", "vector")
    return renamed.filter(
        isnotnull("id") & is_finite & ((min_value != 0) | (max_value != 0))
    )


def _first_hit_depths(
    probe_order: Iterable[int], neighbour_leaves: list[list[int]]
) -> list[int]:
    """Return the number of leaves probed when each neighbour is first found, given the leaves that contain it."""
    hit_depths = []
    for depth, leaf in enumerate(probe_order, 1):
        remaining = [leaves for leaves in neighbour_leaves if leaf not in leaves]
        hit_depths += [depth] * (len(neighbour_leaves) - len(remaining))
        if not (neighbour_leaves := remaining):
            break
    return hit_depths


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def _with_duplicate_rank(vectors: DataFrame) -> DataFrame:
    """Deduplicate by id and add ``earlier_copies``. Rows known to have a unique id and vector are not shuffled."""
    unique_id_df, duplicate_id_df = _split_by_key_uniqueness(vectors, col("id"))
    unique_df, duplicate_df = _split_by_key_uniqueness(
        unique_id_df.union(materialize(_deduplicate_by_id(duplicate_id_df))),
        xxhash64("vector"),
    )
    with_ones = materialize(duplicate_df.withColumn("one", lit(1)))
    ranked = running_per_key(
        with_ones, "vector", ["id"], F.sum, "one", "earlier_copies"
    ).drop("one")
    return ranked.unionByName(unique_df, allowMissingColumns=True).fillna(0)


def _split_by_key_uniqueness(df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` is known to be unique and possible duplicates. Only keys are shuffled.

    If there are too many duplicate keys to broadcast, the split would itself require shuffling the rows, so all
    rows are treated as possible duplicates.
    """
    duplicate_keys = materialize(
        df.groupBy(key.alias("repeated")).count().filter(col("count") > 1).drop("count")
    )
    if duplicate_keys.count() > BROADCAST_ROWS.of(df.sparkSession):
        return df.limit(0), df
    lookup = broadcast(duplicate_keys)
    join_condition = key == col("repeated")
    return df.join(lookup, join_condition, "left_anti"), df.join(
        lookup, join_condition, "left_semi"
    )


def _schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)


def _to_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    deduplicated = matches.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    return top_n_per_group(deduplicated, "query_id", "score", k, ties="id")


def _search_leaves(
    forest: Forest,
    entries: DataFrame,
    queries: DataFrame,
    k: int,
    leaves: int,
    tile_rows: int,
) -> DataFrame:
    """Return a materialized DataFrame of each query's top ``k`` matches, ranked."""
    cell_levels = min(CELL_LEVELS, forest.depth)

    def choose_leaves(batches):
        for batch in batches:
            for row_index, unit_vector in enumerate(
                Vectors.of(batch, forest.dimensions).units()
            ):
                leaf_ids = np.sort(
                    np.fromiter(
                        itertools.islice(forest.leaves_near(unit_vector), leaves),
                        np.int64,
                    )
                )
                offsets = np.r_[
                    np.unique(leaf_ids >> cell_levels, return_index=True)[1],
                    len(leaf_ids),
                ]
                by_cell = _to_list_array(
                    np.array([0, len(offsets) - 1]), _to_list_array(offsets, leaf_ids)
                )
                yield batch.slice(row_index, 1).append_column("by_cell", by_cell)

    def rerank(batches):
        for tiles in iter_complete_tiles(batches):
            for run in iter_equal_runs(tiles["tile"].to_numpy()):
                tile = tiles[run]
                probes, candidates = tile.filter(tile["is_probe"]), tile.filter(
                    pc.invert(tile["is_probe"])
                )
                sides = (
                    Vectors.of(side, forest.dimensions) for side in (probes, candidates)
                )
                yield find_top_k_neighbours(
                    *sides, _iter_leaf_groups(probes["leaves"], candidates["leaves"]), k
                )

    # Leaf selection is CPU-heavy relative to the size of the queries, so stop Spark from coalescing their partitions.
    repartitioned = queries.repartition(
        get_shuffle_partitions(queries.sparkSession), "id"
    )
    query_leaves = materialize(
        repartitioned.mapInArrow(
            choose_leaves, f"{_schema_ddl(queries)}, by_cell array<array<long>>"
        )
    )
    probe_df = query_leaves.select(
        "id", "vector", explode("by_cell").alias("leaves"), lit(True).alias("is_probe")
    )
    entry_df = entries.withColumn("leaf", explode("leaves")).select(
        "id", "vector", array("leaf"), lit(False)
    )
    combined = probe_df.union(entry_df).withColumn(
        "cell", shiftright(col("leaves")[0], cell_levels)
    )
    is_probe = col("is_probe")
    cell_sizes = materialize(
        combined.groupBy("cell").agg(
            count_if(~is_probe).alias("entries"), count_if(is_probe).alias("probes")
        )
    )
    probed_cells = cell_sizes.filter(col("probes") > 0).select("cell")
    # Prune unprobed cells only with a broadcast join; otherwise pruning would cost the shuffle it is meant to avoid.
    if probed_cells.count() <= BROADCAST_ROWS.of(queries.sparkSession):
        combined = combined.join(broadcast(probed_cells), "cell", "left_semi")
    matches = materialize(
        _rank_matches(
            in_tiles(combined, cell_sizes, "id", tile_rows).mapInArrow(
                rerank, _MATCH_SCHEMA
            ),
            k,
        )
    )
    release(query_leaves, cell_sizes)
    return matches


def _iter_leaf_groups(
    query_leaves: pa.ChunkedArray, entry_leaves: pa.ChunkedArray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each leaf in a tile, yield the indices of the queries that probe it and of the entries it contains."""
    query_leaves = query_leaves.combine_chunks()
    query_leaf_ids = np.asarray(pc.list_flatten(query_leaves))
    query_indices = np.asarray(pc.list_parent_indices(query_leaves))
    entry_leaf_ids = np.asarray(pc.list_flatten(entry_leaves))
    query_order = np.argsort(query_leaf_ids)
    entry_order = np.argsort(entry_leaf_ids)
    query_leaf_ids = query_leaf_ids[query_order]
    entry_leaf_ids = entry_leaf_ids[entry_order]
    for run in iter_equal_runs(query_leaf_ids):
        start, end = np.searchsorted(
            entry_leaf_ids, query_leaf_ids[run.start] + np.arange(2)
        )
        if end > start:
            yield query_indices[query_order[run]], entry_order[start:end]
