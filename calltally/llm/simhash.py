"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

Two fingerprints that differ in few bits differ in even fewer within at least one of their segments. So each
segment gets a hash table, each fingerprint probes the small Hamming ball around each of its segments, and the
candidates are verified on all 64 bits (Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index
Hashing", 2012). The search has no false negatives.

Probes are never shuffled. A Hamming ball is split into a few probe groups, each of which keeps most of the
segment's bits fixed. Fingerprints that agree on those bits form a cell and go to the same task, which then holds
every bucket that the group's probes can reach.

Texts are read once and never shuffled. Fingerprints are deduplicated before the search, oversized cells are split
into tiles, and each task emits a spanning forest instead of every edge it finds.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    isnull,
    lower,
    lpad,
    posexplode,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from calltally.llm.columns import deduplicate_by_key, row_key
from calltally.llm.features import iter_texts, iter_text_chunks
from calltally.llm.tiles import (
    assign_self_join_tiles,
    iter_equal_runs,
    iter_complete_tiles,
)
from calltally.operators import connected_components, salted_join
from calltally.operators.arguments import require_columns, require_positive
from calltally.workspace import materialize, release

BITS = 64
HASH_SEED = 42
#: Cells with more fingerprints than this are split into tiles.
TILE_ROWS = 20_000
#: Batch sizes for counting shingle hash bits and for verifying candidate pairs.
_SHINGLE_BLOCK, _PAIR_BLOCK = 60_000, 500_000
#: Approximate cost of one probe, including its share of the shuffle, measured in candidate verifications.
_PROBE_COST = 100


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash fingerprint of a whole text as a signed long.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in more than half of
    the XXH64 hashes of the space-joined shingles, including repeats. A text shorter than ``shingle_words`` words
    forms one shingle; null texts and texts without words have fingerprint 0.
    """
    require_positive("shingle_words", shingle_words)

    @arrow_udf("long")
    def simhash_fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(value, shingle_words) for value in iter_texts(texts)],
            pa.int64(),
        )

    return simhash_fingerprint(text)


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` (16 hex digits) and ``component_id`` (the minimum id in its group).

    A group is a connected component of fingerprints linked when they differ in at most ``max_distance`` bits. Null
    and empty texts have fingerprint 0 and are linked like any other. Duplicate rows are preserved. Null ids sort
    last, so ``component_id`` is null only if every id in the group is null. Other columns are ignored.
    """
    members = _assign_groups(
        documents, shingle_words, max_distance, id_column, text_column
    )
    hex_digits = lower(lpad(F.hex("fingerprint"), BITS // 4, "0"))
    return members.select(
        col("key.id").alias(id_column),
        hex_digits.alias("fingerprint"),
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep only the row with the minimum id in each of the :func:`near_duplicate_groups`, with all its columns.

    Ties between rows with the same id or null ids are broken by a content hash.
    """
    members = _assign_groups(
        documents, shingle_words, max_distance, id_column, text_column
    )
    duplicate_keys = materialize(
        members.filter(col("key") != col("leader")).select("key").distinct()
    )
    unique_rows = deduplicate_by_key(
        documents, row_key(documents, id_column, text_column)
    )
    return unique_rows.join(duplicate_keys, "key", "left_anti").select("row.*")


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    segments: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return edges ``(left, right)`` with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must be materialized, with distinct values in its ``fingerprint`` column. ``segments`` and
    ``tile_rows`` only affect performance; by default the number of segments is chosen from the row count.
    """
    if not 0 <= max_distance < BITS // 2:
        raise ValueError(
            f"max_distance must lie between 0 and {BITS // 2 - 1}, not {max_distance!r}."
        )
    count = fingerprints.count()
    layout = (
        split_into_segments(segments, max_distance)
        if segments
        else choose_segments_by_cost(count, max_distance)
    )
    probe_groups = [
        group
        for segment in layout
        for group in segment.sectors(min_cells=2 * count / tile_rows)
    ]
    cell_keys = posexplode(
        array(*(group.home("fingerprint") for group in probe_groups))
    ).alias("sector", "home")
    cells = (
        fingerprints.select("fingerprint", cell_keys)
        .withColumn("cell", xxhash64("sector", "home"))
        .drop("home")
    )

    def find_tile_edges(batches):
        for tiles in iter_complete_tiles(batches):
            forest = np.empty((2, 0), np.int64)
            for pairs in _iter_candidate_pairs(tiles, probe_groups):
                is_match = (
                    np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64))
                    <= max_distance
                )
                if is_match.any():
                    forest = _spanning_forest(np.hstack([forest, pairs[:, is_match]]))
            yield pa.record_batch({"left": forest[0], "right": forest[1]})

    return (
        assign_self_join_tiles(cells, "fingerprint", tile_rows)
        .mapInArrow(find_tile_edges, "left long, right long")
        .distinct()
    )


@dataclass(frozen=True)
class Segment:
    """A contiguous range of fingerprint bits and the Hamming radius to search within it."""

    offset: int
    width: int
    radius: int

    @property
    def ball_size(self) -> int:
        return sum(
            math.comb(self.width, distance) for distance in range(self.radius + 1)
        )

    def flips(self) -> list[int]:
        """Return every XOR mask with at most ``radius`` bits set."""
        bits = [1 << bit for bit in range(self.width)]
        return [
            sum(subset)
            for count in range(self.radius + 1)
            for subset in itertools.combinations(bits, count)
        ]

    def sectors(self, min_cells: float) -> list[ProbeGroup]:
        """Split the Hamming ball into a few probe groups that fix enough bits for ``min_cells`` cells, if possible.

        The segment is split into parts. A mask touches at most ``radius`` of them, so each such combination is a group.
        """
        num_parts = self.radius + 1
        while (
            num_parts < self.width
            and 2 ** (self.width - self.radius * math.ceil(self.width / num_parts))
            < min_cells
        ):
            num_parts += 1
        boundaries = [self.width * i // num_parts for i in range(num_parts + 1)]
        part_masks = [
            (1 << end) - (1 << start) for start, end in itertools.pairwise(boundaries)
        ]
        probe_groups, unassigned = [], self.flips()
        for free_parts in itertools.combinations(part_masks, self.radius):
            fixed = sum(part_masks) - sum(free_parts)
            probe_groups.append(
                ProbeGroup(
                    self, fixed, tuple(mask for mask in unassigned if not mask & fixed)
                )
            )
            unassigned = [mask for mask in unassigned if mask & fixed]
        return probe_groups


@dataclass(frozen=True)
class ProbeGroup:
    """A subset of a segment's XOR masks that all leave the ``fixed`` bits unchanged."""

    segment: Segment
    fixed: int
    flips: tuple[int, ...]

    def home(self, fingerprint_column: str) -> Column:
        return shiftrightunsigned(fingerprint_column, self.segment.offset).bitwiseAND(
            self.fixed
        )


def split_into_segments(count: int, max_distance: int) -> list[Segment]:
    """Build segments whose radii guarantee that any pair within ``max_distance`` bits matches in at least one."""
    if not 2 <= count <= BITS:
        raise ValueError(f"There must be 2 to {BITS} segments, not {count!r}.")
    offsets = [math.ceil(BITS * i / count) for i in range(count + 1)]
    return [
        Segment(offsets[i], offsets[i + 1] - offsets[i], (max_distance - i) // count)
        for i in range(min(count, max_distance + 1))
    ]


def choose_segments_by_cost(num_fingerprints: int, max_distance: int) -> list[Segment]:
    """Pick the cheapest layout. Wider segments trade more probes for fewer false positives, so suit larger tables."""

    def estimate_cost(layout: list[Segment]) -> float:
        return sum(
            segment.ball_size * (_PROBE_COST + num_fingerprints / 2**segment.width)
            for segment in layout
        )

    segment_counts = range(2, max(2, max_distance // 2 + 1) + 1)
    return min(
        (split_into_segments(count, max_distance) for count in segment_counts),
        key=estimate_cost,
    )


def _assign_groups(
    documents: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``leader`` (the key of its group's canonical row)."""
    require_columns(documents, [id_column, text_column])
    key = row_key(documents, id_column, text_column)
    fingerprint = simhash(text_column, shingle_words)
    fingerprinted = materialize(
        documents.select(key.alias("key"), fingerprint.alias("fingerprint"))
    )
    min_key = F.min(struct(isnull("key.id").alias("lacks_id"), "key")).alias("first")
    nodes = materialize(fingerprinted.groupBy("fingerprint").agg(min_key))

    components = connected_components(
        find_hamming_edges(nodes, max_distance), "left", "right"
    )
    connected = materialize(
        nodes.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint")
    )
    component_min_keys = materialize(
        connected.groupBy("component").agg(F.min("first").alias("first"))
    )
    resolved = salted_join(
        connected.drop("first"), component_min_keys, "component"
    ).drop("component")
    isolated = nodes.join(connected, "fingerprint", "left_anti")
    canonical = materialize(
        resolved.unionByName(isolated).select(
            "fingerprint", col("first.key").alias("leader")
        )
    )
    release(nodes, connected, component_min_keys)
    return salted_join(fingerprinted, canonical, "fingerprint")


def _fingerprint(text: str, shingle_words: int) -> int:
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    hashes = map(
        xxhash.xxh64_intdigest,
        _shingles(text, shingle_words),
        itertools.repeat(HASH_SEED),
    )
    while len(block := np.fromiter(itertools.islice(hashes, _SHINGLE_BLOCK), ">u8")):
        bit_counts += (
            np.unpackbits(block.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(block)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def _shingles(text: str, shingle_words: int) -> Iterator[bytes]:
    # On bytes, lower() and split() only handle ASCII letters and whitespace.
    words = itertools.chain.from_iterable(
        chunk.encode().lower().split() for chunk in iter_text_chunks(text)
    )
    first_window = list(itertools.islice(words, shingle_words))
    streams = itertools.tee(itertools.chain(first_window, words), len(first_window))
    return map(
        b" ".join,
        zip(
            *(
                itertools.islice(stream, offset, None)
                for offset, stream in enumerate(streams)
            )
        ),
    )


def _iter_candidate_pairs(
    tiles: pa.Table, probe_groups: list[ProbeGroup]
) -> Iterator[np.ndarray]:
    """Yield (2, n) arrays of fingerprint pairs found by probing within each tile. Rows only match earlier rows."""
    tile_ids, group_ids, fingerprints = (
        tiles[name].to_numpy() for name in ("tile", "sector", "fingerprint")
    )
    tile_ids = np.unique(tile_ids, return_inverse=True)[1]
    for group_id in np.unique(group_ids):
        group = probe_groups[group_id]
        row_indices = np.flatnonzero(group_ids == group_id)
        offset = group.segment.offset
        width = group.segment.width
        buckets = (tile_ids[row_indices] << width) | (
            (fingerprints[row_indices] >> offset) & ((1 << width) - 1)
        )
        order = np.argsort(buckets)
        buckets, entries = buckets[order], fingerprints[row_indices[order]]
        for mask in group.flips:
            starts, ends = (
                np.searchsorted(buckets, buckets ^ mask, side)
                for side in ("left", "right")
            )
            yield from _iter_range_pairs(
                entries, starts, np.minimum(ends, np.arange(len(entries)))
            )


def _iter_range_pairs(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[np.ndarray]:
    """Pair each ``values[i]`` with every item of ``values[starts[i]:ends[i]]``, yielding batches of shape (2, n)."""
    counts = np.maximum(ends - starts, 0)
    for block in iter_equal_runs(counts.cumsum() // _PAIR_BLOCK):
        pair_counts = counts[block]
        indices = np.repeat(
            ends[block] - pair_counts.cumsum(), pair_counts
        ) + np.arange(pair_counts.sum())
        yield np.stack([np.repeat(values[block], pair_counts), values[indices]])


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce a (2, n) edge array to edges from each component's minimum fingerprint to its other members."""
    nodes, node_indices = np.unique(edges.ravel(), return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = parent != np.arange(len(nodes))
    return np.stack([nodes[parent[is_child]], nodes[is_child]])
