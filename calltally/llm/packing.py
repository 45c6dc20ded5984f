"""Pack documents into training sequences of several allowed lengths, using variable-capacity best-fit bin packing.

Chunks are placed in decreasing order of length, each into the open sequence of any length with the tightest fit.
If none has room, a new sequence is opened with the lowest per-token cost among the lengths that can hold the
chunk. Finally, every sequence is resized to the cheapest length that holds its contents (Crainic et al., "Efficient
lower bounds and heuristics for the variable cost and size bin packing problem", 2011).

Best fit is sequential, so chunks are hash-partitioned into shards, each shard is split into batches with a bounded
token count (set by ``load_tokens``), and each batch is packed independently. A batch is a random sample of thousands
of chunks, so the loss in packing efficiency is negligible.
"""

from __future__ import annotations

import bisect
import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from calltally.llm.columns import WORD, let, word_count
from calltally.operators import HotKeys
from calltally.operators.arguments import require_columns, require_positive
from calltally.operators.hot_keys import SALT
from calltally.session import get_shuffle_partitions
from calltally.workspace import materialize

LENGTHS = (256, 512, 1024, 2048, 4096)
BATCH_TOKENS = 1_000_000
BATCHES_PER_SHARD = 3
_BYTES_PER_WORD = 6


def training_costs(
    lengths: Sequence[int] = LENGTHS, overhead: int = 64, attention_span: int = 24_576
) -> dict[int, float]:
    """Return the cost, in tokens, of one sequence of each length.

    The cost is the sum of the token count (including padding), a fixed ``overhead`` and an attention term that is
    quadratic in the length and doubles the per-token cost at ``attention_span``.
    """
    return {
        length: overhead + length * (1 + length / attention_span) for length in lengths
    }


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int]]:
    """Pack ``sizes`` in the given order and return each item's bin index and each bin's final capacity.

    Ties are broken in favour of the shorter or earlier bin.
    """
    by_unit_cost = sorted(costs, key=lambda length: (costs[length] / length, -length))
    by_cost = sorted(costs, key=lambda length: (costs[length], length))
    open_bins, bin_loads, assignments = [], [], []
    for size in sizes:
        best_fit = bisect.bisect_left(open_bins, (size, 0))
        if best_fit < len(open_bins):
            free_space, bin_index = open_bins.pop(best_fit)
        else:
            free_space = next(length for length in by_unit_cost if length >= size)
            bin_index = len(bin_loads)
            bin_loads.append(0)
        if free_space > size:
            bisect.insort(open_bins, (free_space - size, bin_index))
        bin_loads[bin_index] += size
        assignments.append(bin_index)
    return assignments, [
        next(length for length in by_cost if length >= load) for load in bin_loads
    ]


def plan_sequences(
    documents: DataFrame,
    size: Column | str,
    costs: Mapping[int, float] | None = None,
    id_column: str = "doc_id",
    load_tokens: int = BATCH_TOKENS,
) -> DataFrame:
    """Pack documents of ``size`` tokens each and return one row per sequence. Only ids and sizes are shuffled.

    ``costs`` maps each allowed length to its cost and defaults to :func:`training_costs`. Each row has a
    ``sequence_id``, a ``capacity`` (its allowed length), the number of ``tokens`` used and three parallel arrays:
    chunk n is ``lengths[n]`` tokens of document ``doc_ids[n]``, starting at token offset ``starts[n]``.

    Only documents that exceed the maximum length are split, into full sequences and a remainder; no tokens are
    lost. Rows with a null or non-positive size are dropped. Duplicate rows are packed once per occurrence,
    null ids are preserved, and other columns are ignored. The result is independent of the partitioning, except
    for rows whose id is a hot key.
    """
    costs = _validate_and_resolve_costs(documents, [id_column], costs, load_tokens)
    sized_df = materialize(
        documents.select(id_column, size)
        .toDF("id", "size")
        .select("id", col("size").cast("long"))
    )
    return _pack(sized_df, greatest("size", lit(0)), costs, load_tokens, separator=None)


def pack_texts(
    documents: DataFrame,
    costs: Mapping[int, float] | None = None,
    separator: str = "\n\n",
    id_column: str = "doc_id",
    text_column: str = "text",
    load_tokens: int = BATCH_TOKENS,
) -> DataFrame:
    """Pack documents as in :func:`plan_sequences`, counting words as tokens, and add each sequence's ``text``.

    ``text`` is the sequence's chunks joined by ``separator``. Whitespace is preserved and texts are shuffled once.
    Null texts and texts without words are dropped.
    """
    costs = _validate_and_resolve_costs(
        documents, [id_column, text_column], costs, load_tokens
    )
    sized_df = documents.select(id_column, text_column, word_count(text_column)).toDF(
        "id", "text", "size"
    )
    return _pack(
        sized_df, octet_length("text") / _BYTES_PER_WORD, costs, load_tokens, separator
    )


def _validate_and_resolve_costs(
    documents: DataFrame,
    columns: list[str],
    costs: Mapping[int, float] | None,
    load_tokens: int,
) -> dict[int, float]:
    require_columns(documents, columns)
    require_positive("load_tokens", load_tokens)
    costs = training_costs() if costs is None else dict(costs)
    require_positive("The shortest length", min(costs, default=None))
    return costs


def _pieces(sized_df: DataFrame, longest: int) -> DataFrame:
    """Split rows into chunks of at most ``longest`` tokens, with ``start``, ``length`` and, if present, ``text``."""
    size = col("size")
    chunks = starts = when(size > 0, sequence(lit(0), size - 1, lit(longest)))
    if "text" in sized_df.columns:

        def join_into_chunks(words: Column) -> Column:
            return transform(
                starts, lambda start: array_join(F.slice(words, start + 1, longest), "")
            )

        spaced_words = regexp_extract_all("text", lit(rf"\s*{WORD}\s*"), 0)
        chunks = when(size > longest, let(spaced_words, join_into_chunks)).when(
            size > 0, array("text")
        )
    exploded = sized_df.select("id", "size", posexplode(chunks).alias("number", "text"))
    start = col("number").cast("long") * longest
    length = least(size - start, lit(longest)).cast("int")
    return exploded.select(
        start.alias("start"), length.alias("length"), *sized_df.drop("size").columns
    )


def _pack(
    sized_df: DataFrame,
    estimated_size: Column,
    costs: dict[int, float],
    load_tokens: int,
    separator: str | None,
) -> DataFrame:
    """Chunk the documents, partition the chunks into batches and pack each batch.

    ``estimated_size`` only determines the number of shards; batch boundaries use the exact sizes.
    """
    (estimated_tokens,) = sized_df.agg(F.sum(estimated_size)).first()
    chunks = _pieces(sized_df, max(costs))
    min_shards = max(
        1, math.ceil((estimated_tokens or 0) / (BATCHES_PER_SHARD * load_tokens))
    )
    num_partitions = min(min_shards, get_shuffle_partitions(sized_df.sparkSession))
    num_shards = num_partitions * math.ceil(min_shards / num_partitions)
    salted = (
        HotKeys.find(sized_df, "id")
        .deal(chunks)
        .withColumn("lot", xxhash64(*chunks.columns, SALT))
        .drop(SALT)
    )

    # Duplicate rows hash to the same shard. Order by occurrence first so they rarely end up in the same batch too.
    occurrence = row_number().over(Window.partitionBy("shard", "lot").orderBy("start"))
    running_window = (
        Window.partitionBy("shard")
        .orderBy("copy", "lot")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    batched = (
        salted.withColumn("shard", pmod("lot", lit(num_shards)).cast("int"))
        .repartitionById(num_partitions, "shard")
        .withColumn("copy", occurrence)
        .withColumn(
            "load",
            floor(F.sum("length").over(running_window) / load_tokens) * num_shards
            + col("shard"),
        )
    )
    schema = (
        f"sequence_id long, capacity int, tokens int, doc_ids array<{sized_df.schema['id'].dataType.simpleString()}>, "
        f"starts array<long>, lengths array<int>{'' if separator is None else ', text string'}"
    )
    ids_per_batch = load_tokens + max(costs)
    by_batch = batched.groupBy("shard", "load")
    return by_batch.applyInArrow(
        lambda batch: _pack_batch(batch, costs, ids_per_batch, separator), schema
    )


def _pack_batch(
    chunks: pa.Table, costs: dict[int, float], ids_per_batch: int, separator: str | None
) -> pa.Table:
    sizes = chunks["length"].to_numpy()
    longest_first = np.lexsort((chunks["lot"].to_numpy(), -sizes))
    bins, capacities = pack_best_fit(sizes[longest_first].tolist(), costs)
    order = longest_first[np.argsort(bins, kind="stable")]
    offsets = np.r_[0, np.bincount(bins).cumsum()].astype(np.int32)

    def collect_by_sequence(name: str) -> pa.Array:
        return pa.ListArray.from_arrays(
            offsets, chunks[name].take(order).combine_chunks()
        )

    sequences = {
        "sequence_id": chunks["load"][0].as_py() * ids_per_batch
        + np.arange(len(capacities)),
        "capacity": pa.array(capacities, pa.int32()),
        "tokens": np.add.reduceat(sizes[order], offsets[:-1], dtype=np.int32),
        "doc_ids": collect_by_sequence("id"),
        "starts": collect_by_sequence("start"),
        "lengths": collect_by_sequence("length"),
    }
    if separator is not None:
        sequences["text"] = pc.binary_join(
            collect_by_sequence("text"), pa.scalar(separator, chunks["text"].type)
        )
    return pa.table(sequences)
