"""Co-partition index entries and probes into tiles of bounded size.

Entries and probes are joined on ``cell``. An oversized cell is salted into a grid: its entries are hashed to rows,
its probes to columns, and each is replicated to every tile in its row or column. Each probe is still paired with
each entry in its cell exactly once, but no task has to hold or process a whole cell.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from calltally.operators.hot_keys import MIN_SAMPLE_HITS, broadcast_if_small
from calltally.session import get_shuffle_partitions
from calltally.workspace import materialize


def in_tiles(
    rows: DataFrame, cell_sizes: DataFrame, key: str, tile_rows: int
) -> DataFrame:
    """Replace ``cell`` with ``tile``, repartition by tile, and sort each tile's entries before its probes.

    ``rows`` has ``cell``, ``is_probe`` and the ``key`` column used for salting. ``cell_sizes`` has ``cell``,
    ``entries`` and ``probes``, and may omit small cells. A tile holds at most about ``tile_rows`` rows per side.
    """
    height, width = (
        greatest(ceil(col(side) / tile_rows), lit(1)) for side in ("entries", "probes")
    )
    grids = cell_sizes.select("cell", height.alias("down"), width.alias("across"))
    hot_cells = materialize(grids.filter(col("down") * col("across") > 1))
    joined = rows.join(
        broadcast_if_small(hot_cells, hot_cells.count()), "cell", "left"
    ).fillna(1, ["down", "across"])

    def pick_side(entry_value, probe_value):
        return when(col("is_probe"), probe_value).otherwise(entry_value)

    salt = pmod(xxhash64(key), pick_side(col("down"), col("across")))
    replicated = joined.withColumn(
        "other", explode(sequence(lit(0), pick_side(col("across"), col("down")) - 1))
    )
    tile = xxhash64(
        "cell", pick_side(salt, col("other")), pick_side(col("other"), salt)
    )
    return _repartition_by_tile(
        replicated.select(tile.alias("tile"), *rows.drop("cell").columns), "is_probe"
    )


def assign_self_join_tiles(rows: DataFrame, key: str, tile_rows: int) -> DataFrame:
    """Assign tiles so that any two rows in a ``cell`` share a ``tile`` (the self-join variant of :func:`in_tiles`).

    An oversized cell is salted into groups of about ``tile_rows`` rows, and each pair of groups forms a tile. Rows
    in other cells are shuffled only once. Cell sizes are estimated from a sample, which only affects the layout.
    """
    stride = max(1, tile_rows // MIN_SAMPLE_HITS)
    sampled = rows.filter(pmod(F.hash(key), lit(stride)) == 0)
    group_counts = sampled.groupBy("cell").agg(
        ceil(count("*") * stride / tile_rows).alias("groups")
    )
    hot_cells = materialize(group_counts.filter(col("groups") > 1))
    joined = rows.join(
        broadcast_if_small(hot_cells, hot_cells.count()), "cell", "left"
    ).fillna(1, ["groups"])

    num_groups = col("groups")
    other_salt = col("other")
    salt = pmod(xxhash64(key), num_groups)
    replicated = joined.withColumn("other", explode(sequence(lit(0), num_groups - 1)))
    tile = xxhash64("cell", least(salt, other_salt), greatest(salt, other_salt))
    return _repartition_by_tile(
        replicated.filter((other_salt != salt) | (num_groups == 1)).select(
            tile.alias("tile"), *rows.drop("cell").columns
        )
    )


def iter_complete_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup a partition's tile-sorted record batches into tables that only split on tile boundaries."""
    buffered = []
    for batch in filter(len, batches):
        tile_ids = batch["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
        if last_tile_start or (
            buffered and buffered[-1]["tile"][-1].as_py() != tile_ids[0]
        ):
            yield pa.Table.from_batches([*buffered, batch.slice(0, last_tile_start)])
            buffered = []
        buffered.append(batch.slice(last_tile_start))
    if buffered:
        yield pa.Table.from_batches(buffered)


def iter_equal_runs(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    boundaries = [
        0,
        *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(),
        len(values),
    ]
    return (
        slice(start, end)
        for start, end in zip(boundaries, boundaries[1:])
        if end > start
    )


def _repartition_by_tile(rows: DataFrame, *sort_columns: str) -> DataFrame:
    return rows.repartition(
        get_shuffle_partitions(rows.sparkSession), "tile"
    ).sortWithinPartitions("tile", *sort_columns)
