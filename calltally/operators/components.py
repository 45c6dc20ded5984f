"""Connected components by iterative graph contraction.

Each iteration partitions the edges by node, contracts the connected nodes within each block of
edges, and keeps only the edges between the contracted nodes. With new random priorities, each
iteration removes a constant fraction of the nodes, so even a long chain takes a logarithmic
number of iterations (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local
Contractions", 2018). A task holds only one block at a time, regardless of component size. Once
the remaining edges fit in a single block, one final iteration completes the contraction.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from calltally.operators.arguments import require_columns
from calltally.operators.joins import salted_join
from calltally.session import BLOCK_EDGES
from calltally.workspace import materialize, release


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return one ``(node, component)`` row per node of an undirected graph.

    ``component`` is an arbitrary node of the component. Nodes may be numbers or strings. A self-loop
    includes its node in the result, and edges with a null endpoint are ignored.
    """
    require_columns(edges, [src_col, dst_col])
    edges = edges.select(
        col(src_col).alias("node"), col(dst_col).alias("neighbour")
    ).dropna()
    levels, to_release, fits_one_block = [], [], False
    for seed in itertools.count():
        block_roots = materialize(_merge_within_blocks(edges, seed, fits_one_block))
        release(*to_release)
        assignments = materialize(
            block_roots.groupBy("node").agg(
                F.min(when(col("at_home"), col("root"))).alias("component"),
                when(F.min("root") != F.max("root"), count("*")).alias(
                    "bridged_blocks"
                ),
            )
        )
        levels.append(assignments.drop("bridged_blocks"))
        to_release = [block_roots]
        boundary_nodes = assignments.filter(isnotnull("bridged_blocks"))
        (remaining_edge_count,) = boundary_nodes.agg(F.sum("bridged_blocks")).first()
        if not remaining_edge_count:
            break
        fits_one_block = 2 * remaining_edge_count <= BLOCK_EDGES.of(edges.sparkSession)
        # A node has one row per block, so this join has no hot key.
        cross_block_edges = block_roots.join(boundary_nodes, "node").filter(
            col("root") != col("component")
        )
        edges = cross_block_edges.select(
            least("root", "component").alias("node"),
            greatest("root", "component").alias("neighbour"),
        ).distinct()

    release(*to_release)
    labels = levels.pop()
    for level in reversed(levels):
        parent_labels = labels.select(
            col("node").alias("component"), col("component").alias("merged_into")
        )
        joined = salted_join(level, parent_labels, "component", "left")
        labels = joined.select(
            "node", coalesce("merged_into", "component").alias("component")
        )
    return labels


def _merge_within_blocks(
    edges: DataFrame, seed: int, fits_one_block: bool
) -> DataFrame:
    """Return each node's ``root`` per block, and whether that block contains outgoing edges of the node."""
    block_size = BLOCK_EDGES.of(edges.sparkSession)

    # Nested so that it is serialized by value and executors don't need this package installed.
    def contract_blocks(batches):
        import numpy as np
        import pyarrow as pa

        def contract_block(block):
            endpoints = pa.chunked_array(
                block["node"].chunks + block["neighbour"].chunks
            ).combine_chunks()
            encoded = endpoints.dictionary_encode()
            nodes = encoded.dictionary
            codes = encoded.indices.to_numpy()
            priority = np.empty(len(nodes), np.int64)
            priority[codes] = np.concatenate(
                [block["node_priority"], block["neighbour_priority"]]
            )
            priority_order = np.argsort(priority)
            sources, targets = np.split(np.argsort(priority_order)[codes], 2)
            has_outgoing_edges = np.bincount(sources, minlength=len(nodes)) > 0
            root = np.arange(len(nodes))
            while len(sources):
                np.minimum.at(
                    root, np.maximum(sources, targets), np.minimum(sources, targets)
                )
                while not np.array_equal(root, next_root := root[root]):
                    root = next_root
                roots_differ = root[sources] != root[targets]
                sources = root[sources[roots_differ]]
                targets = root[targets[roots_differ]]
            nodes = nodes.take(priority_order)
            return pa.record_batch(
                {"node": nodes, "root": nodes.take(root), "at_home": has_outgoing_edges}
            )

        buffer = None
        for batch in batches:
            batch_table = pa.Table.from_batches([batch])
            buffer = (
                batch_table
                if buffer is None
                else pa.concat_tables([buffer, batch_table])
            )
            while len(buffer) >= block_size:
                yield contract_block(buffer.slice(0, block_size))
                buffer = buffer.slice(block_size)
        if buffer:
            yield contract_block(buffer)

    reversed_edge = struct(
        col("neighbour").alias("node"), col("node").alias("neighbour")
    )
    node_type = edges.schema["node"].dataType.simpleString()
    symmetric_edges = edges.select(
        inline(array(struct("node", "neighbour"), reversed_edge))
    )
    # Unlike a plain repartition, rebalancing splits the edges of a high-degree node across partitions.
    partitioned = (
        symmetric_edges.repartition(1)
        if fits_one_block
        else symmetric_edges.hint("rebalance", "node")
    )
    return (
        partitioned.sortWithinPartitions("node")
        .withColumns(
            {
                f"{endpoint}_priority": xxhash64(lit(seed), endpoint)
                for endpoint in ("node", "neighbour")
            }
        )
        .mapInArrow(
            contract_blocks, f"node {node_type}, root {node_type}, at_home boolean"
        )
    )
