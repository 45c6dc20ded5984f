"""Exact cosine similarity ranking of a block of queries against blocks of candidates, for use on executors."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Upper bound on the rounding difference between a matrix product score and the final reported score.
_ROUNDING_TOLERANCE = 1e-12
#: Maximum number of elements in a temporary matrix.
_BLOCK_SIZE = 1 << 20


@dataclass(frozen=True)
class Vectors:
    ids: np.ndarray
    #: Double-precision vectors, each scaled by a power of two. The scaling is exact and avoids overflow when squaring.
    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, batch: pa.Table | pa.RecordBatch, dimensions: int) -> Vectors:
        """Build from the ``id`` and ``vector`` columns."""
        values = np.asarray(pc.list_flatten(batch["vector"]), np.float64).reshape(
            len(batch), dimensions
        )
        values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        return cls(
            np.asarray(batch["id"]), values, np.sqrt((values * values).sum(axis=1))
        )

    def units(self) -> np.ndarray:
        return self.values / self.norms[:, None]


def find_top_k_neighbours(
    queries: Vectors,
    candidates: Vectors,
    blocks: Iterable[tuple[np.ndarray, np.ndarray]],
    k: int,
) -> pa.RecordBatch:
    """Return each query's top ``k`` ``(query_id, id, score)`` matches within its blocks, excluding its own id.

    Each block holds indices into ``queries`` and ``candidates`` to compare exhaustively. Matrix products select a
    shortlist, which is then rescored pair by pair so that a pair's score does not depend on its block.
    """
    unit_queries = queries.units()
    unit_candidates = candidates.units()
    top_scores = np.full((len(queries.ids), k), -2.0)
    shortlist, buffered_count = [
        (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    ], 0

    def rerank_shortlist() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query_idx, candidate_idx, approx_scores = map(np.concatenate, zip(*shortlist))
        meets_threshold = (
            approx_scores >= top_scores[query_idx, 0] - _ROUNDING_TOLERANCE
        )
        return _top_k_pairs(
            queries,
            candidates,
            query_idx[meets_threshold],
            candidate_idx[meets_threshold],
            k,
        )

    for block_query_idx, block_candidate_idx in blocks:
        batch_size = max(1, _BLOCK_SIZE // max(1, len(block_candidate_idx)))
        for start in range(0, len(block_query_idx), batch_size):
            query_idx = block_query_idx[start : start + batch_size]
            approx_scores = (
                unit_queries[query_idx] @ unit_candidates[block_candidate_idx].T
            )
            approx_scores[
                queries.ids[query_idx, None] == candidates.ids[block_candidate_idx]
            ] = -np.inf
            top_scores[query_idx] = np.partition(
                np.hstack([top_scores[query_idx], approx_scores]), -k, axis=1
            )[:, -k:]
            rows, columns = np.nonzero(
                approx_scores >= top_scores[query_idx, :1] - _ROUNDING_TOLERANCE
            )
            shortlist.append(
                (
                    query_idx[rows],
                    block_candidate_idx[columns],
                    approx_scores[rows, columns],
                )
            )
            buffered_count += len(rows)
            if buffered_count > _BLOCK_SIZE:
                shortlist, buffered_count = [rerank_shortlist()], 0
    query_idx, candidate_idx, scores = rerank_shortlist()
    return pa.record_batch(
        {
            "query_id": queries.ids[query_idx],
            "id": candidates.ids[candidate_idx],
            "score": scores,
        }
    )


def _top_k_pairs(
    queries: Vectors,
    candidates: Vectors,
    query_idx: np.ndarray,
    candidate_idx: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    scores = np.empty(len(query_idx))
    batch_size = max(1, _BLOCK_SIZE // queries.values.shape[1])
    for start in range(0, len(query_idx), batch_size):
        left = query_idx[start : start + batch_size]
        right = candidate_idx[start : start + batch_size]
        dot_products = (queries.values[left] * candidates.values[right]).sum(axis=1)
        scores[start : start + batch_size] = dot_products / (
            queries.norms[left] * candidates.norms[right]
        )
    order = np.lexsort((candidates.ids[candidate_idx], -scores, query_idx))
    ranks = np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
    top_k_idx = order[ranks < k]
    return query_idx[top_k_idx], candidate_idx[top_k_idx], scores[top_k_idx]
