"""Task-local scoring of queries against the posting lists they probe in one shard."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hearthroll.llm.arrays import (
    to_matrix,
    lengths_to_offsets,
    parent_indices,
    slices_by_weight,
    concat_ranges,
    run_bounds,
)

PAIR_BATCH_SIZE = 1 << 20


class PostingLists:
    """An inverted index over one shard's rows, each with a ``vec_id``, a ``vector`` and the ``lists`` it belongs to.

    Attributes:
        sizes: The number of rows in each list.
    """

    def __init__(self, rows: pa.RecordBatch, dimension: int, n_lists: int):
        list_ids = rows["lists"].flatten().to_numpy()
        self.sizes = np.bincount(list_ids, minlength=n_lists)
        self._members = parent_indices(pc.list_value_length(rows["lists"]).to_numpy())[
            np.argsort(list_ids, kind="stable")
        ]
        self._starts = lengths_to_offsets(self.sizes)
        self._ids = rows["vec_id"].to_numpy()
        self._vectors = to_matrix(rows["vector"], dimension)
        self._longest = np.linalg.norm(self._vectors, axis=1).max()

    def best(
        self, queries: np.ndarray, probe_mask: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, row indices and scores for each query's top k rows in its ``probe_mask`` lists.

        Only probed lists are scored, and candidates below a query's current k-th best score are pruned. Rounding in a
        matrix product varies by position, so candidates within floating-point tolerance of that score are kept too.
        Final candidates are rescored in a fixed summation order, so identical vectors tie exactly in every task.
        """
        tolerance = 1e-12 * self._longest * np.linalg.norm(queries, axis=1)
        thresholds = np.full(len(queries), -np.inf)
        candidates = [(np.empty(0, np.int64),) * 3]
        n_pending = 0
        for list_id in np.flatnonzero(probe_mask.any(axis=0)):
            list_queries = np.flatnonzero(probe_mask[:, list_id])
            rows = self._members[slice(*self._starts[list_id:][:2])]
            list_scores = queries[list_queries] @ self._vectors[rows].T
            local_query_idx, row_idx = np.nonzero(
                list_scores >= thresholds[list_queries, None]
            )
            candidates.append(
                (
                    list_queries[local_query_idx],
                    rows[row_idx],
                    list_scores[local_query_idx, row_idx],
                )
            )
            n_pending += len(row_idx)
            if n_pending > 2 * k * len(queries):
                candidates = [
                    _update_top_k_thresholds(candidates, thresholds, tolerance, k)
                ]
                n_pending = 0

        query_idx, row_idx, _ = _update_top_k_thresholds(
            candidates, thresholds, tolerance, k
        )
        scores = np.empty(len(query_idx))
        for batch in slices_by_weight(
            np.full(len(query_idx), queries.shape[1]), PAIR_BATCH_SIZE
        ):
            scores[batch] = (
                self._vectors[row_idx[batch]] * queries[query_idx[batch]]
            ).sum(axis=1)
        order = np.lexsort([self._ids[row_idx], -scores, query_idx])
        order = order[_places(query_idx[order]) < k]
        return query_idx[order], row_idx[order], scores[order]


def _places(query_idx: np.ndarray) -> np.ndarray:
    return concat_ranges(0, np.diff(run_bounds(query_idx)))


def _update_top_k_thresholds(
    candidates: list[tuple], thresholds: np.ndarray, tolerance: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Set each query's threshold just below its k-th best distinct row's score; return the candidates that meet it."""
    query_idx, row_idx, scores = map(np.concatenate, zip(*candidates))
    unique_idx = np.unique(query_idx << 32 | row_idx, return_index=True)[1]
    order = unique_idx[np.lexsort([-scores[unique_idx], query_idx[unique_idx]])]
    kth = order[_places(query_idx[order]) == k - 1]
    thresholds[query_idx[kth]] = scores[kth] - tolerance[query_idx[kth]]
    keep_idx = order[scores[order] >= thresholds[query_idx[order]]]
    return query_idx[keep_idx], row_idx[keep_idx], scores[keep_idx]
