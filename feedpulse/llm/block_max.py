"""Exact top-k inner product search over one shard, using block-max pruning (Mallia, Suel and Tonellotto, 2024).

The original method assumes non-negative term weights. Here each dimension is split into two terms, one for each
sign of the query component. Their block maxima are the maximum value and the negated minimum value.

Each query visits blocks in descending order of upper bound and stops once the bound falls below its kth score.
Queries are batched and advance in lockstep, so one matrix product scores a block for all queries that need it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK_ROWS = 16

# Growth factor for the number of blocks visited in each step. The kth score only needs updating between steps.
_STEP_GROWTH = 4

# Memory limits for a search: the number of (query, block) upper bounds and of unranked hits buffered at a time.
_HELD_BOUNDS, _HELD_HITS = 2**22, 2**18

# Integer sums below these limits are exact in the given dtype. Larger sums fall back to Python integers.
_EXACT_INTEGER_LIMITS = {np.float32: 2.0**24, np.float64: 2.0**52}

_LONG = np.iinfo(np.int64)
_to_integers = np.frompyfunc(int, 1, 1)


class BlockIndex:
    """An index of integer-valued vectors, reordered to cluster similar vectors and split into fixed-size blocks."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, block_rows: int = BLOCK_ROWS
    ) -> None:
        order = _bisection_order(vectors, np.argsort(ids, kind="stable"), block_rows)
        # Pad the last block with copies of its last row. The padding is never scored.
        rows = np.pad(order, (0, -len(order) % block_rows), "edge").reshape(
            -1, block_rows
        )
        self._block_rows = block_rows
        self._ids = ids[order]
        self._forward = vectors[order]
        self._term_maxima = np.hstack(
            [vectors[rows].max(axis=1), -vectors[rows].min(axis=1)]
        )
        self._least_ids = ids[rows].min(axis=1)
        self._magnitudes = np.abs(vectors).max(axis=0)
        self.blocks_scored = 0

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        *,
        skip_own: bool = False,
    ) -> np.ndarray:
        """Return the top ``k`` hits per query as three rows: query ids, ids and scores.

        Each query's hits are sorted by descending score, with ties broken by the smaller id.
        """
        results = [np.zeros((3, 0), np.int64)]
        for kind, batch in self._groups(queries):
            top_k = _TopKBuffer(query_ids[batch], k, skip_own)
            self._visit_blocks(queries[batch], kind, top_k)
            results.append(top_k.hits())
        return np.hstack(results)

    def _groups(self, queries: np.ndarray) -> Iterator[tuple[type, np.ndarray]]:
        """Yield size-limited batches of query indices, each with the fastest dtype that keeps its scores exact."""
        with np.errstate(over="ignore"):
            score_bounds = np.maximum(np.abs(queries), 1) @ np.maximum(
                self._magnitudes, 1
            )
        dtype_indices = np.searchsorted(
            list(_EXACT_INTEGER_LIMITS.values()), score_bounds, "right"
        )
        batch_size = max(_HELD_BOUNDS // len(self._term_maxima), 1)
        for dtype_index, kind in enumerate([*_EXACT_INTEGER_LIMITS, object]):
            rows = np.flatnonzero(dtype_indices == dtype_index)
            yield from (
                (kind, rows[start : start + batch_size])
                for start in range(0, len(rows), batch_size)
            )

    def _visit_blocks(
        self, queries: np.ndarray, kind: type, top_k: _TopKBuffer
    ) -> None:
        weights = np.maximum(np.hstack([queries, -queries]), 0)
        bounds = _inner_products(
            _cast_array(weights, kind), _cast_array(self._term_maxima, kind)
        )
        blocks_by_min_id = np.argsort(self._least_ids)
        visit_order = blocks_by_min_id[
            np.argsort(~bounds.take(blocks_by_min_id, axis=1), axis=1, kind="stable")
        ]
        queries = _cast_array(queries, kind)
        vectors = _cast_array(self._forward, kind)
        batch_rows = np.arange(len(queries))[:, None]
        start, stop = 0, 1
        while (blocks := visit_order[:, start:stop]).size:
            to_score = np.zeros(bounds.shape, bool)
            to_score[batch_rows, blocks] = top_k.admits(
                batch_rows, self._least_ids[blocks], bounds[batch_rows, blocks]
            )
            candidate_blocks = np.flatnonzero(to_score.any(axis=0))
            for block, query_mask in zip(
                candidate_blocks, to_score.T[candidate_blocks]
            ):
                query_rows = np.flatnonzero(query_mask)
                rows = slice(block * self._block_rows, (block + 1) * self._block_rows)
                top_k.offer(
                    query_rows,
                    self._ids[rows],
                    _inner_products(queries[query_rows], vectors[rows]),
                )
                self.blocks_scored += len(query_rows)
            top_k.rank()
            if (
                bounds[batch_rows, blocks[:, -1:]] < top_k.kth_scores[batch_rows]
            ).all():
                break
            start, stop = stop, stop * _STEP_GROWTH


class _TopKBuffer:
    """Tracks the running top-k hits for each query in a batch. ``query_rows`` are indices into that batch."""

    def __init__(self, query_ids: np.ndarray, k: int, skip_own: bool) -> None:
        self._query_ids = query_ids
        self._k = k
        self._skip_own = skip_own
        self.kth_scores = np.full(len(query_ids), _LONG.min)
        self._kth_ids = np.full(len(query_ids), _LONG.max)
        self._parts = [np.zeros((3, 0), np.int64)]
        self._unranked = 0

    def admits(
        self, query_rows: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the candidates that could enter the top k.

        Ties are broken by id, so most blocks of a heavily duplicated vector are pruned.
        """
        thresholds = self.kth_scores[query_rows]
        return (scores > thresholds) | (
            (scores == thresholds) & (ids <= self._kth_ids[query_rows])
        )

    def offer(
        self, query_rows: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Buffer the hits that meet their query's threshold. ``scores`` has one row per query and one column per id."""
        cells = np.flatnonzero(scores >= self.kth_scores[query_rows, None])
        if len(cells):
            self._parts.append(
                np.array(
                    [
                        query_rows[cells // len(ids)],
                        ids[cells % len(ids)],
                        scores.flat[cells],
                    ]
                )
            )
            self._unranked += len(cells)
        if self._unranked > _HELD_HITS:
            self.rank()

    def rank(self) -> None:
        """Keep the top ``k`` hits per query, and update the threshold of each query that has ``k`` hits."""
        hits = np.hstack(self._parts)
        is_self_match = self._skip_own & (self._query_ids[hits[0]] == hits[1])
        hits = hits[:, self.admits(*hits) & ~is_self_match]
        hits = hits[:, np.lexsort((hits[1], ~hits[2], hits[0]))]
        ranks = np.arange(1, hits.shape[1] + 1) - np.searchsorted(hits[0], hits[0])
        query_rows, ids, scores = hits[:, ranks == self._k]
        self._kth_ids[query_rows], self.kth_scores[query_rows] = ids, scores
        self._parts, self._unranked = [hits[:, ranks <= self._k]], 0

    def hits(self) -> np.ndarray:
        """Return the query ids, ids and scores of the top-k hits for all queries."""
        self.rank()
        query_rows, ids, scores = self._parts[0]
        return np.array([self._query_ids[query_rows], ids, scores])


def _cast_array(values: np.ndarray, kind: type) -> np.ndarray:
    return _to_integers(values) if kind is object else values.astype(kind, copy=False)


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise inner products of the rows of ``left`` and ``right``, clipped to the int64 range."""
    products = left @ right.T
    return (
        np.clip(products, _LONG.min, _LONG.max)
        if products.dtype == object
        else products
    ).astype(np.int64)


def _bisection_order(
    vectors: np.ndarray, rows: np.ndarray, block_rows: int
) -> np.ndarray:
    """Order rows by recursively bisecting them at a block boundary along the direction of maximum variance."""
    if len(rows) <= block_rows:
        return rows
    points = vectors[rows] / (np.abs(vectors[rows]).max() or 1)
    points -= points.mean(axis=0)
    direction = points[np.abs(points).sum(axis=1).argmax()]
    for _ in range(3):
        direction = points.T @ (points @ direction)
    rows = rows[np.argsort(points @ direction, kind="stable")]
    mid = -(-len(rows) // (2 * block_rows)) * block_rows
    return np.concatenate(
        [
            _bisection_order(vectors, part, block_rows)
            for part in (rows[:mid], rows[mid:])
        ]
    )
