"""One shard of an impact-ordered index, searched score-at-a-time with safe early termination (Anh and Moffat, 2006).

A segment lists the rows that share a quantized value (the impact) in one dimension. Segments are read from the
largest impacts down, each for a whole batch of queries. By Cauchy-Schwarz, a row's remaining score is at most
the query norm times the norm of the row's unread residual. A row is pruned if its upper bound is below the scores of
k other rows. The scan stops once rescoring the candidates exactly is cheaper than reading the remaining postings.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from ledgerloom.llm.arrays import concat_ranges, run_offsets

IMPACT_LEVELS = 63
QUERY_BATCH_SIZE = 128
# Pruning is attempted when the fraction of unread postings drops to each of these values.
PRUNING_CHECKPOINTS = (0.3, 0.15, 0.05, 0.0)
# Rescoring one component takes about as long as accumulating this many postings.
RESCORE_COST = 4
_RESCORE_COMPONENTS = 2**20


class Hits(NamedTuple):
    """Search results: query indices, shard row indices, exact scores, and the total postings read across queries."""

    queries: np.ndarray
    rows: np.ndarray
    scores: np.ndarray
    postings_read: int


class ImpactIndex(NamedTuple):
    """An index shard sorted by ascending id. `values` holds the exact vectors in row-major order for rescoring."""

    ids: np.ndarray
    values: np.ndarray
    segment_dimensions: np.ndarray
    segment_impacts: np.ndarray
    segment_offsets: np.ndarray
    postings: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> "ImpactIndex":
        id_order = np.argsort(ids)
        ids, vectors = ids[id_order], vectors[id_order]
        step = max(1, -(-int(np.abs(vectors).max(initial=0)) // IMPACT_LEVELS))
        quantized = vectors - np.fmod(vectors, step)
        rows, dimensions = np.nonzero(quantized)
        impacts = quantized[rows, dimensions]
        order = np.lexsort((dimensions, impacts, -np.abs(impacts)))
        offsets = np.union1d(
            run_offsets(impacts[order]), run_offsets(dimensions[order])
        )
        segment_starts = order[offsets[:-1]]
        return cls(
            ids,
            vectors.ravel(),
            dimensions[segment_starts],
            impacts[segment_starts],
            offsets,
            rows[order],
        )

    @property
    def vectors(self) -> np.ndarray:
        return self.values.reshape(len(self.ids), -1)

    def search(
        self, query_ids: np.ndarray | None, queries: np.ndarray, k: int
    ) -> Iterator[Hits]:
        """Yield each query's top-k rows, breaking ties by smaller id. Exclude self-matches if `query_ids` is given."""
        n_dims = self.vectors.shape[1]
        queries = np.pad(
            queries[:, :n_dims], ((0, 0), (0, max(n_dims - queries.shape[1], 0)))
        )
        max_score = (
            _norm_upper_bounds(queries).max(initial=0)
            * _norm_upper_bounds(self.vectors).max()
        )
        if max_score >= 2**62:
            raise OverflowError(
                "Scores of these vectors may not fit 64 bits; quantise them with a smaller scale"
            )
        stages = list(self._stages())
        for start in range(0, len(queries), QUERY_BATCH_SIZE):
            batch = slice(start, start + QUERY_BATCH_SIZE)
            allowed = (
                np.ones((len(queries[batch]), 1), bool)
                if query_ids is None
                else query_ids[batch, None] != self.ids
            )
            hits = self._search_slice(
                queries[batch],
                allowed,
                k,
                stages,
                np.int32 if max_score < 2**30 else np.int64,
            )
            yield hits._replace(queries=hits.queries + start)

    def _stages(self) -> Iterator[tuple[list[tuple], np.ndarray, int]]:
        """Yield (segments to read, residual row norms, cumulative postings read) for each pruning checkpoint."""
        posting_lists = np.split(self.postings, self.segment_offsets[1:-1])
        segments = list(
            zip(
                self.segment_dimensions.tolist(),
                self.segment_impacts.tolist(),
                posting_lists,
            )
        )
        residuals, start = self.vectors.copy(), 0
        for unread_fraction in PRUNING_CHECKPOINTS:
            stop = np.searchsorted(
                self.segment_offsets, (1 - unread_fraction) * len(self.postings)
            )
            for dimension, impact, rows in segments[start:stop]:
                residuals[rows, dimension] -= impact
            yield segments[start:stop], _norm_upper_bounds(residuals), int(
                self.segment_offsets[stop]
            )
            start = stop

    def _search_slice(
        self, queries: np.ndarray, allowed: np.ndarray, k: int, stages: list, dtype
    ) -> Hits:
        weights = np.ascontiguousarray(queries.T)
        accumulators = np.zeros((len(self.ids), len(queries)), dtype)
        for segments, residual_norms, postings_read in stages:
            for dimension, impact, rows in segments:
                accumulators[rows] += (impact * weights[dimension]).astype(dtype)
            candidates = self._possible_members(
                queries, accumulators.T, residual_norms, allowed, k
            )
            rescore_cost = (
                np.count_nonzero(candidates) * queries.shape[1] * RESCORE_COST
            )
            if rescore_cost <= (len(self.postings) - postings_read) * len(queries):
                break
        query_indices, rows = np.nonzero(candidates)
        scores = self._rescore(queries, query_indices, rows)
        order = np.lexsort((-scores, query_indices))
        offsets = run_offsets(query_indices)
        top_k = order[concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), k))]
        return Hits(
            query_indices[top_k],
            rows[top_k],
            scores[top_k],
            postings_read * len(queries),
        )

    def _possible_members(
        self, queries, partial_scores, residual_norms, allowed, k: int
    ) -> np.ndarray:
        """Return a mask of the allowed rows whose score upper bound can still reach the current top k."""
        if len(self.ids) <= k + 1:
            return np.broadcast_to(allowed, partial_scores.shape)
        top_k = np.argpartition(
            np.where(allowed, partial_scores, np.iinfo(partial_scores.dtype).min),
            -k,
            axis=1,
        )[:, -k:]
        query_indices = np.repeat(np.arange(len(queries)), k)
        threshold = (
            self._rescore(queries, query_indices, top_k.ravel())
            .reshape(-1, k)
            .min(axis=1, keepdims=True)
        )
        return allowed & (
            threshold - partial_scores
            <= np.outer(_norm_upper_bounds(queries), residual_norms)
        )

    def _rescore(
        self, queries: np.ndarray, query_indices: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        n_chunks = 1 + len(rows) * queries.shape[1] // _RESCORE_COMPONENTS
        chunks = zip(
            np.array_split(query_indices, n_chunks), np.array_split(rows, n_chunks)
        )
        return np.concatenate(
            [
                np.einsum("ij,ij->i", queries[left], self.vectors[right])
                for left, right in chunks
            ]
        )


def _norm_upper_bounds(vectors: np.ndarray) -> np.ndarray:
    """Return Euclidean norms, inflated slightly so they remain upper bounds despite floating-point rounding."""
    return np.linalg.norm(vectors.astype(float), axis=1) * (1 + 1e-9)
