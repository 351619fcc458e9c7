"""Task-local set similarity join between a cell's indexed sets and the probe sets routed to that cell."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    sort_with_indices,
    flatten_lists,
)

LINKS_SCHEMA = pa.schema(
    {"set_id": pa.binary(), "leader": pa.binary(), "links": pa.int64()}
)
# Approximate cost of counting one pair from a posting list, measured in matrix multiplication steps.
_LIST_ENTRY_COST = 500
_MATRIX_COLUMNS = 2048
_MAX_POSTING_ENTRIES = 2**22


def link_similar_sets(
    indexed: pa.Table, probes: pa.Table, threshold: Fraction
) -> pa.Table:
    """Return one row per linked set, with its component root (`leader`) and linked document count in this cell.

    A pair is a candidate if the indexed set contains at least `needs` of the probe's keys. Candidates are then
    verified by exact Jaccard similarity. Pairs from the same cell appear in both directions but are counted once.
    """
    set_ids = pa.chunked_array(
        [*probes["set_id"].chunks, *indexed["set_id"].chunks], pa.binary()
    )
    probe_nodes, indexed_nodes = np.split(
        pc.rank(set_ids, tiebreaker="min").to_numpy().astype(int) - 1, [len(probes)]
    )
    is_candidate = (
        count_overlaps(probes["keys"], indexed["keys"])
        >= probes["needs"].to_numpy()[:, None]
    )
    is_candidate &= ~probes["is_home"].to_numpy()[:, None] | (
        probe_nodes[:, None] < indexed_nodes
    )

    rows = np.flatnonzero(is_candidate.any(axis=1))
    columns = np.flatnonzero(is_candidate.any(axis=0))
    intersection_sizes = count_overlaps(
        probes["shingles"].take(rows), indexed["shingles"].take(columns)
    )
    union_sizes = (
        probes["size"].to_numpy()[rows, None]
        + indexed["size"].to_numpy()[columns]
        - intersection_sizes
    )
    is_similar = (
        intersection_sizes * threshold.denominator >= union_sizes * threshold.numerator
    )
    match_rows, match_columns = np.nonzero(
        is_similar & is_candidate[np.ix_(rows, columns)]
    )
    rows = rows[match_rows]
    columns = columns[match_columns]

    left = probe_nodes[rows]
    right = indexed_nodes[columns]
    link_counts = np.zeros(len(set_ids), np.int64)
    np.add.at(link_counts, left, indexed["copies"].to_numpy()[columns])
    np.add.at(link_counts, right, probes["copies"].to_numpy()[rows])
    linked_nodes = np.flatnonzero(link_counts)
    set_ids = set_ids.sort()
    return pa.table(
        [
            set_ids.take(linked_nodes),
            set_ids.take(
                _find_component_roots(left, right, len(set_ids))[linked_nodes]
            ),
            link_counts[linked_nodes],
        ],
        LINKS_SCHEMA,
    )


def count_overlaps(probes: pa.ChunkedArray, indexed: pa.ChunkedArray) -> np.ndarray:
    """Return the intersection size of each list in `probes` with each list in `indexed`, using inverted indexes.

    Long posting lists, caused by near-duplicates, are processed in batches as a product of binary matrices.
    """
    counts = np.zeros((len(probes), len(indexed)), np.int64)
    (probe_values, probe_offsets), (indexed_values, indexed_offsets) = flatten_lists(
        probes
    ), flatten_lists(indexed)
    encoded = pa.array(indexed_values).dictionary_encode()
    probe_codes = pc.index_in(probe_values, encoded.dictionary).fill_null(-1).to_numpy()
    probe_postings = _InvertedIndex(
        probe_codes[probe_codes >= 0],
        offsets_to_row_indices(probe_offsets)[probe_codes >= 0],
        len(encoded.dictionary),
    )
    indexed_postings = _InvertedIndex(
        encoded.indices.to_numpy(),
        offsets_to_row_indices(indexed_offsets),
        len(encoded.dictionary),
    )

    pair_counts = probe_postings.lengths * indexed_postings.lengths
    is_dense = pair_counts * _LIST_ENTRY_COST > counts.size
    dense_codes = np.flatnonzero(is_dense)
    sparse_codes = np.flatnonzero(~is_dense & (pair_counts > 0))
    for codes in np.array_split(dense_codes, 1 + len(dense_codes) // _MATRIX_COLUMNS):
        counts += (
            probe_postings.matrix(codes, len(probes)).T
            @ indexed_postings.matrix(codes, len(indexed))
        ).astype(np.int64)
    for codes in np.split(
        sparse_codes,
        run_offsets(np.cumsum(pair_counts[sparse_codes]) // _MAX_POSTING_ENTRIES)[1:-1],
    ):
        repeated_codes = np.repeat(codes, probe_postings.lengths[codes])
        np.add.at(
            counts,
            (
                np.repeat(
                    probe_postings.members(codes),
                    indexed_postings.lengths[repeated_codes],
                ),
                indexed_postings.members(repeated_codes),
            ),
            1,
        )
    return counts


class _InvertedIndex:
    def __init__(self, codes: np.ndarray, row_indices: np.ndarray, n_codes: int):
        self.lengths = np.bincount(codes, minlength=n_codes)
        self._starts = lengths_to_offsets(self.lengths)
        self._owners = row_indices[sort_with_indices(codes)[1]]

    def members(self, codes: np.ndarray) -> np.ndarray:
        return self._owners[concat_ranges(self._starts[codes], self.lengths[codes])]

    def matrix(self, codes: np.ndarray, n_sets: int) -> np.ndarray:
        matrix = np.zeros((len(codes), n_sets), np.float32)
        matrix[
            np.repeat(np.arange(len(codes)), self.lengths[codes]), self.members(codes)
        ] = 1
        return matrix


def _find_component_roots(
    left: np.ndarray, right: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return the smallest node id in each node's connected component, using hooking and pointer jumping."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots
