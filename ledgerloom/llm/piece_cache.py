"""Per-worker cache that avoids re-encoding repeated pieces of text."""

from collections.abc import Callable, Iterable
from itertools import islice

import numpy as np
import pyarrow as pa

from ledgerloom.llm.arrays import to_binary_array, flatten_bytes, flatten_lists

MAX_PIECES = 300_000
MAX_PIECE_BYTES = 32


class PieceCache:
    """Caches the token ids of the first `capacity` short pieces, which in practice include the frequent ones.

    Uncached pieces are encoded once per batch, so the capacity affects only performance.
    """

    def __init__(self, capacity: int = MAX_PIECES):
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}

    def encode(
        self, pieces: pa.Array, encode_fn: Callable[[list[bytes]], Iterable]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each piece's offset. `encode_fn` returns a list of ids per cache miss."""
        dict_array = pieces.cast(pa.binary()).dictionary_encode()
        distinct_pieces = dict_array.dictionary.to_numpy(zero_copy_only=False)
        packed_ids = np.fromiter(
            map(self._known.get, distinct_pieces), object, len(distinct_pieces)
        )
        miss_indices = np.flatnonzero(np.equal(packed_ids, None))
        if len(miss_indices):
            uncached_pieces = distinct_pieces[miss_indices].tolist()
            packed_ids[miss_indices] = encoded = _pack_id_lists(
                encode_fn(uncached_pieces)
            )
            cacheable = (
                entry
                for entry in zip(uncached_pieces, encoded)
                if len(entry[0]) <= MAX_PIECE_BYTES
            )
            self._known.update(islice(cacheable, self._capacity - len(self._known)))
        data, offsets = flatten_bytes(
            pa.array(packed_ids, pa.large_binary()).take(dict_array.indices)
        )
        return data.view("<u4"), offsets // 4


def _pack_id_lists(id_lists: Iterable) -> np.ndarray:
    return to_binary_array(
        *flatten_lists(pa.array(id_lists, pa.list_(pa.uint32())))
    ).to_numpy(zero_copy_only=False)
