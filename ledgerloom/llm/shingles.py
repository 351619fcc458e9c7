"""Build word shingle sets and find the shingles that occur in more than one set.

Text is split on ASCII whitespace, and A-Z is lowercased. Each shingle is stored as a 64-bit hash, and each set is
identified by a 128-bit hash of its shingles. Most shingles occur only once, so millions at a time are packed into
one row per bucket for the shuffle, and only the shared ones are materialized as Spark values.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    to_list_array,
    flatten_bytes,
    run_offsets,
    sort_with_indices,
)

MAX_POSTINGS_IN_MEMORY = 2_000_000
# Set id for placeholder postings, which signal to a bucket that another set also contains the shingle.
_PLACEHOLDER_SET_ID = b""
_PACKED_POSTINGS_SCHEMA = (
    "bucket int, shingles binary, set_ids array<binary>, runs binary"
)


def build_shingle_sets(
    texts: pa.Array, width: int
) -> Iterator[tuple[bytes, np.ndarray]]:
    """Yield (set id, sorted distinct shingles) for each text.

    A text with fewer than `width` words has one shingle, and a blank text has none.
    """
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(pc.ascii_trim_whitespace(texts))
    )
    words = word_lists.flatten().cast(pa.binary()).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    word_hashes = vocab_hashes.take(words.indices.to_numpy())
    empty_hash = xxhash.xxh3_64_intdigest(b"")
    window_hashes = _hash_shingles(word_hashes, width)
    offsets = word_lists.offsets.to_pylist()
    for start, end in zip(offsets, offsets[1:]):
        if word_hashes[start] == empty_hash:
            shingles = window_hashes[:0]
        elif end - start < width:
            shingles = _hash_shingles(word_hashes[start:end], end - start)
        else:
            shingles = _distinct_values(window_hashes[start : end - width + 1])
        yield xxhash.xxh3_128_digest(shingles), shingles


def profile_shingle_set(text: Column, width: int) -> Column:
    """Return a (set_id, size) struct for each text's shingle set."""

    @F.arrow_udf("set_id binary, size long")
    def profile_sets(texts: pa.Array) -> pa.Array:
        rows = [
            (set_id, len(shingles))
            for set_id, shingles in build_shingle_sets(texts, width)
        ]
        return pa.array(rows, pa.struct({"set_id": pa.binary(), "size": pa.int64()}))

    return profile_sets(text)


def find_shared_shingles(texts: DataFrame, width: int, n_buckets: int) -> DataFrame:
    """Return (set_id, shingles) per distinct set in the `text` column, keeping only shingles shared with another set.

    A shingle that repeats within a task's buffer is known to be shared. Its postings are salted across all buckets
    and its hash bucket gets a single placeholder, which avoids skew from frequent shingles or heavily duplicated texts.
    """

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = (
            shingle_set
            for batch in batches
            for shingle_set in build_shingle_sets(batch["text"], width)
        )
        return (
            _partition_by_shingle(buffer, n_buckets) for buffer in _buffer_sets(sets)
        )

    def filter_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if postings := _Postings.unpack(batches):
            shared = _filter_shared_postings(postings)
            set_buckets = (
                np.fromiter(
                    map(xxhash.xxh32_intdigest, shared.set_ids.to_pylist()), np.int64
                )
                % n_buckets
            )
            yield shared.pack(set_buckets[shared.owners])

    def group_by_set(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if postings := _Postings.unpack(batches):
            vocabulary = _distinct_values(postings.shingles)
            set_indices, shingle_indices = postings.distinct_among(vocabulary)
            offsets = run_offsets(set_indices)
            set_ids = postings.set_ids.take(set_indices[offsets[:-1]])
            yield pa.record_batch(
                {
                    "set_id": set_ids,
                    "shingles": to_list_array(vocabulary[shingle_indices], offsets),
                }
            )

    by_shingle = texts.mapInArrow(
        emit_postings, _PACKED_POSTINGS_SCHEMA
    ).repartitionById(n_buckets, "bucket")
    by_set = by_shingle.mapInArrow(
        filter_shared, _PACKED_POSTINGS_SCHEMA
    ).repartitionById(n_buckets, "bucket")
    return by_set.mapInArrow(group_by_set, "set_id binary, shingles array<bigint>")


class _Postings(NamedTuple):
    """Columnar (shingle, set) pairs. For each shingle, `owners` holds the index of its set in `set_ids`."""

    shingles: np.ndarray
    owners: np.ndarray
    set_ids: pa.Array

    def pack(self, bucket_ids: np.ndarray) -> pa.RecordBatch:
        """Serialize to one row per bucket: its shingles grouped by set, plus each set's id and shingle count."""
        bucket_ids, order = sort_with_indices(bucket_ids)
        set_indices = self.owners.take(order)
        bucket_offsets = run_offsets(bucket_ids)
        set_offsets = run_offsets(bucket_ids * len(self.set_ids) + set_indices)
        bucket_run_offsets = np.searchsorted(set_offsets, bucket_offsets)
        return pa.record_batch(
            {
                "bucket": bucket_ids[bucket_offsets[:-1]].astype(np.int32),
                "shingles": to_binary_array(self.shingles.take(order), bucket_offsets),
                "set_ids": to_list_array(
                    self.set_ids.take(set_indices[set_offsets[:-1]]), bucket_run_offsets
                ),
                "runs": to_binary_array(
                    np.diff(set_offsets).astype(np.int32), bucket_run_offsets
                ),
            }
        )

    @classmethod
    def unpack(cls, batches: Iterable[pa.RecordBatch]) -> "_Postings | None":
        batch_list = list(batches)
        if not batch_list:
            return None
        rows = pa.concat_batches(batch_list)
        encoded_ids = rows["set_ids"].flatten().dictionary_encode()
        set_indices = np.repeat(
            encoded_ids.indices.to_numpy(),
            flatten_bytes(rows["runs"])[0].view(np.int32),
        )
        return cls(
            flatten_bytes(rows["shingles"])[0].view(np.int64),
            set_indices,
            encoded_ids.dictionary,
        )

    def distinct_among(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (set indices, vocabulary indices) for distinct postings of shingles in `vocabulary`, sorted by set."""
        shingle_indices = (
            pc.index_in(self.shingles, pa.array(vocabulary)).fill_null(-1).to_numpy()
        )
        vocab_size = np.int64(max(len(vocabulary), 1))
        in_vocab = shingle_indices >= 0
        return np.divmod(
            _distinct_values(
                self.owners[in_vocab] * vocab_size + shingle_indices[in_vocab]
            ),
            vocab_size,
        )


def _buffer_sets(
    sets: Iterable[tuple[bytes, np.ndarray]],
) -> Iterator[dict[bytes, np.ndarray]]:
    """Yield buffers of deduplicated sets.

    Partitioning postings takes twice as much memory as filtering them, so buffers flush at half the posting limit.
    """
    buffer, n_postings = {}, 0
    for set_id, shingles in sets:
        if set_id not in buffer:
            buffer[set_id] = shingles
            n_postings += len(shingles)
        if 2 * n_postings >= MAX_POSTINGS_IN_MEMORY:
            yield buffer
            buffer, n_postings = {}, 0
    if n_postings:
        yield buffer


def _partition_by_shingle(
    sets: dict[bytes, np.ndarray], n_buckets: int
) -> pa.RecordBatch:
    shingles = np.concatenate(list(sets.values()))
    set_indices = np.repeat(
        np.arange(len(sets), dtype=np.int32),
        [len(shingle_set) for shingle_set in sets.values()],
    )
    bucket_ids = shingles % n_buckets
    duplicates = _duplicate_values(shingles)
    salted_indices = np.flatnonzero(pc.is_in(shingles, pa.array(duplicates)))
    bucket_ids[salted_indices] = (
        set_indices[salted_indices] + shingles[-1] % n_buckets
    ) % n_buckets
    placeholders = pa.table(
        {
            "shingle": np.append(duplicates, shingles[salted_indices]),
            "target": np.append(duplicates % n_buckets, bucket_ids[salted_indices]),
        }
    )
    placeholders = placeholders.group_by(
        placeholders.column_names, use_threads=False
    ).aggregate([])
    shingles = np.append(shingles, placeholders["shingle"])
    bucket_ids = np.append(bucket_ids, placeholders["target"])
    set_indices = np.append(
        set_indices, np.full(len(placeholders), len(sets), np.int32)
    )
    return _Postings(
        shingles, set_indices, pa.array([*sets, _PLACEHOLDER_SET_ID])
    ).pack(bucket_ids)


def _filter_shared_postings(postings: _Postings) -> _Postings:
    """Keep postings whose shingle has at least two distinct set ids, then drop the placeholders."""
    duplicates = _duplicate_values(postings.shingles)
    set_indices, shingle_indices = postings.distinct_among(duplicates)
    is_shared = (np.bincount(shingle_indices)[shingle_indices] > 1) & (
        set_indices != postings.set_ids.index(_PLACEHOLDER_SET_ID).as_py()
    )
    return _Postings(
        duplicates[shingle_indices[is_shared]], set_indices[is_shared], postings.set_ids
    )


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-dependent hash for each sliding window of `width` word hashes."""
    hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes *= GOLDEN_RATIO_64
        hashes ^= hashes >> 32
    return hashes.view(np.int64)


def _distinct_values(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_offsets(sorted_values)[:-1]]


def _duplicate_values(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return _distinct_values(sorted_values[1:][sorted_values[1:] == sorted_values[:-1]])
