"""Byte-level BPE: encode text to token ids with byte offsets, and decode it back. Requires no shuffle."""

import base64
import heapq
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    lengths_to_offsets,
    flatten_lists,
)
from ledgerloom.llm.frames import (
    column,
    prepare_workers,
    sanitize_text,
    with_struct_fields,
)
from ledgerloom.llm.piece_cache import PieceCache
from ledgerloom.llm.pretokenizer import Pretokenizer


def encode_texts(
    docs: DataFrame, rank_file: str | Path, text_col: str = "text", verify: bool = False
) -> DataFrame:
    """Tokenize each text, adding `token_ids` and `token_offsets` (each token's start offset in UTF-8 bytes).

    `rank_file` is in tiktoken's format, and the ids match tiktoken's output without special tokens. With
    `verify`, each task also decodes its ids and adds `round_trip`, which is true if the result equals the text.

    Null or empty texts produce no tokens, and long texts are not truncated. All rows are preserved, including
    duplicates, and empty input gives empty output. Existing columns pass through unless an output column replaces them.
    """
    prepare_workers(docs.sparkSession)
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(read_ranks(rank_file)))

    @F.arrow_udf(
        "token_ids array<int>, token_offsets array<int>"
        + (", round_trip boolean" if verify else "")
    )
    def encode(texts: pa.Array) -> pa.Array:
        return encoder.value.encode(texts, verify)

    return with_struct_fields(
        docs, encode.asNondeterministic()(sanitize_text(text_col))
    )


def decode_ids(
    df: DataFrame, rank_file: str | Path, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a `decoded` column, replacing any existing column of that name.

    The output is binary because a token slice may end mid-character. Null or empty lists decode to empty bytes.
    A null or out-of-vocabulary id raises an error.
    """
    prepare_workers(df.sparkSession)
    vocabulary = df.sparkSession.sparkContext.broadcast(
        _build_decode_table(read_ranks(rank_file))
    )

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        return _decode(id_lists, vocabulary.value)

    return df.withColumn("decoded", decode(column(ids_col)))


def ids_in_byte_range(start: Column | int, stop: Column | int) -> Column:
    """Return the ids of an encoded row's tokens that overlap the byte range [start, stop), for partial decoding."""
    first = F.greatest(
        F.size(F.filter("token_offsets", lambda offset: offset <= start)), F.lit(1)
    )
    last = F.size(F.filter("token_offsets", lambda offset: offset < stop))
    return F.slice("token_ids", first, F.greatest(last - first + 1, F.lit(0)))


def ids_to_bytes(ids: Column) -> Column:
    """Pack a list of ids as little-endian unsigned 32-bit integers, the format that training data loaders read."""

    @F.arrow_udf("binary")
    def pack(id_lists: pa.Array) -> pa.Array:
        flat_ids, offsets = flatten_lists(id_lists)
        return to_binary_array(flat_ids.astype("<u4"), offsets)

    return pack(ids)


def read_ranks(rank_file: str | Path) -> dict[bytes, int]:
    lines = filter(None, map(bytes.split, Path(rank_file).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{rank_file} lacks a token for some single bytes")
    return ranks


class Encoder:
    """Encodes batches of text. Each worker reuses its instance, including the cache of encoded pieces, across tasks."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._tokens = _build_decode_table(ranks)
        self._token_sizes = np.diff(flatten_bytes(self._tokens.fill_null(b""))[1])
        self._pretokenizer = Pretokenizer()
        self._cache = PieceCache()

    def encode(self, texts: pa.Array, verify: bool = False) -> pa.StructArray:
        pieces, piece_offsets = self._pretokenizer.split(texts)
        ids, id_offsets = self._cache.encode(
            pieces, lambda misses: [merge_pairs(piece, self._ranks) for piece in misses]
        )
        offsets = id_offsets[piece_offsets]
        batch_byte_offsets = lengths_to_offsets(self._token_sizes.take(ids))
        token_offsets = batch_byte_offsets[:-1] - np.repeat(
            batch_byte_offsets[offsets[:-1]], np.diff(offsets)
        )
        id_lists, offset_lists = (
            to_list_array(values.astype(np.int32), offsets)
            for values in (ids, token_offsets)
        )
        fields = {"token_ids": id_lists, "token_offsets": offset_lists}
        if verify:
            fields["round_trip"] = pc.equal(
                _decode(id_lists, self._tokens), texts.cast(pa.binary())
            )
        return pa.record_batch(fields).to_struct_array()


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Repeatedly merge the lowest-ranked adjacent pair, leftmost first. A heap keeps long pieces at O(n log n)."""
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    # ends[i] is the end offset of the token starting at byte i, or -1 once it is merged into the previous token.
    ends = list(range(1, size + 1))
    previous = list(range(-1, size))
    merge_heap = [
        (rank, i, i + 1, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapq.heapify(merge_heap)
    while merge_heap:
        _, start, middle, end = heapq.heappop(merge_heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], previous[end] = end, -1, start
        if start and (rank := get_rank(piece[previous[start] : end])) is not None:
            heapq.heappush(merge_heap, (rank, previous[start], start, end))
        if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
            heapq.heappush(merge_heap, (rank, start, end, ends[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(ends) if end > 0]


def _decode(id_lists: pa.Array, vocabulary: pa.Array) -> pa.Array:
    ids, offsets = flatten_lists(id_lists)
    tokens = vocabulary.take(ids)
    if tokens.null_count:
        raise IndexError("An id is not in the vocabulary")
    data, token_offsets = flatten_bytes(tokens)
    return to_binary_array(data, token_offsets[offsets])


def _build_decode_table(ranks: dict[bytes, int]) -> pa.Array:
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [tokens.get(rank) for rank in range(max(tokens) + 1)], pa.large_binary()
    )
