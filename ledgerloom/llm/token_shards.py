"""Store a corpus as a single stream of token ids, in grammar-compressed shards that support random access.

    <path>/shards/         Parquet, one row per shard: its documents and its Re-Pair grammar
    <path>/manifest.json   each part's start offset in the stream; written last, as the commit marker

A part is the output of one task, and documents never span shards. Each grammar array of 32-bit values is split
into four byte planes, least significant first, and compressed with Zstandard.
"""

import json
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from ledgerloom.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    lengths_to_offsets,
    flatten_lists,
)
from ledgerloom.llm.frames import column, prepare_workers, sanitize_text
from ledgerloom.llm.grammar import Grammar, compress
from ledgerloom.llm.piece_cache import PieceCache
from ledgerloom.sources.filesystem import Folder, escape_glob

SHARD_TOKENS = 2**19
MAX_CACHED_WORDS = 1_000_000

_BATCH_BYTES = 2**23
_WORDS_PER_CALL, _DIVIDER = 256, "^"
_GRAMMAR_ARRAY_FIELDS = Grammar._fields[1:]
_SHARD_SCHEMA = pa.schema(
    {
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
        "first_rule": pa.int64(),
        **dict.fromkeys(_GRAMMAR_ARRAY_FIELDS, pa.binary()),
    }
)


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | Path,
    end_id: int,
    by_word: bool = False,
    shard_tokens: int = SHARD_TOKENS,
    text_col: str = "text",
    id_col: str = "doc_id",
) -> "TokenShards":
    """Encode each text with the tokenizers library, append `end_id`, and write the tokens in document id order.

    `path` must be new. A shard is closed after the document that brings it to `shard_tokens` tokens. Set `by_word`
    to encode each distinct word only once. This requires a tokenizer that drops whitespace and uses no context
    across whitespace, or between a letter and a following comma or full stop.

    Null or empty text is stored as just `end_id`, and long text is not truncated. All rows are stored, including
    duplicates. Null document ids sort first, and ties are broken by a hash of the text. Empty input gives an empty
    store. Other columns are ignored. The texts are shuffled once.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    encoder = spark.sparkContext.broadcast(
        _DocumentEncoder(tokenizer_file, end_id, by_word)
    )

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        documents = (
            document
            for batch in map(
                pa.concat_batches,
                _batch_by_size(batches, _BATCH_BYTES, lambda batch: batch.nbytes),
            )
            for document in zip(
                batch["doc_id"].to_pylist(), encoder.value.encode(batch["text"])
            )
        )
        offset = 0
        for shard_docs in _batch_by_size(
            documents, shard_tokens, lambda document: len(document[1])
        ):
            shard = _compress_shard(shard_docs)
            yield pa.RecordBatch.from_pylist(
                [{**shard, "offset": offset}], _SHARD_SCHEMA
            )
            offset += shard["n_tokens"]

    folder = Folder(spark, path)
    texts = docs.select(
        column(id_col).cast("long").alias("doc_id"),
        sanitize_text(text_col).alias("text"),
    )
    sorted_df = texts.withColumn("tie", F.xxhash64("text")).orderBy("doc_id", "tie")
    shards = sorted_df.mapInArrow(compress_partition, from_arrow_schema(_SHARD_SCHEMA))
    shards.withColumn("part", F.spark_partition_id()).write.parquet(
        folder.child("shards")
    )

    part_sizes = dict(
        _read_shards(spark, folder).groupBy("part").sum("n_tokens").collect()
    )
    part_starts = accumulate(
        (part_sizes.get(part, 0) for part in range(max(part_sizes, default=-1) + 1)),
        initial=0,
    )
    folder.write_text(
        "manifest.json",
        json.dumps({"end_id": end_id, "part_starts": list(part_starts)}),
    )
    return TokenShards(spark, path)


class TokenShards:
    """Reader for a committed store. Reads need no shuffle and return `ids` as little-endian uint32 values."""

    def __init__(self, spark: SparkSession, path: str):
        prepare_workers(spark)
        folder = Folder(spark, path)
        self._part_starts = json.loads(folder.read_text("manifest.json"))["part_starts"]
        self.n_tokens: int = self._part_starts[-1]
        part_start = F.get(
            F.from_json(F.lit(json.dumps(self._part_starts)), "array<bigint>"), "part"
        )
        self.shards: DataFrame = _read_shards(spark, folder).withColumn(
            "start", part_start + F.col("offset")
        )

    def documents(self) -> DataFrame:
        """Return (doc_id, start, n_tokens, ids) per document, where `start` is its offset in the token stream."""

        def decompress_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard, grammar in _unpack_grammars(batches):
                offsets = lengths_to_offsets(shard["doc_lengths"])
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                        "start": shard["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary_array(
                            grammar.extract(0, shard["n_tokens"]), offsets
                        ),
                    }
                )

        return self.shards.mapInArrow(
            decompress_documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def between(self, start: int, stop: int) -> DataFrame:
        """Return (start, ids) for each shard's overlap with the token range [start, stop). Other parts are pruned."""

        def extract_range(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard, grammar in _unpack_grammars(batches):
                overlap_start = max(start, shard["start"])
                ids = grammar.extract(
                    overlap_start - shard["start"],
                    min(stop - shard["start"], shard["n_tokens"]),
                )
                yield pa.record_batch(
                    {"start": [overlap_start], "ids": [ids.tobytes()]}
                )

        part_bounds = (
            bisect_right(self._part_starts, position) - 1
            for position in (start, stop - 1)
        )
        overlaps = F.greatest("start", F.lit(start)) < F.least(
            F.col("start") + F.col("n_tokens"), F.lit(stop)
        )
        return self.shards.where(
            F.col("part").between(*part_bounds) & overlaps
        ).mapInArrow(extract_range, "start long, ids binary")


class _DocumentEncoder:
    def __init__(self, tokenizer_file: str | Path, end_id: int, by_word: bool):
        self._tokenizer = Tokenizer.from_file(str(tokenizer_file))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._words = PieceCache(MAX_CACHED_WORDS) if by_word else None
        self._ends_word = _end_of_word_mask(self._tokenizer)
        (self._divider,) = self._encode_each([_DIVIDER])
        text_ids, *word_ids = self._encode_each(
            [" one, \t\r\n two. ", "one", ",", "two", "."]
        )
        if by_word and text_ids != sum(word_ids, []):
            raise ValueError(
                f"{tokenizer_file} looks across the ends of words, so it can't be applied by word"
            )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        if self._words:
            words = pc.ascii_split_whitespace(_separate_punctuation(texts))
            ids, offsets = self._words.encode(words.flatten(), self._encode_words)
            offsets = offsets[words.offsets.to_numpy()]
        else:
            ids, offsets = flatten_lists(
                pa.array(self._encode_each(texts.to_pylist()), pa.list_(pa.uint32()))
            )
        return np.split(
            np.insert(ids, offsets[1:], self._end_id),
            offsets[1:-1] + np.arange(1, len(texts)),
        )

    def _encode_words(self, words: list[bytes]) -> pa.Array:
        has_suffix = self._marks_own_end(pa.array(words, pa.string()))
        word_array = np.array(words, object)
        index_groups = np.flatnonzero(has_suffix), np.flatnonzero(~has_suffix)
        encoded_batches = [
            encode(word_array[indices[start : start + _WORDS_PER_CALL]].tolist())
            for encode, indices in zip(
                (self._encode_marked, self._encode_together), index_groups
            )
            for start in range(0, len(indices), _WORDS_PER_CALL)
        ]
        return pa.concat_arrays(encoded_batches).take(
            np.argsort(np.concatenate(index_groups), kind="stable")
        )

    def _marks_own_end(self, words: pa.Array) -> np.ndarray:
        """Return a mask of the alphabetic words whose last letter encodes to a token with the end-of-word suffix."""
        last_chars = pc.utf8_slice_codeunits(words, -1).dictionary_encode()
        has_suffix = [
            self._ends_word[ids[-1]] if ids else False
            for ids in self._encode_each(last_chars.dictionary.to_pylist())
        ]
        return np.array(has_suffix)[last_chars.indices.to_numpy()] & np.asarray(
            pc.utf8_is_alpha(words)
        )

    def _encode_marked(self, words: list[bytes]) -> pa.Array:
        """Encode words in one call and split on end-of-word tokens, since a delimiter costs as much as a word.

        Fall back to delimiters if the number of end-of-word tokens differs from the number of words.
        """
        ids = np.array(self._encode_each([b" ".join(words).decode()])[0], np.uint32)
        ends = np.flatnonzero(self._ends_word.take(ids)) + 1
        return (
            to_list_array(ids, np.append(0, ends))
            if len(ends) == len(words)
            else self._encode_together(words)
        )

    def _encode_together(self, words: list[bytes]) -> pa.Array:
        """Join words with a delimiter and encode them in one call to reduce overhead.

        Fall back to encoding them separately if the delimiter isn't a single token or a word also yields its id.
        """
        ids = np.array(
            self._encode_each([f" {_DIVIDER} ".encode().join(words).decode()])[0],
            np.uint32,
        )
        is_delimiter = np.isin(ids, self._divider, kind="sort")
        if len(self._divider) != 1 or is_delimiter.sum() != len(words) - 1:
            return pa.array(
                self._encode_each(map(bytes.decode, words)), pa.list_(pa.uint32())
            )
        lengths = np.diff(np.flatnonzero(is_delimiter), prepend=-1, append=len(ids)) - 1
        return to_list_array(ids[~is_delimiter], lengths_to_offsets(lengths))

    def _encode_each(self, texts: Iterable[str]) -> list[list[int]]:
        return [
            encoded.ids
            for encoded in self._tokenizer.encode_batch_fast(
                list(texts), add_special_tokens=False
            )
        ]


def _end_of_word_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Return a mask, indexed by token id, of tokens with the end-of-word suffix. Many models have no such suffix."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    vocabulary = tokenizer.get_vocab()
    mask = np.zeros(max(vocabulary.values()) + 1, bool)
    mask[
        [
            token_id
            for token, token_id in vocabulary.items()
            if suffix and token.endswith(suffix)
        ]
    ] = True
    return mask


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between a letter (a-z) and a following comma or full stop, giving far fewer distinct words."""
    data, offsets = flatten_bytes(texts)
    positions = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord(".")))
    positions = (
        1 + positions[(data[positions] >= ord("a")) & (data[positions] <= ord("z"))]
    )
    return to_binary_array(
        np.insert(data, positions, ord(" ")),
        offsets + np.searchsorted(positions, offsets),
    ).view(pa.string())


def _batch_by_size(
    items: Iterable, target_size: int, size_of: Callable
) -> Iterator[list]:
    """Yield batches of consecutive items, closing each batch once it reaches or exceeds `target_size`."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_of(item)
        if size >= target_size:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _compress_shard(documents: list[tuple]) -> dict:
    doc_ids, id_lists = zip(*documents)
    lengths = [len(ids) for ids in id_lists]
    grammar = compress(np.concatenate(id_lists))._asdict()
    grammar.update(
        {name: _compress_array(grammar[name]) for name in _GRAMMAR_ARRAY_FIELDS}
    )
    return {
        "n_tokens": sum(lengths),
        "doc_ids": doc_ids,
        "doc_lengths": lengths,
        **grammar,
    }


def _unpack_grammars(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for shard in batch.to_pylist():
            yield shard, Grammar(
                shard["first_rule"],
                *(_decompress_array(shard[name]) for name in _GRAMMAR_ARRAY_FIELDS),
            )


def _compress_array(values: np.ndarray) -> bytes:
    return zstandard.compress(
        values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress_array(compressed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(4, -1)
    return np.stack(planes, axis=1).view("<u4").ravel()


def _read_shards(spark: SparkSession, folder: Folder) -> DataFrame:
    schema = from_arrow_schema(_SHARD_SCHEMA).add("part", "integer")
    return spark.read.schema(schema).parquet(escape_glob(folder.child("shards")))
