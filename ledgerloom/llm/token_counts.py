"""Exact token counts for a SentencePiece BPE model, running BPE merges only on the words that need them.

Two properties of the vocabulary are checked before any text is read. First, no piece spans a word and the whitespace
after it, so text can be split there into pre-tokens that are encoded independently. Second, most pieces encode
to a single token on their own, so a pre-token matching one of them counts as 1 and skips BPE merging.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from ledgerloom.llm.arrays import to_binary_array, flatten_bytes, row_sums
from ledgerloom.llm.frames import prepare_workers, sanitize_text
from ledgerloom.llm.piece_cache import PieceCache

SPACE_MARKER = "▁"


def count_tokens(
    docs: DataFrame, model_file: str | Path, text_col: str = "text"
) -> DataFrame:
    """Add `n_tokens`, the SentencePiece token count excluding BOS and EOS tokens. Requires no shuffle.

    Null or empty text counts as 0, and long text is not truncated. All rows are kept, including duplicates, and
    empty input gives empty output. Other columns pass through, but an existing `n_tokens` is overwritten.
    """
    prepare_workers(docs.sparkSession)
    counter = docs.sparkSession.sparkContext.broadcast(
        TokenCounter(Path(model_file).read_bytes())
    )

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(counter.value.count(texts))

    return docs.withColumn(
        "n_tokens", count.asNondeterministic()(sanitize_text(text_col))
    )


class TokenCounter:
    """Token counter for a validated BPE model. `whole_tokens` holds the pieces that encode to one token on their own."""

    def __init__(self, model_bytes: bytes):
        spec = ModelProto.FromString(model_bytes)
        pieces = [entry.piece for entry in spec.pieces]
        if spec.trainer_spec.model_type != TrainerSpec.BPE:
            raise ValueError("Only BPE models can be counted by pre-token")
        if SPACE_MARKER not in pieces or any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in pieces
        ):
            raise ValueError(
                "The model has tokens that reach across words, so pre-tokens can't be counted apart"
            )
        self._normalizer = SentencePieceProcessor(model_proto=model_bytes)
        spec.normalizer_spec.precompiled_charsmap = b""
        spec.normalizer_spec.add_dummy_prefix = (
            spec.normalizer_spec.remove_extra_whitespaces
        ) = False
        self._merger = SentencePieceProcessor(model_proto=spec.SerializeToString())
        self.whole_tokens = pa.array(
            [p for p, ids in zip(pieces, self._merge(pieces)) if len(ids) == 1],
            pa.binary(),
        )
        self._cache = PieceCache()

    def count(self, texts: pa.Array) -> np.ndarray:
        normalized = pa.array(
            [self._normalizer.normalize(text) for text in texts.to_pylist()],
            pa.large_string(),
        )
        pre_tokens, offsets = _pre_tokenize(normalized)
        needs_merge = pc.invert(pc.is_in(pre_tokens, self.whole_tokens))
        _, id_offsets = self._cache.encode(pre_tokens.filter(needs_merge), self._merge)
        counts = np.ones(len(pre_tokens), np.int64)
        counts[needs_merge.to_numpy(zero_copy_only=False)] = np.diff(id_offsets)
        return row_sums(counts, offsets)

    def _merge(self, pre_tokens: list) -> list[list[int]]:
        return self._merger.encode(pre_tokens, num_threads=1)


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each run of space markers. Return the pre-tokens and each text's offset into them."""
    data, offsets = flatten_bytes(texts)
    first, second, third = SPACE_MARKER.encode()
    is_marker = (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[: len(is_marker)] = is_marker
    is_start[3:] &= ~is_marker
    is_start[offsets] = True
    boundaries = np.flatnonzero(is_start)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)
