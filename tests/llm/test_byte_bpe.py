import hashlib
import itertools

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from ledgerloom.llm.byte_bpe import (
    Encoder,
    decode_ids,
    encode_texts,
    ids_in_byte_range,
    read_ranks,
)
from ledgerloom.llm.frames import resolve_tokenizer_path
from ledgerloom.llm.piece_cache import PieceCache
from ledgerloom.llm.pretokenizer import Pretokenizer
from ledgerloom.llm.queries import BYTE_VOCABULARY, byte_bpe_round_trip
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    get_physical_plan,
    with_conflicting_columns,
)

PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def vocabulary():
    return resolve_tokenizer_path(BYTE_VOCABULARY)


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=PRETOKENIZE_PATTERN,
        mergeable_ranks=read_ranks(vocabulary),
        special_tokens={},
    )


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(read_ranks(vocabulary))


def test_pretokenizer_matches_regex_on_all_short_character_class_sequences():
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in itertools.product("a1! \n'srle", repeat=length)
    ]
    pieces, offsets = Pretokenizer().split(pa.array(texts))
    pieces = pieces.cast(pa.string()).to_pylist()
    assert [pieces[start:end] for start, end in zip(offsets, offsets[1:])] == list(
        map(regex.compile(PRETOKENIZE_PATTERN).findall, texts)
    )


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8") | st.sampled_from(" '\nstmdrvle")),
        max_size=5,
    )
)
def test_encoder_matches_tiktoken_on_arbitrary_unicode(encoder, library, texts):
    token_ids = (
        encoder.encode(pa.array(texts, pa.string())).field("token_ids").to_pylist()
    )
    assert token_ids == [library.encode_ordinary(text) for text in texts]


def test_edge_case_texts_round_trip_with_correct_offsets(spark, vocabulary, library):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "token_ids", "DECODED"
    )
    result_df = decode_ids(encode_texts(docs_df, vocabulary), vocabulary)
    for row, text in zip(collect_sorted_by_id(result_df), EDGE_CASE_TEXTS, strict=True):
        assert row["token_ids"] == library.encode_ordinary(text or "")
        assert row["decoded"] == (text or "").encode()
        token_lengths = map(len, library.decode_tokens_bytes(row["token_ids"]))
        assert (
            row["token_offsets"]
            == list(itertools.accumulate(token_lengths, initial=0))[:-1]
        )
        assert (row["text"], row["_result_0"]) == (text, "extra")
    assert "Exchange" not in get_physical_plan(result_df)


def test_offsets_support_decoding_a_byte_range(spark, vocabulary):
    encoded_df = encode_texts(
        documents(spark, ["one two three four", None]), vocabulary
    )
    decoded_df = decode_ids(
        encoded_df.withColumn("part", ids_in_byte_range(5, 9)), vocabulary, "part"
    )
    assert [row["decoded"] for row in collect_sorted_by_id(decoded_df)] == [
        b" two three",
        b"",
    ]


def test_null_arrays_decode_to_empty_bytes_and_unknown_ids_raise(spark, vocabulary):
    assert (
        decode_ids(spark.sql("SELECT NULL::ARRAY<INT> AS token_ids"), vocabulary)
        .first()
        .decoded
        == b""
    )
    with pytest.raises(PythonException):
        decode_ids(spark.sql("SELECT array(99999) AS token_ids"), vocabulary).collect()


def test_preserves_row_count_for_empty_input_and_duplicates(spark, vocabulary):
    assert (
        decode_ids(encode_texts(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )
    assert (
        len(
            encode_texts(
                documents(spark, ["a", "a", "b"], [1, 1, None]), vocabulary
            ).collect()
        )
        == 3
    )


def test_full_cache_does_not_change_results():
    cache, cache_misses = PieceCache(capacity=1), []

    def encode_as_bytes(pieces):
        cache_misses.extend(pieces)
        return map(list, pieces)

    for _ in range(2):
        token_ids, offsets = cache.encode(
            pa.array([b"ab", b"", b"c", b"ab"]), encode_as_bytes
        )
        assert (bytes(token_ids.tolist()), offsets.tolist()) == (
            b"abcab",
            [0, 2, 2, 3, 5],
        )
    assert cache_misses == [b"ab", b"", b"c", b"", b"c"]


def test_stored_documents_match_tiktoken(spark, folder, stored, library):
    for row, doc in zip(
        collect_sorted_by_id(byte_bpe_round_trip(spark, folder)), stored, strict=True
    ):
        expected_ids = np.array(library.encode_ordinary(doc["text"]), "<u4")
        assert (row["n_tokens"], row["ids_sha256"]) == (
            len(expected_ids),
            hashlib.sha256(expected_ids).hexdigest(),
        )
        assert row["decoded_sha256"] == hashlib.sha256(doc["text"].encode()).hexdigest()
