import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from ledgerloom.llm.frames import resolve_tokenizer_path
from ledgerloom.llm.queries import PIECE_VOCABULARY, document_token_counts
from ledgerloom.llm.token_counts import TokenCounter, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model():
    return resolve_tokenizer_path(PIECE_VOCABULARY)


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_file=str(model))


@pytest.fixture(scope="module")
def counter(model):
    return TokenCounter(model.read_bytes())


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8") | st.sampled_from("   ▁\r\nthe;")),
        max_size=5,
    )
)
def test_counts_match_sentencepiece_for_arbitrary_unicode(counter, library, texts):
    assert counter.count(pa.array(texts, pa.string())).tolist() == [
        len(library.encode(text)) for text in texts
    ]


def test_counts_match_sentencepiece_for_every_vocabulary_piece(counter, library):
    texts = [
        library.id_to_piece(piece_id).removeprefix("▁")
        for piece_id in range(library.vocab_size())
    ]
    assert counter.count(pa.array(texts)).tolist() == list(
        map(len, library.encode(texts))
    )


def test_verified_words_skip_bpe_merge(model, library, monkeypatch):
    counter = TokenCounter(model.read_bytes())
    merged_words = []
    original_merge = counter._merge
    monkeypatch.setattr(
        counter,
        "_merge",
        lambda words: merged_words.extend(words) or original_merge(words),
    )
    assert counter.count(pa.array(["the house of xqzzyk"]))[0] == len(
        library.encode("the house of xqzzyk")
    )
    assert merged_words == ["▁xqzzyk".encode()]


def test_rejects_model_with_multi_word_tokens(model):
    model_proto = ModelProto.FromString(model.read_bytes())
    model_proto.pieces.add(piece="▁of▁the")
    with pytest.raises(ValueError, match="across words"):
        TokenCounter(model_proto.SerializeToString())


def test_counts_tokens_for_all_edge_case_rows(spark, model, library):
    rows = collect_sorted_by_id(
        count_tokens(
            with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS), "n_tokens"),
            model,
        )
    )
    assert [row["n_tokens"] for row in rows] == [
        len(library.encode(text or "")) for text in EDGE_CASE_TEXTS
    ]
    assert count_tokens(documents(spark, []), model).collect() == []
    assert (
        len(
            count_tokens(
                documents(spark, ["a", "a", "b"], [1, 1, None]), model
            ).collect()
        )
        == 3
    )


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, model, library):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    malformed_df = spark.sql("SELECT string(x'61FF62') AS text")
    assert count_tokens(malformed_df, model).select("n_tokens").first()[0] == len(
        library.encode("a�b")
    )


def test_stored_documents_match_sentencepiece(spark, folder, stored, library):
    for row, doc in zip(
        collect_sorted_by_id(document_token_counts(spark, folder)), stored, strict=True
    ):
        n_tokens = len(library.encode(doc["text"]))
        assert tuple(row.values()) == (
            doc["doc_id"],
            len(doc["text"].encode()),
            n_tokens,
            n_tokens > 4096,
        )
