import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from ledgerloom.llm.arrays import sort_with_indices
from ledgerloom.llm.frames import resolve_tokenizer_path
from ledgerloom.llm.grammar import compress
from ledgerloom.llm.queries import WORD_VOCABULARY, stored_token_ids
from ledgerloom.llm.token_shards import (
    TokenShards,
    _DocumentEncoder,
    write_token_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)


def encode_with_reference_tokenizer(
    texts, tokenizer_name=WORD_VOCABULARY
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def unpack_token_ids(rows) -> list[list[int]]:
    return [np.frombuffer(row.ids, "<u4").tolist() for row in rows]


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(st.integers(0, 3), max_size=60), st.integers(1, 60), st.data())
def test_compression_round_trips_any_slice(motif, n_repeats, data):
    noise = np.random.default_rng(n_repeats).integers(0, 50, 30 * (n_repeats - 1))
    ids = np.concatenate([np.tile(np.array(motif, int), n_repeats), noise])
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    grammar = compress(ids)
    assert grammar.extract(0, len(ids)).tolist() == ids.tolist()
    assert grammar.extract(start, stop).tolist() == ids[start:stop].tolist()


def test_most_frequent_pair_is_replaced_first():
    grammar = compress(
        np.array([1, 2, 3, 10, 1, 2, 3, 11, 1, 2, 3, 12, 1, 2, 3, 13, 2, 3])
    )
    assert list(zip(grammar.left, grammar.right, grammar.lengths)) == [
        (2, 3, 2),
        (1, 14, 3),
    ]
    assert grammar.sequence.tolist() == [15, 10, 15, 11, 15, 12, 15, 13, 14]


@pytest.mark.parametrize("motif", [[7], list(range(100))])
def test_repetitive_input_compresses_to_nested_rules(motif):
    grammar = compress(np.tile(motif, 1000))
    assert len(grammar.sequence) + 2 * len(grammar.left) < 3 * len(motif) + 40


def test_sorts_keys_too_wide_for_bit_packing():
    keys, indices = sort_with_indices(np.array([2**62, 5, 2**62, 0]))
    assert (keys.tolist(), indices.tolist()) == ([0, 5, 2**62, 2**62], [3, 1, 0, 2])


@pytest.mark.parametrize(
    "name, by_word", [(WORD_VOCABULARY, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_texts_are_stored_untruncated_and_in_order(
    unmerged_spark, tmp_path, name, by_word
):
    docs_df = with_conflicting_columns(
        documents(
            unmerged_spark, EDGE_CASE_TEXTS[::-1], range(len(EDGE_CASE_TEXTS), 0, -1)
        ),
        "tie",
        "part",
        "ids",
    )
    store = write_token_shards(
        docs_df,
        str(tmp_path / "ids [1]"),
        resolve_tokenizer_path(name),
        2,
        by_word,
        shard_tokens=50,
    )
    rows = store.documents().orderBy("start").collect()
    expected = encode_with_reference_tokenizer(EDGE_CASE_TEXTS, name)
    assert unpack_token_ids(rows) == expected
    assert [row.doc_id for row in rows] == list(range(1, len(EDGE_CASE_TEXTS) + 1))
    assert [row.start for row in rows] + [store.n_tokens] == [
        0,
        *np.cumsum(list(map(len, expected))),
    ]


def test_encoding_alphabetic_words_has_minimal_token_overhead(monkeypatch):
    rng, tokenizer_outputs = random.Random(2), []
    text = " ".join({"".join(rng.choices("abcdeÉñß", k=8)) for _ in range(2000)})
    encoder = _DocumentEncoder(resolve_tokenizer_path(WORD_VOCABULARY), 2, by_word=True)
    original_encode_each = encoder._encode_each

    def encode_each_spy(texts):
        id_lists = original_encode_each(texts)
        tokenizer_outputs.extend(id_lists)
        return id_lists

    monkeypatch.setattr(encoder, "_encode_each", encode_each_spy)
    (ids,) = encoder.encode(pa.array([text]))
    assert [ids.tolist()] == encode_with_reference_tokenizer([text])
    assert sum(map(len, tokenizer_outputs)) < 1.01 * len(ids)


@pytest.mark.parametrize(
    "odd",
    ["İstanbul", "\u0958a", "it's", "a1", "^", "a</w>b", "<|endoftext|>", "\xa0", "語"],
)
def test_missing_or_multiple_end_of_word_markers_do_not_misalign_other_words(odd):
    texts = ["One two", odd, f"three {odd} four", "", "five"]
    encoded = _DocumentEncoder(
        resolve_tokenizer_path(WORD_VOCABULARY), 2, by_word=True
    ).encode(pa.array(texts))
    assert [ids.tolist() for ids in encoded] == encode_with_reference_tokenizer(texts)


def test_reopened_store_supports_range_reads(unmerged_spark, tmp_path):
    rng = random.Random(1)
    path = str(tmp_path / "ids")
    texts = [generate_text(rng, 200) for _ in range(60)]
    write_token_shards(
        documents(unmerged_spark, texts),
        path,
        resolve_tokenizer_path(WORD_VOCABULARY),
        2,
        shard_tokens=1000,
    )
    expected_ids = sum(encode_with_reference_tokenizer(texts), [])
    store = TokenShards(unmerged_spark, path)
    for start, stop in [
        (0, 1),
        (777, 9001),
        (5000, 5000),
        (len(expected_ids) - 3, len(expected_ids) + 9),
    ]:
        assert (
            sum(unpack_token_ids(sorted(store.between(start, stop).collect())), [])
            == expected_ids[start:stop]
        )


def test_null_ids_sort_first_and_duplicates_are_preserved(spark, tmp_path):
    docs_df = documents(spark, ["b", "a", "a", "c"], [5, 1, 1, None])
    store = write_token_shards(
        docs_df, str(tmp_path / "ids"), resolve_tokenizer_path(WORD_VOCABULARY), 2
    )
    assert sorted(store.documents().select("start", "doc_id").collect()) == [
        (0, None),
        (2, 1),
        (4, 1),
        (6, 5),
    ]


def test_empty_input_writes_empty_store_and_overwrite_fails(spark, tmp_path):
    write_args = (
        documents(spark, []),
        str(tmp_path / "ids"),
        resolve_tokenizer_path(WORD_VOCABULARY),
        2,
    )
    store = write_token_shards(*write_args)
    assert (
        store.n_tokens,
        store.documents().collect(),
        store.between(0, 9).collect(),
    ) == (0, [], [])
    with pytest.raises(AnalysisException):
        write_token_shards(*write_args)


def test_stored_documents_match_reference_tokenizer(spark, folder, stored):
    start = 0
    for row, ids in zip(
        collect_sorted_by_id(stored_token_ids(spark, folder)),
        encode_with_reference_tokenizer(d["text"] for d in stored),
        strict=True,
    ):
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (
            start,
            len(ids),
            zlib.crc32(np.array(ids, "<u4")),
        )
        start += len(ids)
