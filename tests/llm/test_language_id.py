import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm.kneser_ney import ALPHABET_SIZE, ORDER, NgramBatch, cross_entropies
from ledgerloom.llm.language_id import identify_language, train_identifier
from ledgerloom.llm.queries import document_languages
from ledgerloom.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)


def labelled(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "text string, lang string"),
        "gram",
        "n",
        "lang_pred",
    )


def generate_labelled_samples(
    seed: int, n_per_language: int, languages=("aa", "bb")
) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    return [
        (generate_text(rng, rng.randint(8, 150), lang), lang)
        for lang in languages
        for _ in range(n_per_language)
    ]


def extract_ngrams(text: str) -> list[str]:
    padded = " " * (ORDER - 1) + text + " "
    return [padded[i : i + ORDER] for i in range(len(text) + 1)]


def reference_ngram_probability(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 1 / ALPHABET_SIZE
    backoff_prob = reference_ngram_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    context_counts = [
        n for observed, n in counts.items() if observed[:-1] == ngram[:-1]
    ]
    n1, n2 = (1 + list(counts.values()).count(n) for n in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    if not context_counts:
        return backoff_prob
    return (
        max(counts[ngram] - discount, 0) + discount * len(context_counts) * backoff_prob
    ) / sum(context_counts)


@pytest.fixture(scope="module")
def identifier(spark):
    return train_identifier(
        labelled(
            spark,
            [
                *generate_labelled_samples(0, 150),
                (None, "aa"),
                ("123", "zz"),
                ("kakaka", None),
            ],
        )
    )


def test_cross_entropy_matches_reference_and_ties_break_by_language_name(spark):
    texts = ["the cat sat on the mat", "the cat sat on the mat", "a rat ate that hat"]
    tied_identifier = train_identifier(
        labelled(spark, [(text, lang) for text in texts for lang in ("yy", "xx")])
    )
    counts = Counter(ngram for text in texts for ngram in extract_ngrams(text))
    (prediction,) = tied_identifier.predict(
        pa.array(["  The RAT, 42 sät!"])
    ).to_pylist()
    bits = [
        -math.log2(reference_ngram_probability(counts, ngram))
        for ngram in extract_ngrams("the rat sät")
    ]
    assert prediction["cross_entropy"] == pytest.approx(np.mean(bits))
    assert (prediction["lang_pred"], prediction["score"]) == ("xx", 0.5)


def test_pruned_model_respects_max_ngrams_and_sums_to_one(spark):
    models = train_identifier(
        labelled(spark, generate_labelled_samples(1, 60)), max_ngrams=400
    ).models
    assert 0 < sum(len(model.shares.keys) for model in models.values()) <= 400
    letters = [*sorted(set(" ".join(SYLLABLES["aa"]))), "ж"]
    ngrams = np.array([list(map(ord, " ka" + letter)) for letter in letters], np.uint32)
    probs = (
        2
        ** -cross_entropies(
            [models["aa"]],
            NgramBatch(ngrams, np.arange(len(ngrams)), np.arange(len(ngrams) + 1)),
        )[0]
    )
    assert probs.sum() + probs[-1] * (ALPHABET_SIZE - len(letters)) == pytest.approx(1)


def test_accepts_known_languages_and_rejects_unknown(identifier):
    texts, languages = zip(*generate_labelled_samples(2, 300, SYLLABLES))
    for prediction, lang in zip(
        identifier.predict(pa.array(texts)).to_pylist(), languages
    ):
        assert prediction["rejected"] == (lang == "cc") == (prediction["score"] < 0.5)
        assert prediction["lang_pred"] == lang or lang == "cc"


def test_edge_case_texts(spark, identifier):
    texts = [*EDGE_CASE_TEXTS, "́́"]
    rows = collect_sorted_by_id(
        identify_language(
            with_conflicting_columns(documents(spark, texts), "score", "rejected"),
            identifier,
        )
    )
    for row, text in zip(rows, texts, strict=True):
        if any(map(str.isalpha, text or "")):
            assert row["lang_pred"] in ("aa", "bb") and 0 < row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"], row["rejected"]) == ("und", 0, True)
    longest_row = max(rows, key=lambda row: len(row["text"] or ""))
    assert (longest_row["n_symbols"], longest_row["rejected"]) == (
        len(longest_row["text"]) + 1,
        False,
    )


def test_empty_training_set_predicts_undetermined(spark):
    empty_identifier = train_identifier(labelled(spark, []))
    assert identify_language(documents(spark, []), empty_identifier).collect() == []
    (row,) = identify_language(
        documents(spark, ["text"], [None]), empty_identifier
    ).collect()
    assert (row.lang_pred, row.rejected) == ("und", False)


def test_held_out_documents_are_identified(spark, folder, stored):
    rows = collect_sorted_by_id(document_languages(spark, folder))
    is_correct = [
        row["lang_pred"] == doc["lang"]
        for row, doc in zip(rows, stored, strict=True)
        if row["held_out"]
    ]
    assert len(is_correct) > 200 and np.mean(is_correct) > 0.98
    assert np.mean([row["rejected"] for row in rows]) < 0.01
