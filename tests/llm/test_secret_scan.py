"""All credentials in this file are synthetic test data."""

import hashlib
import itertools
import random
import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerloom.llm import crf
from ledgerloom.llm.queries import read_documents, secret_findings
from ledgerloom.llm.secret_scan import (
    find_secrets,
    redact_secrets,
    predict_secret_spans,
    train_tagger,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    with_conflicting_columns,
)

REFERENCE_PATTERNS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
)


def pattern_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger(spark, folder):
    return train_tagger(read_documents(spark, folder))


@pytest.fixture(scope="module")
def unseen(test_data) -> list[str]:
    texts = pq.read_table(test_data / "sf0.1" / "documents.parquet")["text"].to_pylist()
    return [text for text in texts[-2000:] if not pattern_spans(text)]


def score_all_paths(emissions, transitions) -> dict[tuple, float]:
    return {
        path: emissions[range(len(path)), path].sum()
        + transitions[(0, *path), (*path, 0)].sum()
        for path in itertools.product(crf.TAGS, repeat=len(emissions))
    }


@pytest.mark.parametrize("seed", range(10))
def test_crf_decoding_and_expected_transitions_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    emissions = rng.normal((2, 0, 0), 3, (18, 3))
    transitions = rng.normal(0, 1.5, (3, 3))
    start_mask = np.isin(np.arange(18), (0, 1, 7, 10, 12))
    expected_tags = []
    expected_transitions = np.zeros((3, 3))
    for chain in np.split(emissions, np.flatnonzero(start_mask)[1:]):
        scores = score_all_paths(chain, transitions)
        expected_tags += max(scores, key=scores.get)
        normalizer = sum(map(np.exp, scores.values()))
        for path, score in scores.items():
            np.add.at(
                expected_transitions,
                ((0, *path), (*path, 0)),
                np.exp(score) / normalizer,
            )
    assert crf.viterbi(emissions, transitions, start_mask).tolist() == expected_tags
    assert crf.decode_tags(emissions, transitions, start_mask).tolist() == expected_tags
    assert crf.forward_backward(emissions, transitions, start_mask)[1] == pytest.approx(
        expected_transitions
    )


def test_tagger_detects_formats_missed_by_patterns(tagger, unseen):
    rng = random.Random(3)
    texts = []
    expected_keys = []
    key_formats = [
        ("", "ghp_", 36),
        ("", "dop_v1_", 40),
        ("pwd: ", "", 14),
        ("Bearer ", "", 28),
        ("SIGNING_KEY=", "", 20),
    ]
    for text in unseen[:500]:
        context, prefix, length = rng.choice(key_formats)
        key = (
            prefix
            + "".join(rng.choices(string.ascii_letters + string.digits, k=length))
            + "7x"
        )
        before, _, after = text.partition(" ")
        texts.append(f"{before} {context}{key} {after}")
        expected_keys.append(key)
    spans = predict_secret_spans(tagger, pa.array(texts)).to_pylist()
    is_detected = [
        key in (text[s["start"] : s["end"]] for s in doc_spans)
        for text, key, doc_spans in zip(texts, expected_keys, spans)
    ]
    assert np.mean(is_detected) > 0.95


def test_tagger_has_no_false_positives_on_clean_documents(tagger, unseen):
    hard_negatives = [
        "The password is required. See https://example.com/docs/getting-started",
        "token = None\nretries = 30",
    ]
    spans = predict_secret_spans(
        tagger, pa.array([*unseen, *hard_negatives])
    ).to_pylist()
    assert [
        text[s["start"] : s["end"]]
        for text, doc_spans in zip([*unseen, *hard_negatives], spans)
        for s in doc_spans
    ] == []


def test_pattern_spans_are_always_reported(spark, tagger):
    rng = random.Random(4)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "AKIA",
        "ABCD123",
        "0a1b2c3d",
        "🙂",
        "\n",
    ]
    texts = [*EDGE_CASE_TEXTS, "f" * 200_000, "secret=0123456789abcdef é " * 5000]
    texts += ["".join(rng.choices(fragments, k=80)) for _ in range(300)]
    rows = collect_sorted_by_id(
        find_secrets(
            with_conflicting_columns(documents(spark, texts), "secrets", "_tagged_0"),
            tagger,
        )
    )
    actual = [
        [tuple(span.values()) for span in row["secrets"] if span["kind"] != "tagged"]
        for row in rows
    ]
    assert actual == list(map(pattern_spans, texts))
    assert {row["_tagged_0"] for row in rows} == {"extra"}


def test_redaction_masks_pattern_and_tagger_spans(spark, tagger):
    texts = [
        "é🙂 token=0123456789abcdef00 and ghp_aB3dE5gH7jK9mN1pQ3sT5vW7yZ9bC1dE3fG5 end",
        "clean",
        "clean",
        None,
    ]
    redacted_df = redact_secrets(documents(spark, texts, [0, 1, 1, None]), tagger)
    assert [row["text"] for row in collect_sorted_by_id(redacted_df)] == [
        "é🙂 [SECRET] and [SECRET] end",
        "clean",
        "clean",
        None,
    ]


def test_tagger_trains_on_empty_input(spark):
    tagger = train_tagger(documents(spark, []))
    assert find_secrets(documents(spark, []), tagger).collect() == []
    assert predict_secret_spans(
        tagger, pa.array(["pwd = x8Kq2Lm9Zt4w", ""])
    ).to_pylist() == [[{"start": 6, "end": 18}], []]


def test_stored_documents_match_reference_patterns(spark, folder, stored):
    for row, doc in zip(
        collect_sorted_by_id(secret_findings(spark, folder)), stored, strict=True
    ):
        spans = [":".join(map(str, span)) for span in pattern_spans(doc["text"])]
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(spans)
        assert set(spans) <= set(row["spans"].split(","))
