"""All personal data in this file is synthetic or a published example number."""

import hashlib
import random
import re

import pytest

from ledgerloom.llm.pii import find_pii, redact_pii
from ledgerloom.llm.queries import personal_data_findings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    get_physical_plan,
    with_conflicting_columns,
)


def is_card(value: str) -> bool:
    digits = [int(digit) for digit in reversed(value) if digit.isdigit()]
    return (
        12 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= sum(map(str.isdigit, value)) <= 15,
    ),
}


def pattern_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_pii_spans(spark, texts) -> list[list[tuple]]:
    rows = collect_sorted_by_id(
        find_pii(with_conflicting_columns(documents(spark, texts), "pii"))
    )
    return [[tuple(span.values()) for span in row["pii"]] for row in rows]


def test_pii_dense_texts_match_reference_patterns(spark):
    rng = random.Random(5)
    fragments = [*"0123456789..@@ -+()_é🙂\n", "a.b", "x@y.z", "1.2.", "256", "0000"]
    fragments += ["4111 1111 ", "+49 30 ", " order version "]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "000000000001.2.3.4",
        "99999999999999999999.1.1.1",
    ]
    texts += ["".join(rng.choices(fragments, k=200)) for _ in range(400)]
    actual = [
        [span[:3] for span in spans if span[0] in REFERENCE_PATTERNS]
        for spans in collect_pii_spans(spark, texts)
    ]
    assert actual == list(map(pattern_spans, texts))
    assert {span[0] for spans in actual for span in spans} == set(REFERENCE_PATTERNS)


def test_long_runs_and_many_matches_do_not_overflow_or_hang(spark):
    texts = [
        "a" * 500_000,
        "7" * 500_000,
        "1 " * 200_000,
        "x@y" + ".z" * 200_000,
        "é a@b.co " * 40_000,
    ]
    assert list(map(len, collect_pii_spans(spark, texts))) == [0, 0, 0, 1, 40_000]
    assert (
        redact_pii(documents(spark, texts[-1:])).first().text == "é [EMAIL] " * 40_000
    )


def test_checksum_validation_and_context_scoring(spark):
    expected = {
        "4111 1111 1111 1111": [("card", 0.65)],
        "4111 1111 1111 1112": [],
        "My VISA: 4111-1111-1111-1111": [("card", 1.0)],
        "discarded 4111111111111111": [("card", 0.65)],
        "order 4111111111111111": [("card", 0.45)],
        "version 1.2.3.4": [("ip", 0.4)],
        "GB82 WEST 1234 5698 7654 32": [("iban", 0.75)],
        "IBAN DE89370400440532013000.": [("iban", 1.0)],
        "IBAN DE88370400440532013000.": [],
        "078-05-1120": [],
        "SSN 078-05-1120": [("ssn", 0.65)],
        "SSN 666-05-1120": [],
        "routing 011000015": [("routing", 0.55)],
        "routing 011000016": [],
        "call (202) 555-0143": [("local_phone", 0.6)],
        "call +1 (202) 555-0143": [("phone", 0.95)],
    }
    actual = [
        [(span[0], span[3]) for span in spans]
        for spans in collect_pii_spans(spark, list(expected))
    ]
    assert dict(zip(expected, actual)) == expected


def test_context_window_spans_adjacent_matches_and_is_bounded(spark):
    # The numbers are synthetic test data.
    expected = {
        "call 202-555-0143 or 202-555-0188": "call [LOCAL_PHONE] or [LOCAL_PHONE]",
        "202-555-0143, 202-555-0188 (fax)": "[LOCAL_PHONE], [LOCAL_PHONE] (fax)",
        "SSN 666-05-1120, 078-05-1120": "SSN 666-05-1120, [SSN]",
        "routing 011000016 or 011000015": "routing 011000016 or [ROUTING]",
        f"call{'🙂' * 36}202-555-0143": f"call{'🙂' * 36}[LOCAL_PHONE]",
        f"call{'🙂' * 37}202-555-0143": f"call{'🙂' * 37}202-555-0143",
        f"202-555-0143{'🙂' * 17}fax": f"[LOCAL_PHONE]{'🙂' * 17}fax",
        f"202-555-0143{'🙂' * 18}fax": f"202-555-0143{'🙂' * 18}fax",
    }
    assert [
        row["text"]
        for row in collect_sorted_by_id(redact_pii(documents(spark, list(expected))))
    ] == list(expected.values())


@pytest.mark.parametrize(
    "text, expected",
    [
        ("﻿🙂 a@b.co﻿ é 10.0.0.1", "﻿🙂 [EMAIL]﻿ é [IP]"),
        ("x 10.0.0.1@host.example y", "x [EMAIL] y"),
        ("nothing here", "nothing here"),
        (None, None),
    ],
)
def test_redaction_changes_only_matched_spans(spark, text, expected):
    assert [
        row.text
        for row in redact_pii(documents(spark, [text, text], [None, None])).collect()
    ] == [expected] * 2


def test_empty_input_returns_no_rows(spark):
    assert find_pii(documents(spark, [])).collect() == []


def test_stored_documents_are_scanned_without_python_udfs_or_shuffle(
    spark, folder, stored
):
    result_df = personal_data_findings(spark, folder)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result_df))
    for row, doc in zip(collect_sorted_by_id(result_df), stored, strict=True):
        spans = pattern_spans(doc["text"])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert (row["base_sha256"], row["spans"]) == (
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in REFERENCE_PATTERNS
        )
