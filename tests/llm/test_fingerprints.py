import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from ledgerloom.llm.fingerprints import (
    MAX_DIFFERENCE,
    add_fingerprints,
    bucket_counts,
    difference,
    compute_digest,
    likeness,
)
from ledgerloom.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)


def quartile_codes(fingerprint: str) -> list[int]:
    return [
        byte >> shift & 3
        for byte in bytes.fromhex(fingerprint)[4:]
        for shift in (6, 4, 2, 0)
    ]


def compare_pairs(spark, pairs, metric) -> list:
    pairs_df = create_local_df(spark, pairs, "first string, second string")
    return [
        row[0]
        for row in pairs_df.select(metric(F.col("first"), F.col("second"))).collect()
    ]


def test_bucket_counts_match_bytewise_reference():
    content = random.Random(7).randbytes(70_000)
    padded, counts = bytes(4) + content, [0] * 256
    for index in range(4, len(padded)):
        for salt, (near_offset, far_offset) in enumerate(
            itertools.combinations(range(1, 5), 2)
        ):
            hash_value = (
                int.from_bytes(
                    (
                        salt,
                        padded[index],
                        padded[index - near_offset],
                        padded[index - far_offset],
                    )
                )
                * 0x85EBCA6B
                % 2**32
            )
            counts[(hash_value ^ hash_value >> 15) * 0xC2B2AE35 % 2**32 >> 24] += 1
    assert bucket_counts(content).tolist() == counts
    quartiles = sorted(counts)[63], sorted(counts)[127], sorted(counts)[191]
    assert quartile_codes(compute_digest(content)) == [
        sum(count > quartile for quartile in quartiles) for count in counts
    ]


def test_distance_is_bounded_sum_of_penalties(spark):
    zero_digest = "00" * 68
    expected = {
        zero_digest: 0,
        "00" * 67 + "1b": 0 + 1 + 2 + 6,
        "ff020301" + "00" * 64: 1 + 6 + 6 + 2,
        "00ff1010" + "00" * 64: 48 + 16 + 16,
        "ff" * 68: MAX_DIFFERENCE,
        None: None,
    }
    assert compare_pairs(
        spark, [(zero_digest, digest) for digest in expected], difference
    ) == list(expected.values())
    assert compare_pairs(
        spark, [(digest, zero_digest) for digest in expected], difference
    ) == list(expected.values())


def test_distance_matches_per_bucket_reference(spark):
    rng = random.Random(10)
    pairs = [["00" * 40 + rng.randbytes(28).hex() for _ in range(2)] for _ in range(50)]
    expected = [
        sum((0, 1, 2, 6)[abs(a - b)] for a, b in zip(*map(quartile_codes, pair)))
        for pair in pairs
    ]
    assert compare_pairs(spark, pairs, difference) == expected


def test_similarity_decreases_as_more_text_is_replaced(spark):
    rng, pairs = random.Random(8), []
    for _ in range(30):
        text, replacement = (
            generate_text(rng, 400, lang).encode()[:2000] for lang in ("bb", "cc")
        )
        pairs += [
            (
                compute_digest(text),
                compute_digest(replacement[:n_replaced] + text[n_replaced:]),
            )
            for n_replaced in (0, 20, 300, 1000, 2000)
        ]
    scores = np.reshape(compare_pairs(spark, pairs, likeness), (30, 5))
    assert (np.diff(scores) < 0).all()
    assert (
        (scores[:, 0] == 1).all()
        and (scores[:, 1] > 0.9).all()
        and (scores[:, 4] < 0.35).all()
    )


def test_edge_case_rows_get_digest_of_full_text(spark):
    rows = collect_sorted_by_id(
        add_fingerprints(
            with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS), "fingerprint")
        )
    )
    assert [row["fingerprint"] for row in rows] == [
        compute_digest((text or "").encode()) for text in EDGE_CASE_TEXTS
    ]
    assert len({row["fingerprint"] for row in rows}) == len(
        {text or "" for text in EDGE_CASE_TEXTS}
    )
    assert add_fingerprints(documents(spark, [])).collect() == []
    assert (
        len(add_fingerprints(documents(spark, ["a", "a", "b"], [1, 1, None])).collect())
        == 3
    )
