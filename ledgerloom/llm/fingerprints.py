"""Locality-sensitive document digests based on TLSH (Oliver, Cheng and Chen, 2013), but not in the TLSH format.

Each byte forms six triplets with two of the four preceding bytes. The triplets are hashed into 256 buckets, and
the digest stores only the quartile of each bucket's count, which small edits rarely change. It is 68 bytes, as hex:

    checksum | log-scaled length | lower and middle quartile, in 16ths of the upper | 2 bits per bucket
"""

import math
import operator
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.frames import prepare_workers, sanitize_text

NUM_BUCKETS = 256
WINDOW_SIZE = 5
LENGTH_STEPS_PER_DOUBLING = 4
# Distance penalty for a bucket whose quartile codes differ by 1, 2 or 3.
QUARTILE_PENALTIES = (1, 2, 6)
# (penalty per unit of difference, maximum penalty) for each header byte: checksum, length and the two ratios.
HEADER_PENALTIES = ((1, 1), (3, 48), (2, 16), (2, 16))
# Approximate distance between digests of random texts. Larger distances are capped, as they are equally unrelated.
MAX_DIFFERENCE = 450

_CHUNK_BYTES = 2**16
_PAIR_LAGS = np.array(list(combinations(range(1, WINDOW_SIZE), 2))).T
_TRIPLET_SALTS = np.arange(_PAIR_LAGS.shape[1], dtype=np.uint32)[:, None] << 24
# The multipliers of MurmurHash3's 32-bit finalizer.
_HASH_MULTIPLIERS = (np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35))


def add_fingerprints(
    docs: DataFrame, text_col: str = "text", name: str = "fingerprint"
) -> DataFrame:
    """Add each text's digest as the column `name`, replacing any existing column of that name. Requires no shuffle.

    Identical texts have identical digests. Null is treated as empty, and long texts are not truncated.
    Texts under about 50 bytes fill few buckets, so their digests are similar regardless of content. All rows are
    preserved, including duplicates, and empty input gives empty output.
    """
    prepare_workers(docs.sparkSession)

    @F.arrow_udf("string")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_digest(content) for content in texts.to_pylist()], pa.string()
        )

    return docs.withColumn(name, fingerprint(sanitize_text(text_col).cast("binary")))


def difference(first: Column, second: Column) -> Column:
    """Return the distance between two digests, from 0 (identical) to MAX_DIFFERENCE, or null if either is null."""

    def parse_hex(position: Column | int, digits: int) -> list[Column]:
        return [
            F.conv(F.substring(digest, position, digits), 16, 10).cast("long")
            for digest in (first, second)
        ]

    header_distance = sum(
        F.least(
            F.abs(operator.sub(*parse_hex(2 * index + 1, 2))) * weight,
            F.lit(max_penalty),
        )
        for index, (weight, max_penalty) in enumerate(HEADER_PENALTIES)
    )
    body_start = 2 * len(HEADER_PENALTIES) + 1
    word_pairs = F.transform(
        F.lit(list(range(body_start, body_start + NUM_BUCKETS // 2, 8))),
        lambda pos: F.array(parse_hex(pos, 8)),
    )
    total = F.aggregate(
        word_pairs,
        header_distance,
        lambda acc, pair: acc + _quartile_distance(pair[0], pair[1]),
    )
    return F.when(
        first.isNotNull() & second.isNotNull(), F.least(total, F.lit(MAX_DIFFERENCE))
    )


def likeness(first: Column, second: Column) -> Column:
    """Return the similarity of two digests, from 0 (unrelated) to 1 (identical)."""
    return 1 - difference(first, second) / MAX_DIFFERENCE


def compute_digest(content: bytes) -> str:
    counts = bucket_counts(content)
    quartiles = np.sort(counts)[NUM_BUCKETS // 4 - 1 : -1 : NUM_BUCKETS // 4]
    codes = np.searchsorted(quartiles, counts).reshape(-1, 4) @ (64, 16, 4, 1)
    lower, middle, upper = quartiles.tolist()
    log_length = int(LENGTH_STEPS_PER_DOUBLING * math.log2(len(content) + 1))
    header = (
        zlib.crc32(content) % 256,
        log_length,
        16 * lower // max(upper, 1),
        16 * middle // max(upper, 1),
    )
    return bytes((*header, *codes.tolist())).hex()


def bucket_counts(content: bytes) -> np.ndarray:
    """Count the triplets in each bucket. The input is left-padded with zeros, and long texts are read in chunks."""
    counts = np.zeros(NUM_BUCKETS, np.int64)
    lookback = WINDOW_SIZE - 1
    padded = np.frombuffer(bytes(lookback) + content, np.uint8)
    for start in range(0, len(content), _CHUNK_BYTES):
        chunk = padded[start : start + _CHUNK_BYTES + lookback]
        lagged = np.array(
            [chunk[lookback - lag : len(chunk) - lag] for lag in range(WINDOW_SIZE)],
            np.uint32,
        )
        hashes = (
            _TRIPLET_SALTS
            | lagged[0] << 16
            | lagged[_PAIR_LAGS[0]] << 8
            | lagged[_PAIR_LAGS[1]]
        ) * _HASH_MULTIPLIERS[0]
        hashes ^= hashes >> 15
        hashes *= _HASH_MULTIPLIERS[1]
        counts += np.bincount((hashes >> 24).ravel(), minlength=NUM_BUCKETS)
    return counts


def _quartile_distance(first: Column, second: Column) -> Column:
    """Sum the penalties over the 16 buckets in two words. If both bits differ, the codes are 1 and 2, or 0 and 3."""

    def extract_bits(word: Column, shift: int) -> Column:
        return F.shiftright(word, shift).bitwiseAND(0x55555555)

    low_diff, high_diff = (
        extract_bits(first.bitwiseXOR(second), shift) for shift in (0, 1)
    )
    both_diff = low_diff.bitwiseAND(high_diff)
    inner_diff = both_diff.bitwiseAND(
        extract_bits(first, 0).bitwiseXOR(extract_bits(first, 1))
    )
    distance_masks = (
        low_diff - both_diff + inner_diff,
        high_diff - both_diff,
        both_diff - inner_diff,
    )
    return sum(
        F.bit_count(mask) * penalty
        for mask, penalty in zip(distance_masks, QUARTILE_PENALTIES)
    )
