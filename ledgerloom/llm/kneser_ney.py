"""Interpolated Kneser-Ney character models (Chen and Goodman, 1998), counted and smoothed with Spark.

    P(c | context) = (count - discount) / total(context) + backoff(context) * P(c | context[1:])

Highest-order n-grams use raw counts. Lower orders use continuation counts: the number of distinct preceding characters.
A fitted model is two sorted arrays of hashes with one value per hash, queried by binary search.
"""

import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import (
    NUM_CODE_POINTS,
    GOLDEN_RATIO_64,
    flatten_code_points,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from ledgerloom.sources.scratch import materialize

ORDER = 4
MAX_LANGUAGES = 1000
# Unigrams back off to a uniform distribution over roughly the number of Unicode letters.
ALPHABET_SIZE = 2**17
_SPACE = ord(" ")


class NgramBatch(NamedTuple):
    """A batch's distinct n-grams (rows of code points), the index of the one ending at each symbol, and text offsets."""

    grams: np.ndarray
    at: np.ndarray
    offsets: np.ndarray


class Alphabet:
    """Normalizes text for language identification: lowercase letters and marks, with one space after each word."""

    def __init__(self):
        categories = np.array(
            [
                unicodedata.category(chr(code_point))[0]
                for code_point in range(NUM_CODE_POINTS)
            ]
        )
        self._is_letter = categories == "L"
        self._symbols = np.full(NUM_CODE_POINTS, _SPACE, "<u4")
        letters_and_marks = np.flatnonzero(self._is_letter | (categories == "M"))
        self._symbols[letters_and_marks] = [
            ord(chr(code_point).lower()[0]) for code_point in letters_and_marks
        ]

    def windows(self, texts: pa.Array) -> NgramBatch:
        """Extract n-grams from normalized texts, left-padded with spaces. A text with no letters yields no symbols."""
        code_points, offsets = flatten_code_points(texts)
        has_letter = row_sums(self._is_letter.take(code_points), offsets, bool)
        symbols = np.insert(self._symbols.take(code_points), offsets[1:], _SPACE)
        offsets = offsets + np.arange(len(offsets))
        in_word = (symbols != _SPACE) & np.repeat(has_letter, np.diff(offsets))
        keep_mask = in_word | np.roll(in_word, 1)
        lengths = row_sums(keep_mask, offsets)
        offsets = lengths_to_offsets(lengths)

        padded = np.insert(symbols[keep_mask], np.repeat(offsets, ORDER - 1), _SPACE)
        ngrams = np.lib.stride_tricks.sliding_window_view(padded, ORDER)
        starts = concat_ranges(
            offsets[:-1] + (ORDER - 1) * np.arange(len(texts)), lengths
        )
        encoded = pa.array(_hash_rows(ngrams).take(starts)).dictionary_encode()
        ngram_indices = encoded.indices.to_numpy()
        distinct_starts = np.empty(len(encoded.dictionary), np.int64)
        distinct_starts[ngram_indices] = starts
        return NgramBatch(ngrams[distinct_starts], ngram_indices, offsets)


class HashArray(NamedTuple):
    keys: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(keys), default)
        indices = np.searchsorted(self.keys[:-1], keys)
        return np.where(self.keys[indices] == keys, self.values[indices], default)


class CharacterModel(NamedTuple):
    """The discounted probability of each n-gram (`shares`) and the backoff weight of each context (`backoffs`)."""

    shares: HashArray
    backoffs: HashArray


def cross_entropies(models: list[CharacterModel], batch: NgramBatch) -> np.ndarray:
    """Return cross-entropies in bits per symbol, with one row per model and one column per text."""
    probs = np.full((len(models), len(batch.grams)), 1 / ALPHABET_SIZE)
    for start in reversed(range(ORDER)):
        ngram_hashes, ngram_indices = np.unique(
            _hash_rows(batch.grams[:, start:]), return_inverse=True
        )
        context_hashes, context_indices = np.unique(
            _hash_rows(batch.grams[:, start:-1]), return_inverse=True
        )
        for model_probs, model in zip(probs, models):
            model_probs *= model.backoffs.get(context_hashes, 1.0)[context_indices]
            model_probs += model.shares.get(ngram_hashes, 0.0)[ngram_indices]
    bits = [
        row_sums(surprisal.take(batch.at), batch.offsets, float)
        for surprisal in -np.log2(probs)
    ]
    return np.array(bits) / np.maximum(np.diff(batch.offsets), 1)


@cache
def alphabet() -> Alphabet:
    return Alphabet()


def count_ngrams(examples: DataFrame) -> DataFrame:
    """Return (lang, gram, n) counts over the full text of all (lang, text) rows, pre-aggregated per batch in Python."""
    broadcast_alphabet = examples.sparkSession.sparkContext.broadcast(alphabet())

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                ngram_batch = broadcast_alphabet.value.windows(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                )
                ngrams = pa.array(
                    ngram_batch.grams.ravel().view(f"<U{ORDER}").tolist(), pa.string()
                )
                counts = np.bincount(ngram_batch.at)
                yield pa.record_batch(
                    {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "n": counts}
                )

    return sum_counts(
        examples.mapInArrow(count_batches, "lang string, gram string, n long")
    )


def sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def fit_models(counts: DataFrame, max_ngrams: int) -> dict[str, CharacterModel]:
    """Fit one model per language, sorted by name. The `max_ngrams` budget is split evenly across languages.

    Totals and discounts are computed before pruning. A language over its budget then has its rarest n-grams pruned,
    and their probability mass moves to the backoff weights of their contexts.
    """
    ngrams = materialize(_with_lower_orders(counts), "n-grams").rows
    tier_counts = ngrams.groupBy("lang", "order", "tier").agg(
        F.count("*").alias("grams"),
        F.expr("count_if(n = 1) AS once"),
        F.expr("count_if(n = 2) AS twice"),
    )
    histograms = dict(
        tier_counts.groupBy("lang")
        .agg(F.collect_list(F.struct("*")))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(histograms) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages")
    if not histograms:
        return {}
    min_tiers = [
        _find_pruning_tier(histogram, max_ngrams // len(histograms))
        for histogram in histograms.values()
    ]
    within_budget = (
        F.col("tier")
        >= F.map_from_arrays(F.lit(list(histograms)), F.lit(min_tiers))[F.col("lang")]
    )
    retained = (
        ngrams.filter(within_budget)
        .select("lang", "gram", "n", "total")
        .toArrow()
        .sort_by("gram")
    )
    return {
        lang: _build_model(
            retained.filter(pc.field("lang") == lang),
            _estimate_discounts(histograms[lang]),
        )
        for lang in sorted(histograms)
    }


def _with_lower_orders(counts: DataFrame) -> DataFrame:
    """Append continuation counts, then add each n-gram's `order`, context `total` and `tier` (floor of log2 count)."""
    suffixes = F.explode(
        F.array(*(F.right("gram", F.lit(order)) for order in range(2, ORDER + 1)))
    )
    distinct_suffixes = counts.select("lang", suffixes.alias("gram")).distinct()
    continuations = sum_counts(
        distinct_suffixes.selectExpr("lang", "substr(gram, 2) AS gram", "1L AS n")
    )
    # Window partitions are bounded: a context has at most one row per alphabet symbol.
    context_window = Window.partitionBy("lang", F.expr("left(gram, length(gram) - 1)"))
    return counts.unionByName(continuations).withColumns(
        {
            "order": F.length("gram"),
            "total": F.sum("n").over(context_window),
            "tier": F.floor(F.log2("n")),
        }
    )


def _find_pruning_tier(histogram: list, budget: int) -> int:
    tier_sizes = Counter()
    for entry in histogram:
        tier_sizes[entry.tier] += entry.grams
    for tier in sorted(tier_sizes, reverse=True):
        budget -= tier_sizes[tier]
        if budget < 0:
            return tier + 1
    return 0


def _estimate_discounts(histogram: list) -> np.ndarray:
    """Estimate each order's discount as n1 / (n1 + 2 * n2), where n1 and n2 count the n-grams seen once and twice.

    Add-one smoothing of both counts keeps the discount strictly between 0 and 1.
    """
    n1, n2 = np.ones((2, ORDER + 1))
    for entry in histogram:
        n1[entry.order] += entry.once
        n2[entry.order] += entry.twice
    return n1 / (n1 + 2 * n2)


def _build_model(counts: pa.Table, discounts: np.ndarray) -> CharacterModel:
    # Leading zeros don't change a hash, so n-grams of all orders can be zero-padded into one matrix.
    ngrams = flatten_code_points(pc.utf8_lpad(counts["gram"], ORDER, "\0"))[0].reshape(
        -1, ORDER
    )
    probs = (
        counts["n"].to_numpy() - discounts[np.count_nonzero(ngrams, axis=1)]
    ) / counts["total"].to_numpy()
    ngram_hashes, first_indices = np.unique(_hash_rows(ngrams), return_index=True)
    context_hashes, context_indices = np.unique(
        _hash_rows(ngrams[:, :-1]), return_inverse=True
    )
    backoffs = np.maximum(1 - np.bincount(context_indices, probs), np.finfo(float).eps)
    return CharacterModel(
        HashArray(ngram_hashes, probs[first_indices]),
        HashArray(context_hashes, backoffs),
    )


def _hash_rows(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for symbols in ngrams.T:
        hashes += symbols
        hashes *= GOLDEN_RATIO_64
    return hashes
