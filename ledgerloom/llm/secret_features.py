"""Batch tokenization and feature extraction for the secret tagger.

A token is an alphanumeric word or any other single visible character. Keys often contain a few symbols, so words
joined by those symbols are grouped into a run, and the run's shape is a feature of each of its tokens.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ledgerloom.llm.arrays import flatten_code_points, offsets_to_row_indices, row_sums

DIGIT, UPPER, LOWER, NOT_HEX, FOREIGN, JOINER, SYMBOL, SYNTAX = (
    1 << bit for bit in range(8)
)
_WORD_MASK = DIGIT | UPPER | LOWER | FOREIGN
_CHARACTERS_BY_FLAG = {
    DIGIT: string.digits,
    UPPER: string.ascii_uppercase,
    LOWER: string.ascii_lowercase,
    NOT_HEX: string.ascii_lowercase[6:] + string.ascii_uppercase[6:],
    JOINER: "+/_-",
    SYMBOL: string.punctuation,
    SYNTAX: '=:"{}',
}
# Accented and other alphabetic letters are word characters. Typographic symbols and East Asian scripts, at higher
# code points, are single-character tokens, so a key directly adjacent to them is still tokenized separately.
_FIRST_FOREIGN, _FIRST_SIGN = 0xC0, 0x2000
_LENGTH_BIN_EDGES = (2, 3, 5, 8, 12, 16, 20, 28, 36)
_SUFFIX_LENGTH = 8


class Tokens(NamedTuple):
    """A tokenized batch. `starts` and `ends` are code point offsets within each text. Each line is a CRF sequence."""

    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    line_starts: np.ndarray
    features: np.ndarray


def tokenize(texts: pa.Array) -> Tokens:
    code_points, offsets = flatten_code_points(texts)
    code_points = np.insert(code_points, np.repeat(offsets, _SUFFIX_LENGTH), ord("\n"))
    offsets = offsets + _SUFFIX_LENGTH * np.arange(1, len(offsets) + 1)
    char_flags = _CHAR_FLAGS.take(code_points, mode="clip")
    in_word = char_flags & _WORD_MASK > 0
    is_symbol = char_flags & SYMBOL > 0
    starts = np.flatnonzero(is_symbol[1:] | in_word[1:] & ~in_word[:-1]) + 1
    ends = np.flatnonzero(is_symbol[:-1] | in_word[:-1] & ~in_word[1:]) + 1
    text_indices = offsets_to_row_indices(np.searchsorted(starts, offsets))
    line_starts = np.zeros(len(starts) + 1, bool)
    line_starts[np.searchsorted(starts, np.flatnonzero(code_points == ord("\n")))] = (
        True
    )

    suffixes = _encode_suffixes(code_points, char_flags, starts, ends)
    text_classes = _classify_texts(char_flags, offsets).take(text_indices)
    features = _extract_features(
        char_flags, starts, ends, line_starts[:-1], suffixes, text_classes
    )
    return Tokens(
        text_indices,
        starts - offsets[text_indices],
        ends - offsets[text_indices],
        line_starts[:-1],
        features,
    )


def _extract_features(
    char_flags, starts, ends, line_starts, suffixes, text_classes
) -> np.ndarray:
    def lag(values: np.ndarray) -> np.ndarray:
        return np.where(line_starts, -1, np.roll(values, 1))

    def lead(values: np.ndarray) -> np.ndarray:
        return np.roll(np.where(line_starts, -1, values), -1)

    case = char_flags & (DIGIT | UPPER | LOWER)
    switch_counts = np.add.reduceat(
        (case[1:] != case[:-1]) & (case[1:] * case[:-1] > 0), starts, dtype=np.int32
    )
    token_flags = np.bitwise_or.reduceat(char_flags, starts)
    lengths = ends - starts
    shapes = _encode_token_shapes(token_flags, lengths, switch_counts)

    is_adjacent = starts == np.roll(ends, 1)
    is_joinable = token_flags & (_WORD_MASK | JOINER) > 0
    continues_run = is_adjacent & is_joinable & np.roll(is_joinable, 1)
    run_starts = np.flatnonzero(~continues_run)
    run_ids = np.cumsum(~continues_run) - 1
    run_totals = (
        np.add.reduceat(values, run_starts) for values in (lengths, switch_counts)
    )
    run_shapes = _encode_token_shapes(
        np.bitwise_or.reduceat(token_flags, run_starts), *run_totals
    ).take(run_ids)

    is_word = token_flags & _WORD_MASK > 0
    last_word_indices = np.maximum.accumulate(
        np.where(is_word | line_starts, np.arange(len(starts)), 0)
    )
    prev_word = lag(np.where(is_word, suffixes, -1).take(last_word_indices))
    second_prev_word = lag(prev_word.take(last_word_indices))
    return np.array(
        [
            # Shape features: the token, its neighbours and its run.
            2 * shapes + continues_run,
            2 * lag(shapes) + is_adjacent,
            lead(2 * shapes + is_adjacent),
            2 * run_shapes + continues_run,
            # Lexical features: the token, its neighbours, its run's first token and the two words before the run.
            suffixes,
            lag(suffixes),
            lead(suffixes),
            suffixes[run_starts].take(run_ids),
            prev_word[run_starts].take(run_ids),
            second_prev_word[run_starts].take(run_ids),
            # Document feature: how much the text resembles code or config, crossed with the run's character flags.
            text_classes << 8 | run_shapes & 0xFF,
        ],
        np.int64,
    )


def _encode_token_shapes(
    token_flags: np.ndarray, lengths: np.ndarray, switch_counts: np.ndarray
) -> np.ndarray:
    """Pack the character flags, binned length and binned rate of digit/upper/lower switches into one integer."""
    length_bins = _BIN_BY_LENGTH.take(lengths, mode="clip")
    switch_rate_bins = (switch_counts > 1) * (1 + (3 * switch_counts > lengths))
    return (3 * length_bins + switch_rate_bins) << 8 | token_flags


def _encode_suffixes(
    code_points: np.ndarray,
    char_flags: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Pack the last eight characters of each token, lowercased, into one integer."""
    lowercased = code_points.astype(np.uint8) | (char_flags & UPPER) * np.uint8(
        0x20 // UPPER
    )
    windows = np.ndarray(
        len(lowercased) - _SUFFIX_LENGTH + 1, "<u8", lowercased, strides=1
    )
    unused_bits = 8 * np.maximum(_SUFFIX_LENGTH - (ends - starts), 0).astype(np.uint64)
    return (windows[ends - _SUFFIX_LENGTH] >> unused_bits).astype(np.int64)


def _classify_texts(char_flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Classify texts by assignment syntax density: 0 (prose), 1 (medium) or 2 (high), plus 3 if over 10% digits."""
    lengths = np.diff(offsets)
    syntax_counts, digit_counts = (
        row_sums(char_flags & flag > 0, offsets) for flag in (SYNTAX, DIGIT)
    )
    return np.digitize(syntax_counts / lengths, (0.01, 0.04)) + 3 * (
        digit_counts > lengths / 10
    )


def _build_char_flag_table() -> np.ndarray:
    char_flags = np.zeros(_FIRST_SIGN + 1, np.uint8)
    char_flags[_FIRST_FOREIGN:], char_flags[_FIRST_SIGN] = FOREIGN | NOT_HEX, SYMBOL
    for flag, characters in _CHARACTERS_BY_FLAG.items():
        char_flags[list(characters.encode())] |= flag
    return char_flags


_CHAR_FLAGS = _build_char_flag_table()
_BIN_BY_LENGTH = np.digitize(np.arange(_LENGTH_BIN_EDGES[-1] + 1), _LENGTH_BIN_EDGES)
