r"""Vectorized pre-tokenization of text batches, equivalent to splitting with this regex:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

The regex is implemented as a small finite automaton over character classes. Each character defines a state
transition function. Function composition is associative, so a parallel prefix scan yields the state before every
character (Ladner and Fischer, 1980). That state, the character and the next one determine whether a pre-token
starts there.
"""

from enum import IntEnum
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken

from ledgerloom.llm.arrays import (
    NUM_CODE_POINTS,
    to_binary_array,
    flatten_bytes,
    flatten_code_points,
)

Kind = IntEnum(
    "Kind", "SYMBOL LETTER NUMBER SPACE WHITE APOSTROPHE S_T_M_D R_V L E EDGE", start=0
)
State = IntEnum(
    "State",
    "FRESH WORD NUMBER SYMBOLS SPACE WHITE APOSTROPHE AWAITS_E AWAITS_L",
    start=0,
)

_BLANK_KINDS = (Kind.SPACE, Kind.WHITE)
_NAMED_CHARACTERS = {
    " ": Kind.SPACE,
    "'": Kind.APOSTROPHE,
    "stmd": Kind.S_T_M_D,
    "rv": Kind.R_V,
    "l": Kind.L,
    "e": Kind.E,
}
_DEFAULT_TRANSITIONS = {
    Kind.EDGE: State.FRESH,
    Kind.SPACE: State.SPACE,
    Kind.WHITE: State.WHITE,
    Kind.NUMBER: State.NUMBER,
    Kind.SYMBOL: State.SYMBOLS,
}
_CONTRACTION_TRANSITIONS = {
    (State.APOSTROPHE, Kind.S_T_M_D): State.FRESH,
    (State.APOSTROPHE, Kind.R_V): State.AWAITS_E,
    (State.APOSTROPHE, Kind.L): State.AWAITS_L,
    (State.AWAITS_E, Kind.E): State.FRESH,
    (State.AWAITS_L, Kind.L): State.FRESH,
}


class Pretokenizer:
    """Table-driven pre-tokenizer. Each transition function has an id; for a single character, the id is its Kind."""

    def __init__(self):
        self._kinds = _build_character_kind_table()
        transitions = [
            tuple(_next_state(state, kind) for state in State) for kind in Kind
        ]
        for first in transitions:
            transitions.extend(
                sorted(
                    {
                        _compose_transitions(first, second)
                        for second in transitions[: len(Kind)]
                    }
                    - set(transitions)
                )
            )
        self._composed = np.array(
            [
                [transitions.index(_compose_transitions(f, g)) for g in transitions]
                for f in transitions
            ],
            np.uint8,
        )
        self._starts = np.array(
            [
                [[_starts(f[State.FRESH], a, b) for b in Kind] for a in Kind]
                for f in transitions
            ]
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of UTF-8 pre-tokens and each text's offset into it."""
        data, byte_offsets = flatten_bytes(texts)
        code_points, offsets = flatten_code_points(texts)
        kinds = np.insert(self._kinds.take(code_points), offsets, Kind.EDGE)
        prefixes = self._scan(kinds)[:-2]
        current_kinds = kinds[1:-1]
        next_kinds = kinds[2:]
        is_start = self._starts.take(
            (prefixes.astype(np.uint16) * len(Kind) + current_kinds) * len(Kind)
            + next_kinds
        )
        is_start_byte = (data & 0xC0) != 0x80
        is_start_byte[is_start_byte] = is_start[current_kinds != Kind.EDGE]
        boundaries = np.append(np.flatnonzero(is_start_byte), len(data))
        return to_binary_array(data, boundaries), np.searchsorted(
            boundaries, byte_offsets
        )

    def _scan(self, transitions: np.ndarray) -> np.ndarray:
        """Compose the transitions with an inclusive prefix scan, in linear work and logarithmic depth."""
        if len(transitions) < 2:
            return transitions
        even, odd = transitions[0::2], transitions[1::2]
        prefixes = transitions.copy()
        prefixes[1::2] = pair_prefixes = self._scan(
            self._compose(even[: len(odd)], odd)
        )
        prefixes[2::2] = self._compose(pair_prefixes[: len(even) - 1], even[1:])
        return prefixes

    def _compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._composed.take(
            first.astype(np.uint16) * len(self._composed) + second
        )


def _compose_transitions(first: tuple, second: tuple) -> tuple:
    return tuple(second[state] for state in first)


def _next_state(state: State, kind: Kind) -> State:
    if kind is Kind.APOSTROPHE:
        return (
            State.SYMBOLS
            if state in (State.SYMBOLS, State.SPACE, State.APOSTROPHE)
            else State.APOSTROPHE
        )
    return _DEFAULT_TRANSITIONS.get(
        kind, _CONTRACTION_TRANSITIONS.get((state, kind), State.WORD)
    )


def _starts(state: State, kind: Kind, next_kind: Kind) -> bool:
    """Return whether a character of `kind`, read in `state`, starts a pre-token."""
    if kind in _BLANK_KINDS:
        return state not in (State.SPACE, State.WHITE) or next_kind not in (
            *_BLANK_KINDS,
            Kind.EDGE,
        )
    if state is State.SPACE:
        return False
    if kind is Kind.NUMBER:
        return state is not State.NUMBER
    if kind in (Kind.SYMBOL, Kind.APOSTROPHE):
        return state not in (State.SYMBOLS, State.APOSTROPHE)
    if state is State.APOSTROPHE:
        return kind is not Kind.S_T_M_D and (kind, next_kind) not in (
            (Kind.R_V, Kind.E),
            (Kind.L, Kind.L),
        )
    return state not in (State.WORD, State.AWAITS_E, State.AWAITS_L)


@cache
def _build_character_kind_table() -> np.ndarray:
    """Map every code point to its Kind. Uses tiktoken's Unicode classes, as Python's Unicode version may differ."""
    kinds = np.full(NUM_CODE_POINTS, Kind.SYMBOL, np.uint8)
    all_characters = "".join(
        map(chr, chain(range(0xD800), range(0xE000, NUM_CODE_POINTS)))
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    for unicode_class, kind in (
        (r"\p{L}", Kind.LETTER),
        (r"\p{N}", Kind.NUMBER),
        (r"\s", Kind.WHITE),
    ):
        class_filter = tiktoken.Encoding(
            kind.name,
            pat_str=unicode_class,
            mergeable_ranks=byte_ranks,
            special_tokens={},
        )
        kinds[
            list(
                map(
                    ord,
                    class_filter.decode(class_filter.encode_ordinary(all_characters)),
                )
            )
        ] = kind
    for characters, kind in _NAMED_CHARACTERS.items():
        kinds[list(map(ord, characters))] = kind
    return kinds
