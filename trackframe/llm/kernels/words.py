"""Byte-level BPE pre-tokenization as a deterministic transducer, evaluated with a parallel prefix scan.

A word is an English contraction, a run of whitespace, or a run of letters, digits or other symbols with at most one
leading space. When text follows a run of whitespace, the run's last character is split off and matched with that text.
"""

import re
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from trackframe.llm.kernels.texts import decode_code_points, flatten_values, packed

# Character classes. The letters in 's, 't, 'm, 'd, 're, 've and 'll have dedicated classes. STOP marks end of text.
LETTER, STMD, RV, E, L, DIGIT, SIGN, QUOTE, SPACE, BLANK, STOP, UNSEEN = range(12)
_FIXED_KINDS = {"stmd": STMD, "rv": RV, "e": E, "l": L, "'": QUOTE, " ": SPACE}

# States: CLOSED is between words; the others track the last one or two characters of the current word.
_STATES = (
    CLOSED,
    IN_LETTERS,
    IN_DIGITS,
    IN_SIGNS,
    AT_SPACE,
    AT_BLANK,
    AT_QUOTE,
    AT_QUOTE_RV,
    AT_QUOTE_L,
) = range(9)

# Output flags: a word starts at the current character (HERE) or at the previous one (BEFORE).
HERE, BEFORE = 1, 2


def _transition(state: int, char_class: int) -> tuple[int, int]:
    """Return the next state and the output flags."""
    initial_states = {
        DIGIT: IN_DIGITS,
        SIGN: IN_SIGNS,
        QUOTE: AT_QUOTE,
        SPACE: AT_SPACE,
        BLANK: AT_BLANK,
        STOP: CLOSED,
    }
    new_word_state = initial_states.get(char_class, IN_LETTERS)
    in_word_state = IN_SIGNS if char_class == QUOTE else new_word_state
    if state in (AT_SPACE, AT_BLANK):
        if char_class in (SPACE, BLANK, STOP):
            return new_word_state, 0
        return (
            (in_word_state, BEFORE)
            if state == AT_SPACE
            else (new_word_state, BEFORE | HERE)
        )
    if (state, char_class) in ((AT_QUOTE, STMD), (AT_QUOTE_RV, E), (AT_QUOTE_L, L)):
        return CLOSED, 0
    if state == AT_QUOTE:
        return {RV: (AT_QUOTE_RV, 0), L: (AT_QUOTE_L, 0)}.get(
            char_class
        ) or _transition(IN_SIGNS, char_class)
    if state in (AT_QUOTE_RV, AT_QUOTE_L):
        next_state, output = _transition(IN_LETTERS, char_class)
        return next_state, output | BEFORE
    return (
        (in_word_state, 0)
        if in_word_state == state or char_class == STOP
        else (new_word_state, HERE)
    )


class WordSplitter:
    """Split blocks of texts into words. Each occurrence of a special token in ``specials`` becomes a separate word.

    Any chunk of text defines a map from entry state to exit state. There are only a few distinct maps, so each
    gets an id and composing two chunks takes a single table lookup.
    """

    def __init__(self, specials: Iterable[bytes]) -> None:
        table = np.array(
            [
                [_transition(state, char_class) for state in _STATES]
                for char_class in range(UNSEEN)
            ],
            np.uint8,
        )
        char_maps = [tuple(targets) for targets in table[:, :, 0].tolist()]
        maps = list(dict.fromkeys(char_maps))
        for first in maps:
            maps += sorted(
                {_compose_transitions(first, second) for second in char_maps}
                - set(maps)
            )
        self._outputs = table[:, :, 1].copy()
        self._targets = np.array(maps, np.uint8)
        self._map_of_kind = np.array(
            [maps.index(char_map) for char_map in char_maps], np.uint8
        )
        self._composed = np.array(
            [
                [maps.index(_compose_transitions(first, second)) for second in maps]
                for first in maps
            ],
            np.uint8,
        )

        self._kind_of = np.full(0x110000, UNSEEN, np.uint8)
        for characters, char_class in _FIXED_KINDS.items():
            self._kind_of[list(map(ord, characters))] = char_class
        longest_first = sorted(specials, key=len, reverse=True)
        self._special = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if longest_first
            else None
        )

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the words of all texts and the per-text word offsets."""
        data, offsets = flatten_values(texts)
        code_points, byte_offsets = decode_code_points(data)
        char_classes = self._kinds(code_points)
        special_byte_spans = self._special_spans(data, offsets)
        special_char_spans = np.searchsorted(
            byte_offsets, np.array(special_byte_spans, np.int64).reshape(-1, 2)
        )
        for start, end in special_char_spans:
            char_classes[start:end] = STOP

        text_ends = np.searchsorted(byte_offsets, offsets[1:])
        char_classes = np.insert(char_classes, text_ends, STOP)
        outputs = _look_up(
            self._outputs,
            char_classes,
            self._entry_states(self._map_of_kind.take(char_classes)),
        )
        is_word_start = outputs & HERE != 0
        is_word_start[:-1] |= outputs[1:] & BEFORE != 0
        is_word_start = np.delete(is_word_start, text_ends + np.arange(len(text_ends)))
        is_word_start[special_char_spans[:, 0]] = True
        bounds = np.append(byte_offsets[np.flatnonzero(is_word_start)], len(data))
        return packed(data, bounds), np.searchsorted(bounds, offsets)

    def _special_spans(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        """Find the byte spans of special tokens. Texts are searched separately so a match cannot span two of them."""
        if not self._special or not self._special.search(data):
            return []
        return [
            match.span()
            for bounds in pairwise(offsets.tolist())
            for match in self._special.finditer(data, *bounds)
        ]

    def _entry_states(self, map_ids: np.ndarray) -> np.ndarray:
        """Compute each chunk's entry state with an up-sweep/down-sweep prefix scan (Blelloch, 1990)."""
        states = np.full(len(map_ids), CLOSED, np.uint8)
        if len(map_ids) > 1:
            left, right = map_ids[:-1:2], map_ids[1::2]
            states[::2] = self._entry_states(
                np.append(
                    _look_up(self._composed, left, right), map_ids[2 * len(left) :]
                )
            )
            states[1::2] = _look_up(self._targets, left, states[:-1:2])
        return states

    def _kinds(self, code_points: np.ndarray) -> np.ndarray:
        char_classes = self._kind_of.take(code_points)
        if len(unseen := np.unique(code_points[char_classes == UNSEEN])):
            self._kind_of[unseen] = [
                _classify_character(chr(code_point)) for code_point in unseen
            ]
            return self._kind_of.take(code_points)
        return char_classes


def _compose_transitions(
    first: tuple[int, ...], second: tuple[int, ...]
) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _look_up(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return table.ravel().take(rows * np.uint16(table.shape[1]) + columns)


def _classify_character(character: str) -> int:
    """Classify a character using the tokenizers library, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    probes = (("a", LETTER), ("1", DIGIT), ("!", SIGN))
    return next(
        (
            char_class
            for prefix, char_class in probes
            if len(pre_tokenizer.pre_tokenize_str(prefix + character)) == 1
        ),
        BLANK,
    )
