r"""Regex-free pre-tokenizer that splits text into pieces for byte-level BPE to encode separately.

The pieces are equivalent to the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each character is mapped to a symbol using its class and two characters of lookahead, and a finite
state machine over the symbols marks where pieces start. Each symbol is a state transition function,
and composition is associative, so a single prefix scan computes all states for a block.
"""

import numpy as np

from starmart.llm.blocks import RaggedArray
from starmart.llm.characters import LETTER, NUMBER, OTHER, WHITE, class_table

# Contraction suffixes that form one piece with a preceding apostrophe.
_SHORT_SUFFIXES = ("s", "t", "m", "d")
_LONG_SUFFIXES = ("re", "ve", "ll")

# Symbols beyond the four character classes: the last whitespace character before non-whitespace
# (a space or any other), and an apostrophe before a short or long contraction suffix.
_LAST_SPACE, _LAST_WHITE, _BEFORE_SHORT, _BEFORE_LONG = range(4, 8)
_NUM_SYMBOLS = 8

# States beyond the four that represent a run of one character class.
_ENDED, _AFTER_SPACE, _ONE_MORE, _TWO_MORE = range(4, 8)
_NUM_STATES = 8


def _transition(state: int, symbol: int) -> tuple[int, bool]:
    """Return the next state and whether the symbol starts a new piece."""
    if state in (_ONE_MORE, _TWO_MORE):
        return (_ENDED if state == _ONE_MORE else _ONE_MORE), False
    if symbol in (LETTER, NUMBER, OTHER, WHITE):
        return symbol, state not in (symbol, _AFTER_SPACE)
    if symbol in (_LAST_SPACE, _LAST_WHITE):
        return (_AFTER_SPACE if symbol == _LAST_SPACE else _ENDED), True
    if state in (OTHER, _AFTER_SPACE):
        return OTHER, False
    return (_ONE_MORE if symbol == _BEFORE_SHORT else _TWO_MORE), True


def _compose(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _composition_closure(generators: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Return the closure of the given functions under composition."""
    functions = set(generators)
    while (
        new_functions := {_compose(f, g) for f in functions for g in generators}
        - functions
    ):
        functions |= new_functions
    return sorted(functions)


def _next_values(
    values: np.ndarray, last_indices: np.ndarray, fill_value: int
) -> np.ndarray:
    """Shift values left by one within each text, padding the end with ``fill_value``."""
    shifted = np.roll(values, -1)
    shifted[last_indices] = fill_value
    return shifted


class PreTokenizer:
    """Table-driven state machine. Transition functions have IDs, so composition is one lookup."""

    def __init__(self) -> None:
        # The first character of a text uses a second set of symbols that ignore the previous state.
        transitions = [
            [
                _transition(_ENDED if is_first else state, symbol)
                for state in range(_NUM_STATES)
            ]
            for is_first in (False, True)
            for symbol in range(_NUM_SYMBOLS)
        ]
        generators = [tuple(state for state, _ in row) for row in transitions]
        functions = _composition_closure(generators)
        function_ids = {function: idx for idx, function in enumerate(functions)}
        composed = [
            [function_ids[_compose(f, g)] for g in functions] for f in functions
        ]
        self._classes = class_table()
        self._function_of = np.array(
            [function_ids[function] for function in generators], np.uint16
        )
        self._composed = np.array(composed, np.uint16)
        self._state_after = np.array(
            [function[_ENDED] for function in functions], np.uint8
        )
        self._begins = np.array(
            [[is_start for _, is_start in row] for row in transitions]
        )

    def _symbols(self, characters: RaggedArray) -> np.ndarray:
        codepoints = characters.values
        bounds = np.unique(characters.offsets)
        first, last = bounds[:-1], bounds[1:] - 1
        symbols = self._classes.take(codepoints)

        run_ends = np.flatnonzero(
            (symbols == WHITE) & (_next_values(symbols, last, WHITE) != WHITE)
        )
        symbols[run_ends] = np.where(
            codepoints[run_ends] == ord(" "), _LAST_SPACE, _LAST_WHITE
        )

        apostrophes = np.flatnonzero(codepoints == ord("'"))
        lookahead = _next_values(codepoints, last, 0)
        second = lookahead[apostrophes]
        third = _next_values(lookahead, last, 0)[apostrophes]
        for char in _SHORT_SUFFIXES:
            symbols[apostrophes[second == ord(char)]] = _BEFORE_SHORT
        for char, next_char in _LONG_SUFFIXES:
            symbols[apostrophes[(second == ord(char)) & (third == ord(next_char))]] = (
                _BEFORE_LONG
            )

        symbols[first] += _NUM_SYMBOLS
        return symbols

    def _scan(self, functions: np.ndarray) -> np.ndarray:
        """Compute an inclusive prefix scan by composition, in linear work and logarithmic depth."""
        if len(functions) < 2:
            return functions
        pair_prefixes = self._scan(self._composed[functions[:-1:2], functions[1::2]])
        prefixes = functions.copy()
        prefixes[1::2] = pair_prefixes
        prefixes[2::2] = self._composed[prefixes[1:-1:2], functions[2::2]]
        return prefixes

    def piece_starts(self, characters: RaggedArray) -> np.ndarray:
        """Return the code point offsets at which pieces start."""
        symbols = self._symbols(characters)
        states = self._state_after.take(self._scan(self._function_of.take(symbols)))
        return np.flatnonzero(self._begins[symbols, np.roll(states, 1)])
