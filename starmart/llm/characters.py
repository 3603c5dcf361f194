"""Conversion of text to code point arrays, and lookup tables of Unicode properties."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.blocks import RaggedArray, flat_bytes, lengths_to_offsets

OTHER, LETTER, NUMBER, WHITE = range(4)

_CODE_POINTS = 0x110000
_SURROGATES = slice(0xD800, 0xE000)

# Arrow treats these four control characters as whitespace, but Unicode does not.
_INFORMATION_SEPARATORS = slice(0x1C, 0x20)


def code_points(texts: pa.Array) -> RaggedArray:
    """Decode a string array into a ragged array of code points."""
    utf32 = str(flat_bytes(texts).values, "utf-8").encode("utf-32-le")
    return RaggedArray(
        np.frombuffer(utf32, "<u4"),
        lengths_to_offsets(pc.utf8_length(texts).to_numpy()),
    )


def _all_characters() -> pa.Array:
    points = np.arange(_CODE_POINTS, dtype="<u4")
    points[0] = points[_SURROGATES] = ord("\N{REPLACEMENT CHARACTER}")
    return pa.array(points.view("<U1"))


def class_table() -> np.ndarray:
    """Build a lookup table from code point to class: letter, number, whitespace or other."""
    characters = _all_characters()
    table = np.full(_CODE_POINTS, OTHER, np.uint8)
    predicates = {
        LETTER: pc.utf8_is_alpha,
        NUMBER: pc.utf8_is_numeric,
        WHITE: pc.utf8_is_space,
    }
    for character_class, predicate in predicates.items():
        table[predicate(characters).to_numpy(zero_copy_only=False)] = character_class
    table[_INFORMATION_SEPARATORS] = OTHER
    return table


def lower_case_table() -> np.ndarray:
    """Build a lookup table from code point to its lowercase form, always a single code point."""
    lowercase = code_points(pc.utf8_lower(_all_characters())).values
    return np.where(
        class_table() == LETTER, lowercase, np.arange(_CODE_POINTS, dtype="<u4")
    )
