"""Build the skip-chain CRF graph for a block of texts.

Tokens are runs of letters and digits. Tokens that are capitalised, contain a digit or fall inside a
pattern match become nodes; all other tokens are treated as non-PII and used only as context.
Chain edges link adjacent words of a name and digit groups of a number. Skip edges link each repeat
of a token to its first mention in the text, which needs one edge per mention instead of per pair.
Words are compared case-insensitively, and numbers by their last four digits.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starmart.llm.blocks import SliceHashes, runs
from starmart.llm.characters import (
    LETTER,
    NUMBER,
    class_table,
    code_points,
    lower_case_table,
)
from starmart.llm.pii.patterns import (
    KINDS,
    NONE,
    PHONE,
    Span,
    layout_spans,
    pattern_spans,
)
from starmart.llm.pii.random_field import Graph, RandomField

# Cue words that typically precede PII, in English, German, French and Spanish.
TITLES = ("mr", "mrs", "ms", "dr", "prof", "mme", "sr", "sra")
NAME_CUES = (
    *("name is", "signed by", "written by", "miss", "mister"),
    *("herr", "frau", "ich heiße"),
    *("monsieur", "madame", "m'appelle"),
    *("señor", "señora", "me llamo"),
)
PHONE_CUES = (
    "tel",
    "phone",
    "phone number",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
CARD_CUES = (
    "card",
    "card number",
    "visa",
    "mastercard",
    "kreditkarte",
    "carte",
    "tarjeta",
)

_NUM_CUES = 5
_NO_CUE, _TITLE, _NAME_CUE, _PHONE_CUE, _CARD_CUE = range(_NUM_CUES)
_CUE_WORDS = {
    _TITLE: TITLES,
    _NAME_CUE: NAME_CUES,
    _PHONE_CUE: PHONE_CUES,
    _CARD_CUE: CARD_CUES,
}

# Gap types classify the separator between two tokens; any unlisted separator is a break.
_NUM_GAPS = 6
_BREAK, _SPACE, _JOINER, _BRACKET, _COLON, _FULL_STOP = range(_NUM_GAPS)
_GAP_TEXTS = {
    _SPACE: (" ", "\N{NO-BREAK SPACE}"),
    _JOINER: ("-", ".", "/", "'", "\N{RIGHT SINGLE QUOTATION MARK}", ")", ") "),
    _BRACKET: (" (",),
    _COLON: (":", ": ", " : ", ".: ", ": (", " = "),
    _FULL_STOP: (". ", ". ("),
}

# Token shapes: lowercase, capitalised, alphanumeric or numeric. Numeric tokens are further
# bucketed by length, with _NUMBER_LENGTHS as the boundaries.
_NUM_SHAPES = 7
_LOWER, _WORD, _MIXED, _SHORT_NUMBER, _FOUR_DIGITS, _NUMBER, _LONG_NUMBER = range(
    _NUM_SHAPES
)
_NUMBER_LENGTHS = (4, 5, 13)
_COMPARED_DIGITS = 4

# The first word of a sentence is always capitalised, so its outgoing chain edge has its own type.
_NUM_EDGE_TYPES = 6
_WORD_CHAIN, _OPENING_CHAIN, _NUMBER_CHAIN, *SKIP_EDGES = range(_NUM_EDGE_TYPES)
_SAME_WORD, _SAME_CODE, _SAME_ENDING = SKIP_EDGES

# Each node has one feature per template: surface form, preceding cue and enclosing pattern.
# These are the template dimensions; features with index zero in the first one have no weight.
_FORM_FEATURE_DIMS = (2, _NUM_SHAPES, _NUM_GAPS, 2, 2)
_CUE_FEATURE_DIMS = (_NUM_CUES, _NUM_SHAPES, 2, 2)
_PATTERN_FEATURE_DIMS = (len(KINDS),)
_FEATURE_OFFSETS = np.cumsum(
    [0, np.prod(_FORM_FEATURE_DIMS), np.prod(_CUE_FEATURE_DIMS)]
)


def weight_limits() -> tuple[RandomField, RandomField, RandomField]:
    """Return the prior weights and their lower and upper bounds.

    Only cues and patterns can be positive evidence of PII. Surface form is negative evidence and
    counts only at the first mention, so repetition neither marks a word as PII nor outweighs a cue.
    """

    def build_crf(
        form_weight: float, evidence_weight: float, edge_weight: float
    ) -> RandomField:
        forms, cues, patterns = map(
            np.zeros, (_FORM_FEATURE_DIMS, _CUE_FEATURE_DIMS, _PATTERN_FEATURE_DIMS)
        )
        forms[1:], cues[1:], patterns[1:] = (
            form_weight,
            evidence_weight,
            evidence_weight,
        )
        weights = np.concatenate([forms, cues, patterns], axis=None)
        is_pii = np.arange(len(KINDS)) != NONE
        return RandomField(
            np.outer(is_pii, weights), np.full(_NUM_EDGE_TYPES, edge_weight)
        )

    return (
        build_crf(-4.0, 0.0, 2.0),
        build_crf(-5.0, -30.0, 0.0),
        build_crf(-1.0, 30.0, 16.0),
    )


class _Lexicon:
    """Small lookup table from string slice hashes to category IDs; unknown strings map to zero."""

    def __init__(self, terms_by_id: Mapping[int, Sequence[str]]) -> None:
        ids = {
            term: category_id
            for category_id, terms in terms_by_id.items()
            for term in terms
        }
        codepoints, offsets = code_points(pa.array(list(ids)))
        hashes = SliceHashes(codepoints).of(offsets[:-1], offsets[1:])
        self._hashes = np.sort(hashes)
        self._numbers = np.array(list(ids.values()))[np.argsort(hashes)]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self._hashes, hashes, "right") - 1
        return np.where(self._hashes[indices] == hashes, self._numbers[indices], 0)


def kinds_by_character(
    spans_by_text: Iterable[Iterable[Span]], offsets: np.ndarray
) -> np.ndarray:
    """Return the PII kind of each code point in a block, given the spans of each text."""
    kinds = np.full(offsets[-1], NONE, np.uint8)
    for text_spans, offset in zip(spans_by_text, offsets[:-1], strict=True):
        for span in text_spans:
            kinds[offset + span.start : offset + span.end] = span.kind
    return kinds


class Mentions(NamedTuple):
    """The graph for a block of texts, with its pattern matches and each node's block offsets."""

    graph: Graph
    texts: list[str]
    offsets: np.ndarray
    matches: list[list[Span]]
    starts: np.ndarray
    ends: np.ndarray
    is_chained: np.ndarray
    is_matched: np.ndarray

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text containing each node."""
        return np.searchsorted(self.offsets, self.starts, "right") - 1

    def new_spans(self, labels: np.ndarray) -> Iterator[tuple[int, Span]]:
        """Yield (text index, span) for each chain of same-kind nodes outside pattern matches."""
        labels = np.where(self.is_matched, NONE, labels)
        is_continuation = self.is_chained & (labels == np.roll(labels, 1))
        heads = np.flatnonzero((labels != NONE) & ~is_continuation)
        tails = np.flatnonzero((labels != NONE) & ~np.roll(is_continuation, -1))
        for head, tail, text_idx in zip(
            heads, tails, self.text_numbers()[heads], strict=True
        ):
            kind = int(labels[head])
            offset = self.offsets[text_idx]
            start = int(self.starts[head] - offset)
            end = int(self.ends[tail] - offset)
            if kind == PHONE and self.texts[text_idx].endswith("(", 0, start):
                start -= ")" in self.texts[text_idx][start:end]
            elif kind == PHONE and self.texts[text_idx].endswith("+", 0, start):
                start -= 1
            yield text_idx, Span(start, kind, end)


def _classify_shapes(
    lengths: np.ndarray, digit_counts: np.ndarray, is_capital: np.ndarray
) -> np.ndarray:
    numeric_shapes = _SHORT_NUMBER + np.digitize(lengths, _NUMBER_LENGTHS)
    conditions = [digit_counts == lengths, digit_counts > 0, is_capital]
    return np.select(conditions, [numeric_shapes, _MIXED, _WORD], _LOWER)


def _continuation_mask(
    shapes: np.ndarray, gaps: np.ndarray, token_indices: np.ndarray
) -> np.ndarray:
    """Flag nodes that continue the previous node: adjacent, and both words or both numbers."""
    shape_groups = np.where(
        np.isin(shapes, (_FOUR_DIGITS, _NUMBER)), _SHORT_NUMBER, shapes
    )
    return (
        (np.diff(token_indices, prepend=-2) == 1)
        & np.isin(gaps, (_SPACE, _JOINER, _BRACKET))
        & np.isin(shape_groups, (_WORD, _SHORT_NUMBER))
        & (shape_groups == np.roll(shape_groups, 1))
    )


def _find_first_mentions(keys: np.ndarray, is_eligible: np.ndarray) -> np.ndarray:
    """Map each eligible node to the first one with the same key; other nodes map to themselves."""
    first_mentions = np.arange(len(keys))
    eligible = np.flatnonzero(is_eligible)
    _, first_indices, inverse = np.unique(
        keys[eligible], return_index=True, return_inverse=True
    )
    first_mentions[eligible] = eligible[first_indices[inverse]]
    return first_mentions


def _edges(
    shapes: np.ndarray,
    is_sentence_start: np.ndarray,
    is_chained: np.ndarray,
    first_mentions: np.ndarray,
) -> list[np.ndarray]:
    """Return the endpoints and types of the chain edges and skip edges."""
    chained = np.flatnonzero(is_chained)
    repeats = np.flatnonzero(first_mentions != np.arange(len(first_mentions)))
    word_chain_types = np.where(
        np.roll(is_sentence_start, 1), _OPENING_CHAIN, _WORD_CHAIN
    )
    chain_types = np.where(shapes == _WORD, word_chain_types, _NUMBER_CHAIN)
    text_skip_types = np.where(shapes == _WORD, _SAME_WORD, _SAME_CODE)
    skip_types = np.where(shapes > _SHORT_NUMBER, _SAME_ENDING, text_skip_types)
    endpoints = np.hstack([[chained - 1, chained], [first_mentions[repeats], repeats]])
    return [endpoints, np.concatenate([chain_types[chained], skip_types[repeats]])]


class _Tokens(NamedTuple):
    """Token offsets within a block and, per token, the index of the first token in its text."""

    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    hashes: SliceHashes

    def keys(
        self, selection: np.ndarray, only_ending: np.ndarray | bool = False
    ) -> np.ndarray:
        """Return hash keys that are equal for matching tokens within the same text."""
        starts = self.starts[selection]
        ends = self.ends[selection]
        token_hashes = self.hashes.of(
            np.where(only_ending, ends - _COMPARED_DIGITS, starts), ends
        )
        return token_hashes + self.text_starts[selection].view(np.uint64)


class MentionFinder:
    """Builds mention graphs from texts using precomputed lookup tables."""

    def __init__(self) -> None:
        self._classes = class_table()
        self._lower_case = lower_case_table()
        self._cues = _Lexicon(_CUE_WORDS)
        self._gaps = _Lexicon(_GAP_TEXTS)

    def _context(
        self, tokens: _Tokens, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gap type and the one- or two-token cue preceding each node."""
        text_starts = tokens.text_starts[nodes]
        gap_starts = tokens.ends[nodes - 1]
        gaps = self._gaps.find(tokens.hashes.of(gap_starts, tokens.starts[nodes]))
        gaps[nodes == text_starts] = _BREAK
        cue_starts = (
            tokens.starts[np.maximum(nodes - lag, text_starts)] for lag in (1, 2)
        )
        cues = np.maximum(
            *(self._cues.find(tokens.hashes.of(pos, gap_starts)) for pos in cue_starts)
        )
        ends_sentence = (gaps == _FULL_STOP) & ~np.isin(cues, (_TITLE, _PHONE_CUE))
        cues[(gaps == _BREAK) | ends_sentence] = _NO_CUE
        return gaps, cues

    def _graph(
        self,
        tokens: _Tokens,
        is_node: np.ndarray,
        shapes: np.ndarray,
        patterns: np.ndarray,
    ) -> tuple[Graph, np.ndarray]:
        """Return the graph over the selected tokens and its continuation mask."""
        nodes = np.flatnonzero(is_node)
        gaps, cues = self._context(tokens, nodes)
        is_chained = _continuation_mask(shapes, gaps, nodes) & (
            patterns == np.roll(patterns, 1)
        )

        keys = tokens.keys(nodes, only_ending=shapes > _SHORT_NUMBER)
        is_single_char = tokens.ends[nodes] - tokens.starts[nodes] == 1
        first_mentions = _find_first_mentions(
            keys, ~np.isin(shapes, (_LOWER, _SHORT_NUMBER)) & ~is_single_char
        )
        is_first = first_mentions == np.arange(len(nodes))
        context_keys = np.sort(np.append(tokens.keys(~is_node), np.uint64(0)))
        seen_as_context = (
            context_keys[np.searchsorted(context_keys, keys, "right") - 1] == keys
        )

        features = _FEATURE_OFFSETS[:, None] + [
            np.ravel_multi_index(
                (is_first, shapes, gaps, is_chained, seen_as_context),
                _FORM_FEATURE_DIMS,
            ),
            np.ravel_multi_index(
                (cues, shapes, np.roll(is_chained, -1), seen_as_context),
                _CUE_FEATURE_DIMS,
            ),
            np.ravel_multi_index((patterns,), _PATTERN_FEATURE_DIMS),
        ]
        is_sentence_start = np.isin(gaps, (_BREAK, _FULL_STOP)) & (cues == _NO_CUE)
        return (
            Graph(
                features, *_edges(shapes, is_sentence_start, is_chained, first_mentions)
            ),
            is_chained,
        )

    def find(self, block: pa.Array) -> Mentions:
        """Build the mention graph for a block. Edges and features never cross text boundaries."""
        texts = block.to_pylist()
        matches = [pattern_spans(text) for text in texts]
        codepoints, offsets = code_points(block)
        classes = self._classes.take(codepoints)
        lowercased = self._lower_case.take(codepoints)

        starts, ends = runs((classes == LETTER) | (classes == NUMBER), offsets)
        first_tokens = np.searchsorted(starts, offsets)
        text_starts = np.repeat(first_tokens[:-1], np.diff(first_tokens))
        tokens = _Tokens(starts, ends, text_starts, SliceHashes(lowercased))
        token_by_digit = (
            np.searchsorted(starts, np.flatnonzero(classes == NUMBER), "right") - 1
        )
        digit_counts = np.bincount(token_by_digit, minlength=len(starts))
        is_capital = codepoints[starts] != lowercased[starts]
        match_kinds = kinds_by_character(matches, offsets)[starts]
        layout_kinds = kinds_by_character(map(layout_spans, texts), offsets)[starts]
        patterns = np.where(match_kinds != NONE, match_kinds, layout_kinds)

        is_node = is_capital | (digit_counts > 0)
        is_cue = (
            self._cues.find(tokens.hashes.of(starts[is_node], ends[is_node])) != _NO_CUE
        )
        is_node[is_node] = ~is_cue
        is_node |= patterns != NONE

        starts = starts[is_node]
        ends = ends[is_node]
        match_kinds = match_kinds[is_node]
        shapes = _classify_shapes(
            ends - starts, digit_counts[is_node], is_capital[is_node]
        )
        graph, is_chained = self._graph(tokens, is_node, shapes, patterns[is_node])
        return Mentions(
            graph,
            texts,
            offsets,
            matches,
            starts,
            ends,
            is_chained,
            match_kinds != NONE,
        )
