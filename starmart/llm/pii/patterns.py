"""Regex-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

# PII kinds, in the order used to break ties between spans; index zero means no PII.
KINDS = ("none", "email", "ip", "card", "phone", "name")
NONE, EMAIL, IP, CARD, PHONE, NAME = range(len(KINDS))


class Span(NamedTuple):
    """A half-open code point range ``[start, end)``. Spans sort by start, then kind."""

    start: int
    kind: int
    end: int


# The first two patterns also consume incomplete candidates, which validation then discards.
# This gives the same matches but avoids retrying the regex at every character of a long run.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9]+(\.[0-9]+\.[0-9]+\.[0-9]+)?")
_CARD = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

# Common phone and card number formats, used to find their boundaries among adjacent numbers.
_LAYOUT = re.compile(
    r"""(?=[+0-9]) (?<![0-9]) (?:
        (?P<phone> \+[1-9] (?:[ ().-]{0,2}[0-9]){9,14}? (?![().-]{1,2}[0-9]) )
      | (?P<card> [0-9]{14,19} | 3[0-9]{3} [ -] [0-9]{6} [ -] [0-9]{4,5} )
      | (?P<fours> [0-9]{4} (?: (?:[ ][0-9]{4}){3,} | (?:-[0-9]{4}){3,} ) )
    ) (?![0-9])""",
    re.VERBOSE,
)
_CARD_IN_FOURS = re.compile(r"[3-6][0-9]{3}(?:[ -][0-9]{4}){3}")
_FOUR_DIGITS = re.compile(r"[0-9]{4}")


def passes_luhn(digits: Iterable[str]) -> bool:
    """Return whether a card number has a valid Luhn checksum."""
    reversed_digits = [int(digit) for digit in digits][::-1]
    doubled = (sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2])
    return (sum(reversed_digits[::2]) + sum(doubled)) % 10 == 0


def _is_ip(found: re.Match) -> bool:
    octets = (octet.lstrip("0").zfill(3) for octet in found[0].split("."))
    return bool(found[1]) and all(
        len(octet) == 3 and octet <= "255" for octet in octets
    )


def _is_card(found: re.Match) -> bool:
    digits = _DIGIT.findall(found[0])
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(found: re.Match) -> bool:
    return 10 <= len(_DIGIT.findall(found[0])) <= 15


# (kind, prefilter characters, pattern, validator). A match needs at least one prefilter character.
_DETECTORS = (
    (EMAIL, "@", _EMAIL, lambda found: bool(found[1])),
    (IP, "0123456789", _IP, _is_ip),
    (CARD, "0123456789", _CARD, _is_card),
    (PHONE, "+", _PHONE, _is_phone),
)


def pattern_spans(text: str) -> list[Span]:
    """Return sorted spans for each kind's leftmost, non-overlapping matches that pass validation.

    Substrings of an invalid match are not retried. Matches of different kinds may overlap.
    """
    return sorted(
        Span(match.start(), kind, match.end())
        for kind, prefilter_chars, pattern, is_valid in _DETECTORS
        if any(char in text for char in prefilter_chars)
        for match in pattern.finditer(text)
        if is_valid(match)
    )


def _find_grouped_cards(text: str, start: int, end: int) -> list[re.Match]:
    """Return the cards in a run of four-digit groups, provided at most three groups are left over.

    One in ten numbers passes the Luhn check by chance, so numeric tables would otherwise match.
    """
    group_starts = [match.start() for match in _FOUR_DIGITS.finditer(text, start, end)]
    for offset in range(len(group_starts) % 4 + 1):
        cards = [_CARD_IN_FOURS.match(text, pos) for pos in group_starts[offset:-3:4]]
        if all(card and _is_card(card) for card in cards):
            return cards
    return []


def layout_spans(text: str) -> Iterator[Span]:
    """Yield valid phone and card numbers in common formats, even when next to other numbers.

    ``pattern_spans`` treats space-separated numbers as a single match, which then fails validation.
    """
    if not any(digit in text for digit in "0123456789"):
        return
    pos = 0
    while match := _LAYOUT.search(text, pos):
        pos = match.end()
        if match["phone"]:
            yield Span(match.start(), PHONE, match.end())
        elif match["fours"]:
            cards = _find_grouped_cards(text, *match.span())
            yield from (Span(card.start(), CARD, card.end()) for card in cards)
            # A leftover group may be the start of a number in another format.
            pos = cards[-1].end() if cards else pos - 4
        elif _is_card(match):
            yield Span(match.start(), CARD, match.end())
