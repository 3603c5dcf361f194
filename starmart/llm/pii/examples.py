"""Generate synthetic labelled examples for the PII tagger when no labelled corpus is available.

Synthetic names and numbers are injected into real texts. Each entity is introduced once, with a cue
or in a recognisable format, and is also mentioned without a cue. Hard negatives are injected the
same way but never introduced, so only the skip edges can distinguish the uncued mentions.
"""

import random
import re
import string
from collections.abc import Iterator, Sequence
from itertools import cycle, islice
from typing import NamedTuple

from starmart.llm.pii.mentions import CARD_CUES, NAME_CUES, PHONE_CUES, TITLES
from starmart.llm.pii.patterns import (
    CARD,
    EMAIL,
    IP,
    NAME,
    NONE,
    PHONE,
    Span,
    passes_luhn,
)

_PHONE_LAYOUTS = ("({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "{} {} {}", "{}{}{}", "{} {}{}")
_PHONE_GROUP_DIGITS = ((3, 3, 4), (3, 4, 4), (4, 3, 4), (4, 4, 4))

# Pads short background texts and serves as the fallback when there are none.
_FILLER_TEXT = "This is some plain text. It has few words, and it says little."


class Example(NamedTuple):
    """A text with labelled spans for the PII that pattern matching does not detect."""

    text: str
    spans: Sequence[Span]


class _SyntheticEntity(NamedTuple):
    """A synthetic entity's introductory cue, full value and variants for other mentions."""

    kind: int
    cue: str
    full: str
    mentions: Sequence[str]


def _random_digits(chance: random.Random, length: int) -> str:
    return "".join(chance.choices(string.digits, k=length))


def _random_word(chance: random.Random) -> str:
    syllables = range(chance.randint(2, 4))
    return "".join(
        chance.choice("bdfgklmnprstvz") + chance.choice("aeiou") for _ in syllables
    )


def _random_cue(
    chance: random.Random, cues: Sequence[str], separators: Sequence[str]
) -> str:
    return chance.choice((str.lower, str.capitalize))(
        chance.choice(cues)
    ) + chance.choice(separators)


def _random_person(chance: random.Random) -> _SyntheticEntity:
    names = [
        _random_word(chance).capitalize() for _ in range(chance.choice((1, 2, 2, 2, 3)))
    ]
    cues = (
        _random_cue(chance, TITLES, (" ", ". ")),
        _random_cue(chance, NAME_CUES, (" ",)),
    )
    full_name, surname = " ".join(names), names[-1]
    if chance.random() < 0.3:
        return _SyntheticEntity(
            NAME, chance.choice(cues), surname, (full_name, surname, surname.upper())
        )
    return _SyntheticEntity(
        NAME,
        chance.choice(cues),
        full_name,
        (full_name, names[0], surname, surname.upper()),
    )


def _random_phone(chance: random.Random) -> _SyntheticEntity:
    digit_groups = [
        _random_digits(chance, length) for length in chance.choice(_PHONE_GROUP_DIGITS)
    ]
    variants = [layout.format(*digit_groups) for layout in _PHONE_LAYOUTS]
    if chance.random() < 0.5:
        return _SyntheticEntity(
            PHONE, "", f"+{chance.randint(1, 49)} {chance.choice(variants)}", variants
        )
    return _SyntheticEntity(
        PHONE,
        _random_cue(chance, PHONE_CUES, (" ", ": ", ". ")),
        chance.choice(variants),
        variants,
    )


def _random_card(chance: random.Random) -> _SyntheticEntity:
    """Generate a card number, adding a cue only if it fails the Luhn check (a simulated typo)."""
    prefix = _random_digits(chance, 15)
    is_valid = chance.random() < 0.5
    number = next(
        prefix + check_digit
        for check_digit in string.digits
        if passes_luhn(prefix + check_digit) == is_valid
    )
    variants = [
        separator.join(re.findall("....", number)) for separator in ("", " ", "-")
    ]
    if is_valid:
        return _SyntheticEntity(CARD, "", chance.choice(variants), [number[-4:]])
    cue = _random_cue(chance, CARD_CUES, (" ", ": "))
    return _SyntheticEntity(
        CARD, cue, chance.choice(variants), [*variants, number[-4:]]
    )


def _random_email(chance: random.Random) -> _SyntheticEntity:
    username = _random_word(chance) + _random_digits(chance, 2)
    return _SyntheticEntity(
        EMAIL, "", f"{username}@{_random_word(chance)}.example", [username]
    )


def _random_ip(chance: random.Random) -> _SyntheticEntity:
    return _SyntheticEntity(
        IP, "", ".".join(str(chance.randrange(256)) for _ in range(4)), []
    )


def _generate_pii_phrases(chance: random.Random) -> Iterator[tuple[str, str, int]]:
    """Yield the (prefix, value, kind) phrases to inject into one text."""
    for make_entity in chance.sample(
        (
            _random_person,
            _random_person,
            _random_phone,
            _random_phone,
            _random_card,
            _random_email,
            _random_ip,
        ),
        4,
    ):
        entity = make_entity(chance)
        is_pii = chance.random() < 0.6
        if is_pii:
            yield f"to {entity.cue}", entity.full, entity.kind
        for _ in range(chance.randint(0, 4) if entity.mentions else 0):
            sentence_start = f"so. {_random_word(chance).capitalize()} "
            prefix = chance.choice(
                ("with ", "for ", "then, ", "so. ", "so.\n", sentence_start)
            )
            yield prefix, chance.choice(entity.mentions), (
                entity.kind if is_pii else NONE
            )
    # Hard negative: a year or short number after a cue, as in "visa 2020", is not PII.
    distractor_cue = _random_cue(chance, PHONE_CUES + CARD_CUES, (" ",))
    yield f"a {distractor_cue}", _random_digits(chance, chance.randint(1, 4)), NONE


def _inject_pii(background_text: str, chance: random.Random) -> Example:
    words = f"{background_text} {_FILLER_TEXT}".split(" ")
    parts = [(position, "", word, " ", NONE) for position, word in enumerate(words)]
    for prefix, value, kind in _generate_pii_phrases(chance):
        suffix = chance.choice((" and ", " said ", ", and ", ". "))
        parts.append((chance.uniform(0, len(words)), prefix, value, suffix, kind))
    text, spans = "", []
    for _, prefix, value, suffix, kind in sorted(parts):
        start = len(text) + len(prefix)
        if kind != NONE:
            spans.append(Span(start, kind, start + len(value)))
        text += prefix + value + suffix
    return Example(text, spans)


def generate_synthetic_examples(
    background_texts: Sequence[str], n_examples: int, seed: int = 0
) -> list[Example]:
    """Generate ``n_examples`` labelled examples, cycling through the background texts."""
    chance = random.Random(seed)
    return [
        _inject_pii(text, chance)
        for text in islice(cycle(background_texts or [""]), n_examples)
    ]
