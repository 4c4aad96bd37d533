"""PII detection in text: names, contact details, account numbers, addresses and secrets."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from stratafit.llm.names import (
    CAPITALISED,
    PAIR_CUE,
    TITLE_CUE,
    ExtractedNames,
    find_names,
)

# Detector output for one text: its entity mentions, followed by the fields of `ExtractedNames`.
FINDINGS_TYPE = pa.struct(
    {
        "mentions": pa.list_(
            pa.struct(
                dict(
                    start=pa.int32(),
                    end=pa.int32(),
                    kind=pa.string(),
                    value=pa.string(),
                )
            )
        ),
        "parts": pa.list_(
            pa.struct(dict(word=pa.string(), role=pa.string(), evidence=pa.int32()))
        ),
        "announced": pa.list_(
            pa.struct(dict(pair=pa.int64(), words=pa.list_(pa.string())))
        ),
        "pairs": pa.list_(pa.int64()),
    }
)

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
# A card number must not start inside a word, a decimal or an international phone number.
_CARD_PATTERN = (
    r"(?<!\w|[0-9][.,]|\+(?:[0-9][ ().-]{0,2}){0,9})(?P<value>[0-9]{13,19}|(?<!-)[0-9]{4}(?P<gap>[ -])"
    r"(?:[0-9]{4}(?P=gap)[0-9]{4}(?P=gap)[0-9]{4}|[0-9]{6}(?P=gap)[0-9]{5}))(?!\w)"
)

# A street name next to a house number, in English, French, Spanish and German address formats.
_STREET_NAME = rf"(?P<value>{CAPITALISED}(?: {CAPITALISED}){{0,2}})"
_HOUSE_NUMBER = r"[0-9]{1,5}[A-Za-z]?\b"
_STREET_PATTERN = (
    rf"\b(?:{_HOUSE_NUMBER} {_STREET_NAME} (?:Street|St|Avenue|Ave|Road|Rd|Lane|Boulevard|Blvd|Terrace)\b"
    rf"|{_HOUSE_NUMBER},? (?i:rue|avenue|boulevard) (?:de la |de l'|des? |du )?{_STREET_NAME}"
    rf"|(?i:calle|avenida) (?:de la |del? )?{_STREET_NAME},? {_HOUSE_NUMBER}"
    rf"|(?P<value>\p{{Lu}}\p{{Ll}}{{2,30}})(?i: ?stra(?:ß|ss)e|str\.|gasse|allee) {_HOUSE_NUMBER})"
)


class Mention(NamedTuple):
    """The character span of an entity. `value` is its canonical form, independent of formatting."""

    start: int
    end: int
    kind: str
    value: str


def alphanumerics(text: str) -> str:
    """Strip all non-alphanumeric characters from the text."""
    return "".join(filter(str.isalnum, text))


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a card number with a valid check digit."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for an IBAN with valid check digits."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


class _Recogniser(NamedTuple):
    """A detection rule. `cue` is a cheap prefilter that every match passes; `pattern` captures the entity as `value`."""

    kind: str
    cue: str
    pattern: str
    canonical: Callable[[str], str] = alphanumerics
    is_valid: Callable[[str], bool] = bool


# Earlier recognisers take precedence where matches would overlap.
_RECOGNISERS = (
    _Recogniser(
        "secret",
        "PRIVATE KEY-----",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s++(?P<value>[A-Za-z0-9+/]{16,}+(?:\r?\n[A-Za-z0-9+/]++)*+)",
        str,
    ),
    _Recogniser(
        "email",
        "@",
        r"(?<![\w+-])(?P<value>\w[\w.%+-]{0,63}@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,})",
        str.lower,
    ),
    _Recogniser(
        "secret",
        "AKIA|ASIA|gh[pousr]_|xox[bp]-|sk-|AIza|eyJ",
        r"\b(?:(?:AKIA|ASIA)(?P<value>[A-Z0-9]{16})\b"
        r"|(?:gh[pousr]_|xox[bp]-|sk-|AIza)(?=[_-]{0,8}[A-Za-z0-9])(?P<value>[A-Za-z0-9_-]{20,})"
        r"|(?<!-)eyJ(?P<value>[A-Za-z0-9][A-Za-z0-9_-]{7,}+(?:\.[A-Za-z0-9_-]{8,}+){2}))",
        str,
    ),
    _Recogniser(
        "secret",
        r"""(?i)(key|secret|token|passw(or)?d)["']? ?[=:]""",
        r"""(?i)(?:(?:api|access|secret)[_-]?key|secret|token|passw(?:or)?d)["']? ?"""
        r"""(?:= ?["']?|: ?["']|: ?(?=\S{0,64}[0-9]))(?P<value>[^\s"'\x00]{5,}[\p{L}\p{N}])""",
        str,
    ),
    _Recogniser(
        "iban",
        "[A-Z]{2}[0-9]{2}",
        r"\b(?P<value>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4})(?: ?[0-9][A-Z0-9]{3}){1,6}(?: ?[0-9]{1,3})?)\b",
        is_valid=lambda iban: iban_remainder(iban) == 1,
    ),
    _Recogniser(
        "ipv4",
        r"\.[0-9]+\.[0-9]+\.",
        rf"(?<![0-9]\.|\w)(?P<value>(?:{_OCTET}\.){{3}}{_OCTET})(?!\.[0-9]|\w)",
        str,
    ),
    _Recogniser(
        "ipv6",
        ":[0-9A-Fa-f]{1,4}:",
        r"(?i)(?<![\w:])(?P<value>(?P<group>[0-9a-f]{1,4})"
        r"(?:(?::(?&group)){7}|(?::(?&group)){1,5}:(?::(?&group)){1,5}))(?!:?\w)",
        str.lower,
    ),
    _Recogniser(
        "mac",
        "([0-9A-Fa-f]{2}:){5}",
        r"(?i)(?<![\w:])(?P<value>[0-9a-f]{2}(?::[0-9a-f]{2}){5})(?!:?\w)",
        str.lower,
    ),
    _Recogniser(
        "ssn", "-[0-9]{2}-", r"(?<![\w-])(?P<value>[0-9]{3}-[0-9]{2}-[0-9]{4})(?!-?\w)"
    ),
    _Recogniser(
        "card",
        "[0-9]{4}[ -]?[0-9]{4}",
        _CARD_PATTERN,
        is_valid=lambda digits: luhn_remainder(digits) == 0,
    ),
    # Also accept 16-digit numbers that fail the Luhn check: a mistyped card number is still sensitive.
    _Recogniser(
        "card",
        "[0-9]{4}[ -]?[0-9]{4}",
        _CARD_PATTERN,
        is_valid=lambda digits: len(digits) == 16,
    ),
    _Recogniser(
        "phone",
        r"\+[0-9]|[0-9]{3}[.-][0-9]{4}",
        r"(?<![\w+-])(?:(?:\+?1[ .-]?)?(?P<value>(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[.-][0-9]{4})"
        r"|\+(?:[17]|[0-9]{3}(?=[ .(-])|[0-9]{2})[ .-]?(?P<value>\(?[0-9](?:\)?[ .-]?[0-9]){6,11}))(?!\w)",
    ),
    # Without a plus sign or punctuation, match a number only if it is not part of a longer sequence of numbers.
    _Recogniser(
        "phone",
        r"[0-9]{3} [0-9]{4}|0[1-9]([ .][0-9]{2}){4}",
        r"(?<![\w+-]|[0-9][ .,])(?P<value>[2-9][0-9]{2} [0-9]{3} [0-9]{4}|0[1-9][0-9]{1,3} [0-9]{3,4} [0-9]{4}"
        r"|0[1-9](?:[ .][0-9]{2}){4})(?!\w|[ .,][0-9])",
    ),
    _Recogniser(
        "street",
        r"[0-9][A-Za-z]?,? (\p{Lu}|rue|ave|bou)|(?i:calle|avenida) |[e.] [0-9]",
        _STREET_PATTERN,
        str.lower,
    ),
)


def detect(texts: pa.Array) -> pa.Array:
    """Return each text's findings, or null if it has none. Only texts that pass a prefilter are scanned in Python."""
    name_cue_mask = pc.or_(
        *(pc.match_substring_regex(texts, cue) for cue in (TITLE_CUE, PAIR_CUE))
    ).to_pylist()
    names = (
        find_names(text.as_py()) if has_cue else ExtractedNames([], [], [])
        for text, has_cue in zip(texts, name_cue_mask)
    )
    findings = (
        (mentions, *name_fields)
        for mentions, name_fields in zip(find_mentions(texts), names)
    )
    return pa.array(
        [fields if any(fields) else None for fields in findings], FINDINGS_TYPE
    )


def find_mentions(texts: pa.Array) -> list[list[Mention]]:
    """Return the sorted, non-overlapping entity mentions in each text, excluding person names."""
    cues = [recogniser.cue for recogniser in _RECOGNISERS]
    candidate_indices = np.flatnonzero(
        pc.match_substring_regex(texts, "|".join(f"(?:{cue})" for cue in cues))
    )
    candidate_texts = texts.take(candidate_indices)
    cue_matches = zip(
        *(pc.match_substring_regex(candidate_texts, cue).to_pylist() for cue in cues)
    )
    mentions_by_row: list[list[Mention]] = [[] for _ in range(len(texts))]
    for row, text, has_cues in zip(
        candidate_indices, candidate_texts.to_pylist(), cue_matches
    ):
        for recogniser, has_cue in zip(_RECOGNISERS, has_cues):
            if has_cue:
                mentions = list(_find_valid_matches(recogniser, text))
                mentions_by_row[row] += mentions
                text = replace_spans(
                    text,
                    [(start, end, "\0" * (end - start)) for start, end, *_ in mentions],
                )
        mentions_by_row[row].sort()
    return mentions_by_row


def replace_spans(text: str, replacements: list[tuple[int, int, str]]) -> str:
    """Replace character spans in the text. The spans must be sorted by position."""
    parts, prev_end = [], 0
    for start, end, replacement in replacements:
        parts += [text[prev_end:start], replacement]
        prev_end = end
    return "".join([*parts, text[prev_end:]])


def _find_valid_matches(recogniser: _Recogniser, text: str) -> Iterator[Mention]:
    pattern = regex.compile(recogniser.pattern)
    position = 0
    while match := pattern.search(text, position):
        is_valid = recogniser.is_valid(value := recogniser.canonical(match["value"]))
        if is_valid:
            yield Mention(*match.span("value"), recogniser.kind, value)
        position = match.end() if is_valid else match.start() + 1
