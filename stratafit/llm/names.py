"""Rule-based extraction of person names and of candidate mentions for corpus-wide matching.

A name is a sequence of capitalised words, optionally separated by initials and particles. It is confirmed by a
context cue: a title, an introduction, a common given name, a matching email address, or a phrase like "signed by".
Other sequences are recorded only as pairs of nearby words, to be matched against confirmed names from all texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import regex

FEMALE, MALE, FAMILY = "female", "male", "family"

# Common given names in Latin, Cyrillic and Greek script.
GIVEN_NAMES = {
    FEMALE: """aisha alice amanda amelia ana angela anna barbara camille carmen catherine charlotte claire claudia
        deborah elena elizabeth emily emma fatima giulia hannah helen ingrid isabel jane jennifer jessica julia karen
        laura linda lisa lucia margaret maria marie mary melissa michelle monika nancy nicole olivia patricia priya
        rachel rebecca sabine sandra sarah sofia sophie stephanie susan ursula yuki
        анна екатерина елена ирина мария наталья ольга светлана татьяна юлия
        αικατερίνη βασιλική γεωργία δήμητρα ελένη μαρία σοφία""".split(),
    MALE: """ahmed alejandro andrew anthony antonio brian carlos charles christopher daniel david diego edward eric
        george giovanni hans hiroshi jacques james jason javier jean john jose joseph joshua juan kenneth kevin klaus
        louis luis marco matthew michael miguel mohammed omar patrick paul peter pierre rahul richard robert samuel
        stefan steven thomas timothy william wolfgang
        александр алексей андрей владимир дмитрий иван михаил николай павел сергей
        βασίλης γιάννης γιώργος δημήτρης κώστας νίκος χρήστος""".split(),
}
GENDER_BY_NAME = {
    name: gender for gender, names in GIVEN_NAMES.items() for name in names
}

# Titles by implied gender, and introduction phrases. A single word after either is enough to count as a name.
TITLES = {
    FEMALE: "mrs ms miss frau mme madame señora sra".split(),
    MALE: "mr herr monsieur señor".split(),
    None: "dr prof".split(),
}
INTRODUCTIONS = (
    "my name is",
    "ich heiße",
    "mein name ist",
    "je m'appelle",
    "me llamo",
    "меня зовут",
)
# Context cues that mark an adjacent sequence of at least two capitalised words as a name.
PRECEDING_CUES = (
    "dear",
    "name:",
    "author:",
    "contact:",
    "regards,",
    "sincerely,",
    "signed by",
    "written by",
    "said",
)
FOLLOWING_CUES = ("said", "says", "wrote", "told", "was born")
PARTICLES = "al bin da de del della den der di dos du ibn la le ten ter van von".split()
# Capitalised words that are never part of a name, and words that indicate a non-person entity.
STOP_WORDS = "A An And As At But Dear For He If In It Madam Of On She Sir That The They This To We When You".split()
NON_PERSON_WORDS = "Avenue Bank College Company Court House Inc Institute Journal Ltd News Road Street Times University".split()

_GENDER_BY_TITLE = {
    title: gender for gender, titles in TITLES.items() for title in titles
}
_FEMININE_ENDINGS = tuple("aeаяαη")
_TITLE = rf"(?:{'|'.join(form(title) for title in _GENDER_BY_TITLE for form in (str.title, str.upper))})\b"
_PARTICLE = rf"(?i:{'|'.join(PARTICLES)})"
CAPITALISED = r"\p{Lu}(?:'\p{Lu})?\p{Ll}+(?:-?\p{Lu}\p{Ll}+)?\b"
_ALL_CAPS = r"\p{Lu}'?\p{Lu}+(?:-\p{Lu}+)?\b"
_NOT_STOP_WORD = rf"(?!(?i:{'|'.join(STOP_WORDS)})\b|{_TITLE}|{_PARTICLE} \p{{Lu}})"
_PART, _ANY_PART = (
    f"{_NOT_STOP_WORD}(?P<part>{word})"
    for word in (CAPITALISED, f"{CAPITALISED}|{_ALL_CAPS}")
)
_NAME_SEPARATOR = rf" (?:\p{{Lu}}\. |{_PARTICLE} ){{0,3}}"
_GIVEN_NAME_PATTERN = "|".join(name.title() for name in GENDER_BY_NAME)

# Cheap prefilters: one for a name after a title or introduction, and one for a word pair that could be a name.
TITLE_CUE = rf"\b(?:{_TITLE}\.?) \p{{Lu}}|(?i:{'|'.join(INTRODUCTIONS)}) \p{{Lu}}"
PAIR_CUE = rf"\p{{Lu}}[\pL'-]+,?{_NAME_SEPARATOR}\p{{Lu}}"
WORD = regex.compile(rf"\b(?:{CAPITALISED}|{_ALL_CAPS})")

_INTRODUCED_NAME = regex.compile(
    rf"\b(?:(?:(?P<title>{_TITLE})\.?|(?i:{'|'.join(INTRODUCTIONS)})) )+"
    rf"(?:\p{{Lu}}\. |{_PARTICLE} ){{0,3}}{_ANY_PART}(?:{_NAME_SEPARATOR}{_ANY_PART}){{0,3}}"
)
_NAME_SEQUENCE = regex.compile(
    rf"\b(?=\p{{Lu}}){_ANY_PART}(?:,?{_NAME_SEPARATOR}{_ANY_PART})+"
)
_FULL_NAME = regex.compile(
    rf"\b(?:(?:(?=(?:{_GIVEN_NAME_PATTERN}) )|(?<=\b(?i:{'|'.join(PRECEDING_CUES)})\s{{1,2}})){_PART}(?:{_NAME_SEPARATOR}{_PART}){{1,3}}"
    rf"|{_PART}(?:{_NAME_SEPARATOR}{_PART}){{1,2}}(?= (?:{'|'.join(FOLLOWING_CUES)})\b|[ ,<(]{{1,3}}[\w.]*(?i:(?P=part))[\w.]*@))"
)


class NamePart(NamedTuple):
    """A lowercased word of a name and its `role`. Higher `evidence` means higher confidence in the role."""

    word: str
    role: str
    evidence: int


class ExtractedNames(NamedTuple):
    """The parts and word pairs of a text's confirmed names, plus the keys of its remaining candidate pairs."""

    parts: list[NamePart]
    announced: list[tuple[int, list[str]]]
    pairs: list[int]


def find_names(text: str) -> ExtractedNames:
    """Extract deduplicated names and candidate word pairs from a text."""
    spans = list(_NAME_SEQUENCE.finditer(text))
    names = [
        *_INTRODUCED_NAME.finditer(text),
        *(name for span in spans for name in _find_full_names(span)),
    ]
    parts = {part for name in names for part in _parse_name_parts(name)}
    confirmed = {
        _pair_key(*pair): sorted(pair)
        for name in names
        for pair in combinations(set(_words(name)), 2)
    }
    pairs = {
        _pair_key(*pair)
        for words in map(_words, spans)
        for gap in (1, 2)
        for pair in zip(words, words[gap:])
    }
    return ExtractedNames(
        sorted(parts), sorted(confirmed.items()), sorted(pairs - confirmed.keys())
    )


def _find_full_names(span: regex.Match) -> Iterator[regex.Match]:
    last_end = 0
    for start in span.starts("part"):
        if start >= last_end and (name := _FULL_NAME.match(span.string, start)):
            last_end = name.end()
            if len(set(_words(name))) > 1 and set(name.captures("part")).isdisjoint(
                NON_PERSON_WORDS
            ):
                yield name


def _parse_name_parts(name: regex.Match) -> Iterator[NamePart]:
    """Classify each word as a female, male or family name using the title, `GIVEN_NAMES`, its position or suffix."""
    words = _words(name)
    titles = name.capturesdict().get("title", [])
    title_gender = next(
        filter(None, (_GENDER_BY_TITLE[title.lower()] for title in titles)), None
    )
    for position, word in enumerate(words, 1):
        if title_gender and position < len(words):
            yield NamePart(word, title_gender, 4)
        elif word in GENDER_BY_NAME:
            yield NamePart(word, GENDER_BY_NAME[word], 3)
        elif position == len(words) > 1:
            yield NamePart(word, FAMILY, 2)
        elif titles and len(words) == 1:
            yield NamePart(word, title_gender or FAMILY, 1)
        else:
            yield NamePart(
                word, FEMALE if word.endswith(_FEMININE_ENDINGS) else MALE, 0
            )


def _words(match: regex.Match) -> list[str]:
    return [word.lower() for word in match.captures("part")]


def _pair_key(*words: str) -> int:
    """Hash the words into an order-independent key, so that "Surname, Given" also matches."""
    return int.from_bytes(
        hashlib.blake2b(" ".join(sorted(words)).encode(), digest_size=8).digest(),
        signed=True,
    )
