"""Generate keyed, format-preserving surrogates for entities and format them to match the original mention."""

from __future__ import annotations

import hmac
import string
import unicodedata
from random import Random

from stratafit.llm.entities import alphanumerics, iban_remainder, luhn_remainder
from stratafit.llm.names import GIVEN_NAMES

# After this many collisions a format is considered exhausted, and each further attempt adds one character.
FORMAT_PRESERVING_ATTEMPTS = 8
# Number of attempts to sample a given name from the list before falling back to blended names.
NAME_LIST_ATTEMPTS = 3

# Classes of interchangeable characters: digits, then Latin, Cyrillic and Greek vowels and consonants.
_ALPHABETS = (
    string.digits,
    *("aeiouy", "bcdfghjklmnpqrstvwxz"),
    *("аеиоуыэюя", "бвгджзклмнпрстфхцчшщ"),
    *("αεηιουω", "βγδζθκλμνξπρστφχψ"),
)
_ALPHABET_BY_CHARACTER = {
    character: alphabet for alphabet in _ALPHABETS for character in alphabet
}
_HEX_DIGITS = "0123456789abcdef"
_OCTETS_BY_WIDTH = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}


def draw(
    key: bytes, entity_type: str, value: str, role: str | None, attempt: int
) -> str:
    """Generate a surrogate with the same type and format (gender and script for given names), seeded per attempt."""
    random = Random(
        hmac.digest(key, f"{entity_type}:{attempt}:{value}".encode(), "sha256")
    )
    if candidates := [
        name
        for name in GIVEN_NAMES.get(role, ())
        if _detect_script(name) == _detect_script(value)
    ]:
        return _generate_given_name(candidates, attempt // NAME_LIST_ATTEMPTS, random)
    suffix = (alphanumerics(value)[-1:] or "x") * (
        attempt + 1 - FORMAT_PRESERVING_ATTEMPTS
    )
    return _GENERATORS.get(entity_type, _randomize_characters)(
        value, random
    ) + _randomize_characters(suffix, random)


def match_format(mention: str, surrogate: str) -> str:
    """Format the surrogate's letters and digits with the mention's separators and casing."""
    chars = iter(alphanumerics(surrogate))
    formatted = "".join(
        _match_case(next(chars, ""), old) if old.isalnum() else old for old in mention
    )
    return formatted + _match_case("".join(chars), mention)


def match_name_case(mention: str, surrogate: str) -> str:
    """Return the surrogate in uppercase if the mention is uppercase, otherwise in title case."""
    return surrogate.upper() if mention.isupper() else surrogate.title()


def _detect_script(word: str) -> str:
    return unicodedata.name(word[0], "").partition(" ")[0]


def _generate_given_name(candidates: list[str], n_prefixes: int, random: Random) -> str:
    """Sample a name. When blending, keep its gender-marking suffix and prepend prefixes of other sampled names."""
    base, *others = random.choices(candidates, k=1 + n_prefixes)
    return (
        "".join(name[: random.randint(2, 4)] for name in others)
        + base[-random.randint(3, 4) if others else 0 :]
    )


def _match_case(new: str, old: str) -> str:
    return new.upper() if old.isupper() else new


def _randomize_characters(value: str, random: Random) -> str:
    return "".join(
        _match_case(random.choice(_get_alphabet(old)), old) if old.isalnum() else old
        for old in value
    )


def _get_alphabet(character: str) -> str:
    """Return the substitution alphabet. Unlisted scripts use nearby code points in the same Unicode category."""
    base_char = unicodedata.normalize("NFD", character.casefold())[0]
    if base_char in _ALPHABET_BY_CHARACTER:
        return _ALPHABET_BY_CHARACTER[base_char]
    nearby_chars = map(chr, range(ord(character) & ~63, (ord(character) | 63) + 1))
    alphabet = "".join(
        other
        for other in nearby_chars
        if unicodedata.category(other) == unicodedata.category(character)
    )
    return alphabet if len(alphabet) > 1 else string.ascii_lowercase


def _generate_code(value: str, random: Random) -> str:
    """Randomize an alphanumeric code, keeping hexadecimal values hexadecimal."""
    if value.isdigit() or set(alphanumerics(value).lower()) - set(_HEX_DIGITS):
        return _randomize_characters(value, random)
    digits = _HEX_DIGITS[:10]
    letters = _HEX_DIGITS[10:]
    return "".join(
        (
            _match_case(random.choice(digits if old.isdigit() else letters), old)
            if old.isalnum()
            else old
        )
        for old in value
    )


def _generate_email(value: str, random: Random) -> str:
    address, _, tld = value.rpartition(".")
    return f"{_randomize_characters(address, random)}.{tld}"


def _generate_ipv4(value: str, random: Random) -> str:
    return ".".join(
        str(random.choice(_OCTETS_BY_WIDTH[len(octet)])) for octet in value.split(".")
    )


def _generate_phone(value: str, random: Random) -> str:
    """Generate a phone number that has a leading zero (trunk prefix) if and only if the original does."""
    return (
        "0" if value[0] == "0" else random.choice("23456789")
    ) + _randomize_characters(value[1:], random)


def _generate_card_number(value: str, random: Random) -> str:
    """Generate a card number with the original's network digit and Luhn remainder, so invalid numbers stay invalid."""
    payload = value[0] + _randomize_characters(value[1:-1], random)
    return payload + str((luhn_remainder(value) - luhn_remainder(payload + "0")) % 10)


def _generate_iban(value: str, random: Random) -> str:
    country = value[:2]
    account = _randomize_characters(value[4:], random)
    return f"{country}{98 - iban_remainder(f'{country}00{account}'):02d}{account}"


_GENERATORS = {
    "email": _generate_email,
    "secret": _generate_code,
    "iban": _generate_iban,
    "ipv4": _generate_ipv4,
    "ipv6": _generate_code,
    "mac": _generate_code,
    "card": _generate_card_number,
    "phone": _generate_phone,
}
