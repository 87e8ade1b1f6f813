"""Detect personally identifiable information (PII) in a single text.

Each mention has a kind and a canonical value that is independent of formatting:
``+1 (212) 555-0100`` and ``212.555.0100`` normalise to the same phone number.
"""

import ipaddress
import re
from collections.abc import Iterator
from datetime import date
from itertools import takewhile
from typing import NamedTuple

from carsift.llm.pii_names import (
    MALE,
    PARTICLES,
    STREET_AFTER_NAME,
    STREET_AFTER_NUMBER,
    STREET_BEFORE_NAME,
    STREET_ENDINGS,
    SURNAME_ENDINGS,
    TITLES,
    GivenNames,
)

_CAPITALS = "".join(letter for letter in map(chr, range(0x500)) if letter.isupper())
_CAPITALISED_WORD = re.compile(
    rf"[{_CAPITALS}](?<!\w.)(?:[^\W\d_]|['’-](?=[{_CAPITALS}]))*+(?!\w)"
)
_NEXT_NAME = rf"(?:[ ](?:{'|'.join(PARTICLES)})){{0,2}}[ ]{_CAPITALISED_WORD.pattern}"
_SHORT_TITLES = "|".join(rf"(?<=\b{title})" for title in TITLES if len(title) <= 4)
# Two or more consecutive capitalised words, ignoring particles. A full stop may follow only a title or an initial.
_CAPITALISED_RUN = re.compile(
    rf"{_CAPITALISED_WORD.pattern}(?:(?:(?=\.)(?:{_SHORT_TITLES}|(?<=[ ].))\.)?{_NEXT_NAME})+"
)
_NAME_STOPWORDS = frozenset([*TITLES, *STREET_AFTER_NAME])

_STREET = rf"""
      \d{{1,5}}(?:{_NEXT_NAME}){{1,3}}[ ](?:{"|".join(STREET_AFTER_NAME)})
    | \d{{1,4}},?[ ](?:{"|".join(STREET_AFTER_NUMBER)})(?:{_NEXT_NAME}){{1,3}}
    | (?: (?:{"|".join(STREET_BEFORE_NAME)})\.?(?:{_NEXT_NAME}){{1,3}},?
        | [{_CAPITALS}][^\W\d_]{{2,30}}(?:{"|".join(STREET_ENDINGS)})
      )[ ]\d{{1,4}}(?![.-]\d)
"""
_STREET_WORDS = "|".join(
    [*STREET_AFTER_NAME, *STREET_AFTER_NUMBER, *STREET_BEFORE_NAME, *PARTICLES]
)
_GENERIC_ADDRESS_WORDS = re.compile(
    rf"(?:\b(?:{_STREET_WORDS})|{'|'.join(STREET_ENDINGS)})\b"
)

# Each group is named after a PII kind and captures the span to replace. Country codes and key prefixes are preserved.
_STRUCTURED_PII = re.compile(
    r"""(?<![^\W_])(?:
        (?<![\w.%+-])(?P<email>[\w.%+-]+@(?:[^\W_][\w-]*\.)+[^\W\d_]{2,})
      | (?: (?i:password|passwd|secret|token|(?:access|api|private|secret)[_-]?key)
            ["']?[ ]*(?:=[ ]*["']?|:[ ]*(?:["']|(?=[^\s\d]*\d)))
          | Bearer[ ](?=[\w.~+/-]{20})
        )(?P<secret>[^\s"',;]{5,}[^\W_])
      | (?:AKIA(?=[A-Z\d]{16}\b)|(?:gh[pousr]_|sk-)(?=[A-Za-z\d]{20}))(?P<access_key>[A-Za-z\d]+)
      | (?P<iban>[A-Z]{2}\d\d(?:[ ]?[A-Z\d]{4}){2,7}(?:[ ]?[A-Z\d]{1,3})?)
      | (?<!\d[.,])(?P<card>\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}|\d{13,19})
      | (?<!\d\.)(?P<ipv4>\d{1,3}(?:\.\d{1,3}){3})(?!\.\d)
      | (?<!:)(?P<ipv6>[\dA-Fa-f]{4}(?::[\dA-Fa-f]{0,4}){1,6}:[\dA-Fa-f]{1,4})
      | (?<!-)(?P<ssn>\d{3}-\d\d-\d{4})(?!-\d)
      | (?:\+(?:\d{1,3}[ .-]|[17]|\d\d)|(?=\(\d{2,4}\)[ ]?\d|\d{3}[ .-]\d{3}[ .-]\d{4}\b))
        (?P<phone>\(?\d{3}\)?[ .-]?\d{3}[ .-]\d{4}|\(?\d(?:\)?[ .-]?\d){6,11})
      | (?i:born(?:[ ]on)?|date[ ]of[ ]birth|dob|geboren(?:[ ]am)?|née?[ ]le|nacid[ao][ ]el):?[ ]
        (?P<birth_date>\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})
    """ rf"| (?P<street>{_STREET}))(?![^\W_])",
    re.VERBOSE,
)
_FORMAT_HINT = re.compile(r"[\d@=:]")
_SECRET_HINTS = ("AKIA", "Bearer", "_", "sk-")
_MIN_IBAN_LENGTH = 15
# Earlier birth dates are treated as historical and left unchanged.
_BIRTH_YEARS = range(1900, 2100)


class Mention(NamedTuple):
    """A PII character span ``[start, end)`` with the entity's ``kind`` and canonical ``value``."""

    start: int
    end: int
    kind: str
    value: str


class PiiDetector:
    """Detects addresses, numbers and secrets by pattern, and person names by given name or title.

    Once a person is identified in a text, their given name or surname alone also counts as a mention.
    """

    def __init__(self, given_names: GivenNames):
        self._genders = {
            name.lower(): gender
            for gender, names in given_names.items()
            for name in names
        }

    def mentions(self, text: str) -> list[Mention]:
        """Return non-overlapping mentions sorted by start offset. Structured PII wins ties with names."""
        mentions, last_end = [], 0
        for mention in sorted(
            [*_find_structured_mentions(text), *self._people(text)],
            key=lambda mention: mention.start,
        ):
            if mention.start >= last_end:
                mentions.append(mention)
                last_end = mention.end
        return mentions

    def _people(self, text: str) -> Iterator[Mention]:
        kind_by_name = {}
        for run in _CAPITALISED_RUN.findall(text):
            kind_by_name = self._name_parts(
                [word for word in _CAPITALISED_WORD.findall(run) if len(word) > 1],
                kind_by_name,
            )
        for match in _CAPITALISED_WORD.finditer(text) if kind_by_name else ():
            if kind := kind_by_name.get(name := match[0].lower()):
                suffixes = [
                    suffix
                    for suffix in SURNAME_ENDINGS
                    if kind == "surname" and name[2:].endswith(suffix)
                ]
                suffix_length = max(map(len, suffixes), default=0)
                yield Mention(
                    match.start(),
                    match.end() - suffix_length,
                    kind,
                    name[: len(name) - suffix_length],
                )

    def _name_parts(
        self, words: list[str], kind_by_name: dict[str, str]
    ) -> dict[str, str]:
        """Update ``kind_by_name`` with the words that a title or given name identifies as name parts."""
        for i, word in enumerate(words[:-1]):
            name, next_word = word.lower(), words[i + 1]
            gender = self._gender_of(name)
            if (
                next_word.lower() == name
                or next_word in TITLES
                or not (gender or word in TITLES)
            ):
                continue
            if gender:
                kind_by_name.setdefault(name, gender)
            trailing_words = takewhile(
                lambda part: part not in _NAME_STOPWORDS,
                words[i + 2 : i + 3 + (word in TITLES)],
            )
            parts = [part.lower() for part in (next_word, *trailing_words)]
            if word in TITLES and len(parts) > 1:
                kind_by_name.setdefault(
                    parts[0], self._gender_of(parts[0]) or TITLES[word] or MALE
                )
            for part in parts:
                kind_by_name.setdefault(part, self._gender_of(part) or "surname")
        return kind_by_name

    def _gender_of(self, name: str) -> str | None:
        return self._genders.get(name) or self._genders.get(name.partition("-")[0])


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 for a card number with a valid check digit."""
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum of an IBAN without spaces, which is 1 if its check digits are valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def infer_date_order(date_text: str) -> tuple[str, str, str]:
    """Infer the order of a date's fields. Slash-separated dates are read month-first where possible."""
    if "-" in date_text:
        return "year", "month", "day"
    first, separator = re.match(r"(\d+)(.)", date_text).groups()
    return (
        ("month", "day", "year")
        if separator == "/" and int(first) <= 12
        else ("day", "month", "year")
    )


def mask_generic_address_words(address: str) -> str:
    """Replace the street types and particles in an address with spaces, preserving offsets."""
    return _GENERIC_ADDRESS_WORDS.sub(lambda match: " " * len(match[0]), address)


def _find_structured_mentions(text: str) -> Iterator[Mention]:
    """Yield validated pattern matches. Invalid matches are rescanned because they may overlap a real entity."""
    if _FORMAT_HINT.search(text) or any(hint in text for hint in _SECRET_HINTS):
        cursor = 0
        while match := _STRUCTURED_PII.search(text, cursor):
            if mention := _validate_match(match):
                yield mention
            cursor = mention.end if mention else match.start() + 1


def _validate_match(match: re.Match) -> Mention | None:
    """Convert a match to a mention, or return None if it is invalid.

    An IBAN match may include a trailing short word or number, so it is trimmed until the checksum passes.
    """
    kind = match.lastgroup
    start, raw_value = match.start(kind), match[kind]
    while raw_value:
        if value := _canonicalise(kind, raw_value):
            return Mention(start, start + len(raw_value), kind, value)
        raw_value = raw_value.rpartition(" ")[0] if kind == "iban" else ""
    return None


def _canonicalise(kind: str, raw_value: str) -> str | None:
    """Return the canonical value, or None if it fails validation for its kind."""
    if kind in ("secret", "access_key"):
        return raw_value
    if kind == "birth_date":
        try:
            birth_date = date(
                **dict(
                    zip(
                        infer_date_order(raw_value),
                        map(int, re.findall(r"\d+", raw_value)),
                    )
                )
            )
        except ValueError:
            return None
        return birth_date.isoformat() if birth_date.year in _BIRTH_YEARS else None
    if kind == "street":
        raw_value = mask_generic_address_words(raw_value)
    normalised = re.sub(r"\d", lambda match: str(int(match[0])), raw_value.lower())
    if kind == "email":
        return normalised
    if kind in ("ipv4", "ipv6"):
        try:
            return ipaddress.ip_address(re.sub(r"\b0+\B", "", normalised)).compressed
        except ValueError:
            return None
    alphanumeric = "".join(filter(str.isalnum, normalised))
    if kind == "iban" and (
        len(alphanumeric) < _MIN_IBAN_LENGTH or iban_remainder(alphanumeric) != 1
    ):
        return None
    # Accept 16-digit numbers even if the Luhn check fails, since a mistyped card number still leaks the real one.
    if kind == "card" and len(alphanumeric) != 16 and luhn_remainder(alphanumeric):
        return None
    return alphanumeric
