"""Generate a surrogate for a PII entity and format it to match the original mention."""

import hmac
import ipaddress
import re
import string
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from itertools import count

from carsift.llm.pii_detection import (
    infer_date_order,
    iban_remainder,
    mask_generic_address_words,
    luhn_remainder,
)
from carsift.llm.pii_names import (
    CONSONANTS,
    NAME_ENDINGS,
    VOWELS,
    GivenNames,
    unicode_script,
)

# After this many collisions a format is considered exhausted, and each further attempt may add one character.
_FORMAT_PRESERVING_ATTEMPTS = 8
# IPv4 octet ranges, keyed by number of digits.
_OCTETS_BY_LENGTH = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}
# Valid SSN area numbers (the first three digits).
_SSN_AREAS = [area for area in range(1, 900) if area != 666]

Pick = Callable[[Sequence], object]


class SurrogateGenerator:
    """Generates deterministic surrogates from the key, entity and attempt number using HMAC-SHA256."""

    def __init__(self, key: bytes, given_names: GivenNames):
        self._key = key
        name_groups = defaultdict(set)
        for gender, names in given_names.items():
            for name in names:
                name_groups[gender, unicode_script(name[0])].add(name.lower())
        self._next_name, self._calendars = {}, {}
        for (gender, _), names in name_groups.items():
            self._next_name |= {
                (gender, name): next_name
                for name, next_name in self._ring(names).items()
            }

    def propose(self, kind: str, value: str, attempt: int) -> str:
        """Return a candidate surrogate in canonical form with the same kind, gender, script and format."""
        pick = self._picker(kind, value, attempt)
        extra_length = max(attempt - _FORMAT_PRESERVING_ATTEMPTS + 1, 0)
        if kind in NAME_ENDINGS:
            name_map = {} if attempt else self._next_name
            parts = value.split("-")
            new_parts = (
                name_map.get((kind, part))
                or _generate_given_name(kind, part, extra_length, pick)
                for part in parts
            )
            return name_map.get((kind, value)) or "-".join(new_parts)
        if kind == "birth_date":
            return self._calendar(int(value[:4]))[value]
        if kind == "street":
            return re.sub(
                r"(?<!\d)0",
                lambda _: pick("123456789"),
                _randomise_characters(value + value[-1] * extra_length, pick),
            )
        if kind == "ssn":
            ssn = f"{pick(_SSN_AREAS):03}{pick(range(1, 100)):02}{pick(range(1, 10_000)):04}"
            return ssn + _randomise_characters("0" * extra_length, pick)
        if kind == "phone":
            return (
                value[0] if value[0] in "01" else pick("23456789")
            ) + _randomise_characters(value[1:] + "0" * extra_length, pick)
        if kind == "email":
            local_part, _, domain = value.rpartition("@")
            host, _, tld = domain.rpartition(".")
            return f"{_randomise_characters(local_part + 'a' * extra_length, pick)}@{_randomise_characters(host, self._picker('domain', domain))}.{tld}"
        if kind == "ipv4":
            return ".".join(
                str(
                    pick(
                        range(255 + extra_length)
                        if extra_length
                        else _OCTETS_BY_LENGTH[len(octet)]
                    )
                )
                for octet in value.split(".")
            )
        if kind == "ipv6":
            widths = [len(group) for group in value.split(":")]
            new_parts = [
                (
                    f"{pick(range(16 ** (n - 1), 16 ** (4 if extra_length else n))):x}"
                    if n
                    else ""
                )
                for n in widths
            ]
            return ipaddress.ip_address(":".join(new_parts)).compressed
        if kind == "card":
            payload = value[0] + _randomise_characters(
                value[1:-1] + "0" * extra_length, pick
            )
            return f"{payload}{-luhn_remainder(payload + '0') % 10}"
        if kind == "iban":
            account = _randomise_characters(value[4:] + "0" * extra_length, pick)
            return f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{account}'):02}{account}"
        is_hex = kind == "secret" and set(value) <= set(string.hexdigits)
        return _randomise_characters(value + value[-1] * extra_length, pick, is_hex)

    def _ring(self, values: Iterable[str]) -> dict[str, str]:
        """Build a keyed cyclic permutation of the values, which is collision-free by construction."""
        shuffled = sorted(
            values, key=lambda value: self._picker("ring", value)(range(1 << 62))
        )
        return dict(zip(shuffled, shuffled[1:] + shuffled[:1]))

    def _calendar(self, year: int) -> dict[str, str]:
        if year not in self._calendars:
            days = range(
                date(year, 1, 1).toordinal(), date(year, 12, 31).toordinal() + 1
            )
            self._calendars[year] = self._ring(
                date.fromordinal(day).isoformat() for day in days
            )
        return self._calendars[year]

    def _picker(self, *context) -> Pick:
        digests = (
            hmac.digest(self._key, ascii((*context, counter)).encode(), "sha256")
            for counter in count()
        )
        return lambda options: options[int.from_bytes(next(digests)) % len(options)]


def format_surrogate(kind: str, surrogate: str, original: str) -> str:
    """Format a canonical surrogate with the separators, case and digit script of the original mention."""
    if kind in ("secret", "access_key"):
        return surrogate
    if kind in ("ipv4", "ipv6"):
        return surrogate.upper() if original.isupper() else surrogate
    if kind in NAME_ENDINGS:
        return surrogate.upper() if original.isupper() else surrogate.title()
    if kind in ("email", "surname") and len(surrogate) != len(original):
        return surrogate.title() if original.istitle() else surrogate
    if kind == "birth_date":
        return _format_date_like(date.fromisoformat(surrogate), original)
    template = mask_generic_address_words(original) if kind == "street" else original
    positions = [i for i, char in enumerate(template) if char.isalnum()]
    new_chars = filter(str.isalnum, surrogate)
    result = list(original)
    for i in positions:
        result[i] = _match_case(next(new_chars), original[i])
    result[positions[-1]] += "".join(new_chars)
    return "".join(result)


def _format_date_like(new_date: date, original: str) -> str:
    field_values = (
        str(getattr(new_date, field)) for field in infer_date_order(original)
    )

    def replace_field(match: re.Match) -> str:
        return "".join(
            _match_case(digit, match[0][0])
            for digit in next(field_values).zfill(len(match[0]))
        )

    return re.sub(r"\d+", replace_field, original)


def _match_case(new: str, old: str) -> str:
    if old.isdecimal():
        return chr(ord(old) - int(old) + int(new))
    return new.upper() if old.isupper() else new


def _generate_given_name(gender: str, value: str, extra_length: int, pick: Pick) -> str:
    script = unicode_script(value[0])
    if script not in VOWELS:
        return _randomise_characters(value + value[-1] * extra_length, pick)
    syllables = "".join(
        pick(CONSONANTS[script]) + pick(VOWELS[script]) for _ in range(2 + extra_length)
    )
    return syllables + pick(CONSONANTS[script]) + NAME_ENDINGS[gender][script]


def _randomise_characters(value: str, pick: Pick, is_hex: bool = False) -> str:
    """Resample each digit and letter from its character class, leaving other characters unchanged."""
    new_chars = (pick(_character_class(char.lower()[0], is_hex)) for char in value)
    return "".join(
        new.upper() if old.isupper() else new for old, new in zip(value, new_chars)
    )


def _character_class(char: str, is_hex: bool) -> Sequence[str]:
    if not char.isalpha():
        return string.digits if char.isdecimal() else char
    if is_hex:
        return "abcdef"
    script = unicode_script(char)
    if script in VOWELS:
        return (
            VOWELS[script]
            if unicodedata.normalize("NFD", char)[0] in VOWELS[script]
            else CONSONANTS[script]
        )
    nearby_chars = map(chr, range(max(ord(char) - 32, 0), ord(char) + 32))
    return [
        c
        for c in nearby_chars
        if unicode_script(c) == script
        and unicodedata.category(c) == unicodedata.category(char)
    ]
