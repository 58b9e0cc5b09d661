"""Keyed surrogate values that preserve an entity's type, format, script and gender."""

import hmac
import string
import unicodedata
from random import Random

from runlore.llm.entities import GIVEN_NAMES, NUMBER_KINDS, append_luhn_check_digit

# Vowels and consonants of the Latin, Cyrillic and Greek scripts, followed by the digits.
ALPHABETS = (
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
    "αεηιουω",
    "βγδζθκλμνξπρστφχψ",
    string.digits,
)
# Suffixes that indicate gender in Russian, Polish, Czech and Greek surnames.
GENDERED_ENDINGS = "ова ева ина ская ов ев ин ский ska ski ová ου ος ης ας".split()
HEX_DIGITS = "0123456789abcdef"


def generate_surrogate(
    key: bytes, kind: str, value: str, attempt: int = 0, padding: int = 0
) -> str:
    """Generate a surrogate for a canonical value, determined solely by the arguments.

    Each ``attempt`` yields a new candidate. ``padding`` lengthens it by that many parts, for use
    when the values of the original format are exhausted.
    """
    suffixes = GENDERED_ENDINGS if kind == "surname" else ()
    suffix = next((suffix for suffix in suffixes if value[1:].endswith(suffix)), "")
    value = value.removesuffix(suffix)
    rng = _make_keyed_rng(key, kind, value, attempt)
    match kind:
        case "given_name":
            candidates = next(names for names in GIVEN_NAMES.values() if value in names)
            return "-".join(rng.choices(candidates, k=1 + padding))
        case "surname":
            return _scramble(value + "an" * padding, rng) + suffix
        case "email":
            local_part, _, domain = value.rpartition("@")
            host, _, tld = domain.rpartition(".")
            new_host = _scramble(host, _make_keyed_rng(key, "host", host, 0))
            return f"{_scramble(local_part + '0' * padding, rng)}@{new_host}.{tld}"
        case "ip" if "." in value:
            ranges = {1: (1, 9), 2: (10, 99), 3: (100, 223)}
            octet_bounds = [
                (0, 255) if padding else ranges[len(octet)]
                for octet in value.split(".")
            ]
            return ".".join(str(rng.randint(*bounds)) for bounds in octet_bounds)
        case "card":
            return append_luhn_check_digit(
                value[0] + _scramble(value[1:-1] + "0" * padding, rng)
            )
        case "iban":
            country = value[:2]
            account = _scramble(value[4:] + "0" * padding, rng)
            number = int(
                "".join(str(int(char, 36)) for char in f"{account}{country}00")
            )
            return f"{country}{98 - number % 97:02}{account}"
        case "phone" | "national_id":
            return rng.choice("2345678") + _scramble(value[1:] + "0" * padding, rng)
        case _:
            is_hex = set(value) <= set(HEX_DIGITS + ":") and not value.isdigit()
            return _scramble(
                value + "0" * padding, rng, [HEX_DIGITS] if is_hex else ALPHABETS
            )


def format_surrogate(kind: str, mention: str, surrogate: str) -> str:
    """Format a surrogate to match the layout and case of the original mention."""
    if kind in NUMBER_KINDS:
        chars = iter(surrogate)
        return "".join(
            [next(chars) if old.isalnum() else old for old in mention] + [*chars]
        )
    if kind in ("email", "ip"):
        pattern = mention.ljust(len(surrogate))
        cased = (
            new.upper() if old.isupper() else new
            for old, new in zip(pattern, surrogate)
        )
        return "".join(cased)
    return surrogate


def _make_keyed_rng(key: bytes, *parts: object) -> Random:
    return Random(hmac.digest(key, "\0".join(map(str, parts)).encode(), "sha256"))


def _scramble(text: str, rng: Random, alphabets: tuple | list = ALPHABETS) -> str:
    """Replace each letter and digit with a random one of the same alphabet and case."""

    def replace_char(char: str) -> str:
        base_char = unicodedata.normalize("NFD", char.lower())[0]
        alphabet = next(
            (a for a in alphabets if base_char in a), None
        ) or _unicode_neighbours(char)
        return rng.choice(alphabet).upper() if char.isupper() else rng.choice(alphabet)

    return "".join(replace_char(char) if char.isalnum() else char for char in text)


def _unicode_neighbours(char: str) -> list[str]:
    """Return nearby characters in the same Unicode category, as a proxy for the same script."""
    block = map(chr, range(ord(char) & ~0x3F, (ord(char) | 0x3F) + 1))
    return [
        other
        for other in block
        if unicodedata.category(other) == unicodedata.category(char)
    ]
