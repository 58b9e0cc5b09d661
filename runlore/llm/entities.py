"""Detect personally identifiable information (PII) and credentials in text."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from runlore.llm.texts import lengths_to_offsets, offsets_to_segment_ids

# Common given names by script and gender. Names that are also ordinary words are excluded.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma
        Fatima Hannah Ingrid Isabel Jane Jennifer Julia Karen Laura Linda Lucia Maria Marie Mary
        Monika Olivia Patricia Priya Sarah Sofia Sophie Susan""".split(),
    (
        "latin",
        "male",
    ): """Ahmed Andrew Antonio Carlos Daniel David Felix George Henry Jacques James
        Javier John Jonas Joseph Juan Klaus Louis Lukas Michael Miguel Paul Pedro Peter Pierre Rahul
        Richard Robert Stefan Thomas William Wolfgang""".split(),
    (
        "cyrillic",
        "female",
    ): "Анна Дарья Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Алексей Андрей Борис Дмитрий Иван Михаил Николай Павел Сергей".split(),
    (
        "greek",
        "female",
    ): "Αγγελική Άννα Γεωργία Ειρήνη Ελένη Κατερίνα Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Ανδρέας Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Πέτρος".split(),
}
# Honorifics; a capitalised word that follows one is treated as a name.
TITLES = "Dr Frau Herr Miss Mme Mr Mrs Ms Prof Sr Sra".split()

_GIVEN = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_TITLE = rf"(?:{'|'.join(TITLES)})\.?"
_SURNAME = r"(?:O'|Mc|Mac)?\p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)?"
_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_SECRET_NAME = "(?i:password|passwd|secret|token|api[_-]?key)"
_KEY_PREFIX = "AKIA|ASIA|ghp_|sk_live_|xox[bp]-"

# Each named group captures the span to replace, and the group name is the entity kind.
_ENTITY_PATTERNS = [
    r"(?<![.+%-])(?P<email>[\w.+%-]++@[\w-]+(?:\.[\w-]+)*\.\p{L}{2,}+)",
    rf"""(?:\w+_)?{_SECRET_NAME}["']?(?: ?= ?["']?|: ?["'])(?P<secret>[^\s"']{{5,}}\w)""",
    rf"(?:{_KEY_PREFIX})(?P<secret>[0-9A-Za-z][0-9A-Za-z-]{{15,}})",
    rf"(?<![0-9]\.)(?P<ip>{_OCTET}(?:\.{_OCTET}){{3}})(?!\.[0-9])",
    rf"(?P<ip>{_HEXTET}(?::{_HEXTET}){{7}})",
    rf"(?=[0-9f]\w{{3}})(?P<ip>(?:{_HEXTET}:){{1,6}}(?::{_HEXTET}){{1,6}})",
    "(?P<iban>[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4})(?: ?[0-9]{4}){2,6}(?: ?[0-9]{1,3})?)",
    "(?P<card>[2-6][0-9]{3}(?:[ -]?[0-9]{4}){3}|3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5})",
    "(?P<national_id>[0-9]{3}-[0-9]{2}-[0-9]{4})",
    r"(?:\+?1[ .-])?(?P<phone>(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4})",
    r"\+(?:[17]|[0-9]{3}(?= )|[0-9]{2})[ .-]?(?P<phone>\(?[0-9](?:\)?[ .-]?[0-9]){6,11})",
    rf"(?:{_TITLE} )?(?P<given_name>{_GIVEN}) (?:\p{{Lu}}\. )?(?P<surname>{_SURNAME})",
    rf"{_TITLE} (?P<surname>{_SURNAME})",
]
_ENTITY = regex.compile(rf"(?<!\w)(?:{'|'.join(_ENTITY_PATTERNS)})(?!\w)")
_CAPITALISED = regex.compile(rf"(?<!\w){_SURNAME}(?!\w)")

# Every entity match is on a single line and matches this prefilter, so other lines can be skipped.
_PREFILTER_PATTERN = (
    rf"@|(?:[0-9][ ().-]{{0,2}}){{4}}|:[0-9A-Fa-f]{{0,4}}:|{_KEY_PREFIX}"
    rf"""|{_SECRET_NAME}["']? ?[=:]|(?:{_TITLE}|{_GIVEN}) """
)
# Kinds whose separators are stripped, so differently formatted numbers map to the same entity.
NUMBER_KINDS = ("card", "iban", "national_id", "phone")


class Entity(NamedTuple):
    """A mention with code point offsets; mentions of one entity share ``kind`` and ``value``."""

    start: int
    end: int
    kind: str
    value: str


def may_contain_entities(texts: pa.Array) -> np.ndarray:
    """Return a mask of texts that may contain an entity; 100x faster than full detection."""
    return pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_numpy(
        zero_copy_only=False
    )


def find_entities(texts: pa.Array) -> list[list[Entity]]:
    """Return the non-overlapping entity mentions in each text, sorted by position.

    A person is detected by a title or a known given name. Other occurrences of their names in the
    same text are then matched too. Card numbers must pass the Luhn check.
    """
    split = pc.split_pattern(texts, "\n")
    lines = split.flatten()
    first_lines = split.offsets.to_numpy()
    starts = lengths_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
    is_candidate = may_contain_entities(lines)
    regions: list[list] = [[] for _ in range(len(texts))]
    for line, text_idx in zip(
        np.flatnonzero(is_candidate), offsets_to_segment_ids(first_lines)[is_candidate]
    ):
        regions[text_idx].append(
            (starts[line : line + 2] - starts[first_lines[text_idx]]).tolist()
        )
    return list(map(_find_mentions, texts.to_pylist(), regions))


def _find_mentions(text: str, regions: Iterable[list[int]]) -> list[Entity]:
    mentions = [
        Entity(*match.span(kind), kind, _canonicalize(kind, raw_value))
        for start, end in regions
        for match in _ENTITY.finditer(text, start, end)
        for kind, raw_value in match.groupdict().items()
        if raw_value
    ]
    mentions = [
        e
        for e in mentions
        if e.kind != "card" or e.value == append_luhn_check_digit(e.value[:-1])
    ]
    if name_kinds := {
        e.value: e.kind for e in mentions if e.kind in ("given_name", "surname")
    }:
        covered = {pos for e in mentions for pos in range(e.start, e.end)}
        mentions += [
            Entity(*match.span(), name_kinds[match[0]], match[0])
            for match in _CAPITALISED.finditer(text)
            if match[0] in name_kinds and covered.isdisjoint(range(*match.span()))
        ]
    return sorted(mentions)


def append_luhn_check_digit(digits: str) -> str:
    """Append the Luhn check digit used to validate card numbers."""
    weighted = (
        int(digit) * (2 - pos % 2) for pos, digit in enumerate(reversed(digits))
    )
    return digits + str(-sum(sum(divmod(value, 10)) for value in weighted) % 10)


def _canonicalize(kind: str, raw_value: str) -> str:
    if kind in NUMBER_KINDS:
        return "".join(filter(str.isalnum, raw_value))
    return raw_value.lower() if kind in ("email", "ip") else raw_value
