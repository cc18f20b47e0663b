"""PII and secret detection in text, using only built-in Spark functions.

Addresses, numbers and keys are matched by format, and streets by a keyword such as "Road" or "rue"
together with a house number. A person is detected by a known given name or a title followed by a
capitalized word. Each word of that name is then matched everywhere else in the same text.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    coalesce,
    flatten,
    get,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
)

from placefeed.llm.frames import let
from placefeed.llm.person_names import (
    ABBREVIATED_TITLES,
    FEMALE,
    MALE,
    SCRIPTS,
    SURNAME,
    TITLES,
)

EMAIL, SECRET, IBAN, CARD, SSN, IPV4, IPV6, MAC, PHONE, STREET = (
    "email secret iban card ssn ipv4 ipv6 mac phone street".split()
)


@dataclass(frozen=True)
class EntityFormat:
    """Regexes for one `kind` of entity: its `value`, and a `lead` prefix that is left unchanged."""

    kind: str
    value: str
    lead: str = ""


# Caseless scripts put no spaces between words, so their letters are treated as word boundaries.
_WORD = r"\p{Ll}\p{Lu}0-9_"
_STARTS = rf"(?<![{_WORD}])"
_ENDS = rf"(?![{_WORD}])"
_DOMAIN = rf"(?:[{_WORD}-]{{1,63}}+\.){{1,8}}[\p{{Ll}}\p{{Lu}}]{{2,24}}"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"[0-9A-Fa-f]{1,4}"
# One-, two- and three-digit international calling codes.
_CALLING_CODE = r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
_SECRET_NAME = (
    r"(?i:[\w-]{0,40}?(?:token|secret|passw(?:or)?d|(?:api|access|secret)[_-]?key))"
)
SECRET_PREFIX = r"(?:AKIA|ASIA|gh[opsur]_|sk-|xox[abp]-)"

# A house number must not be the start of a longer number, such as a phone or card number.
HOUSE_NUMBER = r"\d{1,4}+(?![ .:-]\d)[A-Za-z]?"
# Street keywords that follow the name, are attached to it as a suffix, or precede it.
STREET_TYPES = "Avenue|Ave|Boulevard|Blvd|Lane|Road|Rd|Street|St"
STREET_SUFFIXES = "allee|gasse|platz|strasse|straße|weg"
_STREET_PREFIXES = (
    r"[Aa]ven(?:ida|ue)|[Bb]oulevard|[Cc]alle|[Rr]ue|[Вв]ул(?:иця|\.)|[Уу]л(?:ица|\.)"
)
_STREET_PREFIX = rf"(?:{_STREET_PREFIXES}) (?:(?:de la|del|des|de|du) )?"
_STREET_NAME = r"\p{Lu}\p{Ll}{1,24}+(?:[ -]\p{Lu}\p{Ll}{1,24}+){0,2}"

FORMATS = (
    EntityFormat(EMAIL, rf"[{_WORD}][{_WORD}.%+-]{{0,63}}+@{_DOMAIN}"),
    EntityFormat(
        SECRET,
        r"(?=[\w+/=-]{0,99}\d)[\w+/=-]{8,}+",
        lead=rf"""(?=[\w-]{{5,60}}+["']? ?[:=]){_SECRET_NAME}["']? ?[:=] ?["']?""",
    ),
    EntityFormat(
        SECRET, rf"{SECRET_PREFIX}(?:[0-9A-Z]{{16}}|(?=[\w-]{{0,99}}\d)[\w-]{{20,}}+)"
    ),
    EntityFormat(
        IBAN, r"[A-Z]{2}\d\d ?[A-Z0-9]{4}(?: ?\d[A-Z0-9]{3}){2,6}(?: ?\d{1,3})?"
    ),
    EntityFormat(CARD, r"\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"),
    EntityFormat(SSN, r"\d{3}-\d\d-\d{4}"),
    EntityFormat(IPV4, rf"(?=\d)(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)"),
    EntityFormat(
        IPV6,
        rf"(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{2,6}}(?::{_HEXTET}){{1,5}}",
    ),
    EntityFormat(MAC, r"[0-9A-Fa-f]{2}(?::[0-9A-Fa-f]{2}){5}"),
    EntityFormat(
        PHONE, r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}", lead=r"(?:\+1[ .-]?)?"
    ),
    EntityFormat(
        PHONE,
        r"(?=(?:[ ().-]{0,2}\d){7})(?:\(\d{1,4}\)[ .-]?)?\d{1,4}(?:[ .-]?\d{2,4}){1,4}",
        lead=rf"\+{_CALLING_CODE}[ .-]?",
    ),
    EntityFormat(STREET, f"{_STREET_NAME} (?:{STREET_TYPES})", lead=f"{HOUSE_NUMBER} "),
    EntityFormat(STREET, _STREET_NAME, lead=f"{HOUSE_NUMBER},? {_STREET_PREFIX}"),
    EntityFormat(STREET, f"{_STREET_NAME},? {HOUSE_NUMBER}", lead=_STREET_PREFIX),
    EntityFormat(
        STREET, rf"\p{{Lu}}\p{{Ll}}{{2,24}}(?:{STREET_SUFFIXES}) {HOUSE_NUMBER}"
    ),
)

_NAME = (
    rf"(?:\p{{Lu}}')?\p{{Lu}}\p{{Ll}}{{1,24}}+(?:-?\p{{Lu}}\p{{Ll}}{{1,24}}+)?{_ENDS}"
)
_CONSECUTIVE_NAMES = rf"(?=\p{{Lu}}){_STARTS}(?=({_NAME}\.? {_NAME}(?: {_NAME})?))"
_FORMATTED_ENTITY = "|".join(
    f"{entity_format.lead}(?:{entity_format.value})" for entity_format in FORMATS
)
_MENTION_WITHOUT_NAMES = f"{_STARTS}(?:{_FORMATTED_ENTITY}){_ENDS}"
_MENTION_WITH_NAMES = f"{_STARTS}(?:{_FORMATTED_ENTITY}|{_NAME}){_ENDS}"


def scan_text(text: Column) -> Column:
    """Split a text into a struct of its n `mentions` and the n + 1 `gaps` around them.

    Each mention has a `kind`, a `lead` and a `value`. The kind is null for a capitalized word that
    is not a name.
    """

    def split_on_pattern(pattern: str, name_kinds: Column) -> Column:
        def build_parts(matches: Column) -> Column:
            gaps = when(size(matches) > 0, split(text, pattern)).otherwise(array(text))
            return struct(
                gaps.alias("gaps"), matches.alias("found"), name_kinds.alias("people")
            )

        return let(regexp_extract_all(text, lit(pattern), 0), build_parts)

    def split_text(name_kinds: Column) -> Column:
        with_names = split_on_pattern(_MENTION_WITH_NAMES, name_kinds)
        return when(size(name_kinds) > 0, with_names).otherwise(
            split_on_pattern(_MENTION_WITHOUT_NAMES, name_kinds)
        )

    def classify_matches(parts: Column) -> Column:
        mentions = transform(
            parts["found"],
            lambda matched_text: _parse_mention(matched_text, parts["people"]),
        )
        return struct(parts["gaps"].alias("gaps"), mentions.alias("mentions"))

    return let(let(_build_name_kind_map(text), split_text), classify_matches)


def case_when(cases: Iterable[tuple[Column, Column | str]]) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs, defaulting to null."""
    return reduce(lambda acc, case: acc.when(*case), cases, F)


def _parse_mention(matched_text: Column, name_kinds: Column) -> Column:
    def build_mention(kind: Column, lead: Column, value: Column) -> Column:
        return struct(kind.alias("kind"), lead.alias("lead"), value.alias("value"))

    def build_case(entity_format: EntityFormat) -> tuple[Column, Column]:
        pattern = f"^({entity_format.lead})({entity_format.value})$"
        lead, value = (regexp_extract(matched_text, pattern, group) for group in (1, 2))
        return matched_text.rlike(pattern), build_mention(
            lit(entity_format.kind), lead, value
        )

    name_mention = build_mention(
        try_element_at(name_kinds, matched_text), lit(""), matched_text
    )
    return case_when(map(build_case, FORMATS)).otherwise(name_mention)


def _build_name_kind_map(text: Column) -> Column:
    """Map each word of a person's name in the text to its kind at first occurrence."""
    candidates = array_distinct(regexp_extract_all(text, lit(_CONSECUTIVE_NAMES), 1))
    trigger_words = [
        *_get_given_names(FEMALE),
        *_get_given_names(MALE),
        *(t for k in TITLES for t in _get_titles(k)),
    ]
    names = F.filter(
        candidates,
        lambda candidate: substring_index(candidate, " ", 1).isin(trigger_words),
    )
    word_entries = flatten(
        transform(names, lambda name: let(split(name, " "), _classify_name_words))
    )

    def build_deduplicated_map(entries: Column) -> Column:
        def is_first_occurrence(entry: Column, position: Column) -> Column:
            return array_position(entries["word"], entry["word"]) == position + 1

        return map_from_entries(F.filter(entries, is_first_occurrence))

    return let(array_distinct(word_entries), build_deduplicated_map)


def _classify_name_words(words: Column) -> Column:
    """Return (word, kind) entries for two or three words that start with a given name or title."""
    first, second, third = (get(words, position) for position in range(3))

    def build_entry(word: Column, kind: Column) -> Column:
        return struct(word.alias("word"), coalesce(kind, lit(SURNAME)).alias("kind"))

    def lookup_gender(word: Column) -> Column:
        return case_when(
            (word.isin(_get_given_names(kind)), kind) for kind in (FEMALE, MALE)
        )

    title_kind = case_when((first.isin(_get_titles(kind)), kind) for kind in TITLES)
    second_kind = coalesce(lookup_gender(second), when(isnotnull(third), title_kind))
    return array_compact(
        array(
            when(
                isnull(title_kind) & (first != second),
                build_entry(first, lookup_gender(first)),
            ),
            when(first != second, build_entry(second, second_kind)),
            when(
                isnotnull(title_kind) & (second != third),
                build_entry(third, lit(SURNAME)),
            ),
        )
    )


def _get_given_names(kind: str) -> list[str]:
    return [name for script in SCRIPTS for name in script.given_names[kind]]


def _get_titles(kind: str) -> list[str]:
    return [
        *TITLES[kind],
        *(f"{title}." for title in TITLES[kind] if title in ABBREVIATED_TITLES),
    ]
