"""Generate format-preserving surrogate values using only built-in Spark functions.

A value is normalized to a canonical form shared by all its formatting variants, then reduced to a
template that keeps only its shape. A surrogate is generated from the template and formatted with
the letter case and separators of each mention.
"""

from __future__ import annotations

from collections.abc import Callable
from string import digits

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    concat,
    concat_ws,
    conv,
    create_map,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    upper,
    when,
    xxhash64,
    zip_with,
)

from placefeed.llm.frames import let
from placefeed.llm.person_names import (
    FEMALE,
    LATIN,
    MALE,
    SCRIPTS,
    SURNAME,
    SURNAME_SUFFIXES,
    Script,
)
from placefeed.llm.personal_data import (
    CARD,
    EMAIL,
    HOUSE_NUMBER,
    IBAN,
    IPV4,
    IPV6,
    MAC,
    PHONE,
    SECRET,
    SECRET_PREFIX,
    SSN,
    STREET,
    STREET_SUFFIXES,
    STREET_TYPES,
    case_when,
)

# Number of attempts that sample a real given name before falling back to a synthetic one.
_LISTED_ATTEMPTS = 4
# From this attempt on, the format is considered exhausted and each attempt adds a character.
_PLAIN_ATTEMPTS = 12
_GROUPED_KINDS = (CARD, IBAN, PHONE, SSN)
_HOUSE_AFTER_STREET = f",? {HOUSE_NUMBER}$"
_HEX_LETTERS = "fabcde"
# In a template, the first character of each alphabet is a placeholder for any of its characters.
_ALPHABETS = [
    digits,
    _HEX_LETTERS,
    *(a for s in SCRIPTS for a in (s.vowels, s.consonants)),
]
# Prefix and suffix patterns, per kind, that identify a canonical value's type and are preserved.
_PRESERVED_AFFIXES = {
    EMAIL: ("", r"\.[^.]+"),
    CARD: (r"\d", ""),
    IBAN: ("..", ""),
    SECRET: (f"{SECRET_PREFIX.lower()}?", ""),
    STREET: ("", f"(?: (?:{STREET_TYPES.lower()})|(?<=..)(?:{STREET_SUFFIXES}))?"),
    SURNAME: ("", f"(?:(?<=..)(?:{'|'.join(SURNAME_SUFFIXES)}))?"),
}


def canonicalize(kind: Column, value: Column) -> Column:
    """Lowercase a value, stripping separators from numbers and house numbers from streets."""
    lowercased = lower(value)
    return (
        when(kind.isin(*_GROUPED_KINDS), regexp_replace(lowercased, r"\W", ""))
        .when(kind == STREET, regexp_replace(lowercased, _HOUSE_AFTER_STREET, ""))
        .otherwise(lowercased)
    )


def build_template(kind: Column, value: Column) -> Column:
    """Split a canonical value into its preserved `head` and `tail` and the shape of its `body`."""
    patterns = (
        (kind == name, f"^({head})(.*?)({tail})$")
        for name, (head, tail) in _PRESERVED_AFFIXES.items()
    )
    pattern = case_when(patterns).otherwise("^()(.*)()$")
    head, body, tail = (
        call_function("regexp_extract", value, pattern, lit(group))
        for group in (1, 2, 3)
    )
    is_hex = kind.isin(SECRET, IPV6, MAC) & value.rlike("^[0-9a-f:]+$")
    shape = when(is_hex, regexp_replace(body, "[a-f]", _HEX_LETTERS[0])).otherwise(
        _vowel_consonant_pattern(body)
    )
    return struct(
        head.alias("head"),
        regexp_replace(shape, r"\d", "0").alias("body"),
        tail.alias("tail"),
    )


def generate_surrogate(
    kind: Column, template: Column, seed: Column, attempt: Column
) -> Column:
    """Generate a canonical surrogate for `template`, determined by a secret `seed` and `attempt`.

    Card numbers and IBANs get valid check digits, and IPv4 addresses get valid octets. Given names
    keep their gender and script.
    """

    def sample_index(n_choices: Column, position: Column | int) -> Column:
        return pmod(xxhash64(seed, attempt, lit(position)), n_choices).cast("int")

    def sample_char(placeholder: Column, position: Column) -> Column:
        alphabets = create_map(*(lit(text) for a in _ALPHABETS for text in (a[0], a)))
        alphabet = coalesce(try_element_at(alphabets, placeholder), placeholder)
        return substring(alphabet, sample_index(length(alphabet), position) + 1, 1)

    def sample_octet(shape: Column, position: Column) -> Column:
        min_values = array(*map(lit, (1, 10, 100)))
        n_choices = array(*map(lit, (9, 90, 155)))
        width_idx = length(shape) - 1
        return (
            min_values[width_idx] + sample_index(n_choices[width_idx], position)
        ).cast("string")

    def apply_kind_rules(candidate: Column) -> Column:
        given_names = _select_by_script(
            candidate, kind, lambda script, k: " ".join(script.given_names[k]).lower()
        )
        sampled_name = let(
            split(given_names, " "), lambda names: names[sample_index(size(names), 0)]
        )
        ending = _select_by_script(candidate, kind, lambda script, k: script.endings[k])
        synthetic_name = concat(regexp_replace(candidate, ".$", ""), ending)
        ip_address = array_join(
            transform(split(template["body"], r"\."), sample_octet), "."
        )
        return (
            when(kind == CARD, _with_luhn_digit(candidate))
            .when(kind == IBAN, _with_iban_check_digits(candidate))
            .when((kind == IPV4) & (attempt < _PLAIN_ATTEMPTS), ip_address)
            .when(kind.isin(FEMALE, MALE) & (attempt < _LISTED_ATTEMPTS), sampled_name)
            .when(kind.isin(FEMALE, MALE), synthetic_name)
            .otherwise(candidate)
        )

    placeholders = "".join(alphabet[0] for alphabet in _ALPHABETS)
    placeholder = regexp_extract(
        concat(template["body"], lit("0")), f"[{placeholders}]", 0
    )
    body = concat(repeat(placeholder, attempt + 1 - _PLAIN_ATTEMPTS), template["body"])
    sampled_body = array_join(transform(_split_chars(body), sample_char), "")
    return let(
        concat(template["head"], sampled_body, template["tail"]), apply_kind_rules
    )


def restore_formatting(kind: Column, value: Column, surrogate: Column) -> Column:
    """Apply the letter case, separators and house number of `value` to a canonical surrogate."""

    def match_case(old_char: Column, new_char: Column) -> Column:
        return when(old_char.rlike(r"\p{Lu}"), upper(new_char)).otherwise(new_char)

    def prepend_separator(separator: Column, new_char: Column) -> Column:
        return concat_ws("", separator, upper(new_char))

    grouped = zip_with(split(value, r"\w"), _split_chars(surrogate), prepend_separator)
    cased = zip_with(_split_chars(value), _split_chars(surrogate), match_case)
    house_number = when(kind == STREET, regexp_extract(value, _HOUSE_AFTER_STREET, 0))
    return concat_ws(
        "", when(kind.isin(*_GROUPED_KINDS), grouped).otherwise(cased), house_number
    )


def _split_chars(text: Column) -> Column:
    return regexp_extract_all(text, lit("."), 0)


def _vowel_consonant_pattern(text: Column) -> Column:
    """Replace each letter with its script's vowel or consonant placeholder, defaulting to Latin."""
    known_scripts = "".join(rf"\p{{Is{script.name}}}" for script in SCRIPTS)
    shape = regexp_replace(text, rf"[\p{{L}}&&[^{known_scripts}]]", LATIN.consonants[0])
    for script in SCRIPTS:
        vowel = script.vowels[0]
        consonant = script.consonants[0]
        shape = regexp_replace(shape, f"[{script.vowels}{script.other_vowels}]", vowel)
        shape = regexp_replace(
            shape, rf"[\p{{Is{script.name}}}&&[^{vowel}]]", consonant
        )
    return shape


def _select_by_script(
    name: Column, kind: Column, get_value: Callable[[Script, str], str]
) -> Column:
    return case_when(
        (
            (kind == gender) & name.rlike(rf"\p{{Is{script.name}}}"),
            get_value(script, gender),
        )
        for script in SCRIPTS
        for gender in (FEMALE, MALE)
    )


def _with_luhn_digit(number: Column) -> Column:
    payload = regexp_replace(number, ".$", "")

    def weight_digit(digit: Column, position: Column) -> Column:
        value = digit.cast("int") * (2 - position % 2)
        return when(value > 9, value - 9).otherwise(value)

    terms = transform(_split_chars(reverse(payload)), weight_digit)
    total = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return concat(payload, pmod(-total, lit(10)).cast("string"))


def _with_iban_check_digits(iban: Column) -> Column:
    country = substring(iban, 1, 2)
    account = substr(iban, lit(5))

    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    remainder = aggregate(
        _split_chars(concat(account, country, lit("00"))), lit(0), update_remainder
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)
