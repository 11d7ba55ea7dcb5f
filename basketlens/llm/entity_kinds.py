"""Patterns and column expressions to detect, normalize and pseudonymize each kind of PII.

``identity`` normalizes a mention by removing formatting differences such as case and separators.
``invent`` generates a surrogate of the same type, and ``dress`` formats that surrogate to match
the original mention.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    ceil,
    coalesce,
    concat,
    concat_ws,
    conv,
    format_string,
    get,
    greatest,
    initcap,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    repeat,
    reverse,
    right,
    sequence,
    sha2,
    split,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    upper,
    when,
    zip_with,
)

from basketlens.llm.columns import nested_literal
from basketlens.llm.person_names import (
    FAMILY,
    NAME_KINDS,
    NAME_WORD_PATTERN,
    SCRIPTS,
    WORD_END,
    Script,
)

# After this many collisions, a format's value space counts as saturated and surrogates get longer.
ATTEMPTS_PER_LENGTH = 32
COMMON_NAME_ATTEMPTS = 9

# Replacement characters for each regex character class, as inclusive code point ranges.
ALPHABETS = {
    "[0-9]": "09",
    r"[\p{IsCyrillic}&&\p{L}]": "ащ",
    r"[\p{IsGreek}&&\p{L}]": "αρ",
    r"[\p{IsArabic}&&\p{L}]": "تغ",
    r"[\p{IsHebrew}&&\p{L}]": "את",
    r"[\p{IsDevanagari}&&\p{L}]": "कन",
    r"\p{IsHan}": "一仿",
    r"\p{IsHiragana}": "あん",
    r"\p{IsKatakana}": "アン",
    r"\p{IsHangul}": "가깋",
    r"\p{L}": "az",
}

# Provider-specific API key prefixes, and keywords that precede a secret.
KEY_PREFIXES = "AKIA|ASIA|gh[pousr]_|sk-|[sr]k_live_|xox[abp]-"
SECRET_KEYWORDS = (
    "token|secret|password|passwd|api[_-]?key|access[_-]?key|secret[_-]?key"
)

# The leading digits of the major payment card networks.
CARD_PREFIXES = "2[2-7]|3[04-8]|4|5[1-5]|6011|62|64[4-9]|65"

# English street name suffixes.
STREET_TYPES = "Avenue|Ave|Boulevard|Blvd|Lane|Road|Rd|Street|Terrace"

OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
HEXTET_PATTERN = "[0-9A-Fa-f]{1,4}"
START, END = "(?<![0-9A-Za-z])", "(?![0-9A-Za-z])"
IPV4_PATTERN = (
    rf"{START}(?<!\d\.){OCTET_PATTERN}(?:\.{OCTET_PATTERN}){{3}}(?!\.\d){END}"
)


@dataclass(frozen=True)
class SeededRandom:
    """Deterministic random values derived from a keyed ``seed`` that includes the attempt."""

    seed: Column
    attempt: Column

    def below(self, limit: Column | int, salt: Column | int) -> Column:
        """Return an integer in ``[0, limit)``. Each ``salt`` gives an independent draw."""
        digest = sha2(concat_ws(":", self.seed, lit(salt)), 256)
        return (conv(substring(digest, 1, 12), 16, 10).cast("long") % limit).cast("int")

    def choice(self, options: list[str], salt: Column | int) -> Column:
        """Return a random element of ``options``."""
        return get(
            nested_literal(options, "array<string>"), self.below(len(options), salt)
        )

    def growth(self) -> Column:
        """Return how many characters or syllables to add after repeated collisions."""
        return (self.attempt / ATTEMPTS_PER_LENGTH).cast("int")


@dataclass(frozen=True)
class EntityHandler:
    """Pseudonymization rules for one entity kind. Mentions that fail ``is_valid`` are unchanged."""

    identity: Callable[[Column], Column]
    invent: Callable[[Column, SeededRandom], Column]
    dress: Callable[[Column, Column], Column] = lambda surrogate, mention: surrogate
    is_valid: Callable[[Column], Column] = lambda identity: lit(True)


def interleave(gaps: Column, values: Column) -> Column:
    """Concatenate ``gaps[0]``, ``values[0]``, ``gaps[1]`` and so on into one string."""
    return array_join(
        zip_with(gaps, values, lambda gap, val: concat_ws("", gap, val)), ""
    )


def _map_characters(
    text: Column, replace: Callable[[Column, Column], Column]
) -> Column:
    return array_join(transform(split(text, ""), replace), "")


def _scramble(text: Column, dice: SeededRandom) -> Column:
    """Replace every letter and digit with a random one of the same script and case."""

    def replace(char: Column, index: Column) -> Column:
        alphabet = coalesce(
            *(
                when(
                    char.rlike(char_class),
                    "".join(map(chr, range(ord(low), ord(high) + 1))),
                )
                for char_class, (low, high) in ALPHABETS.items()
            )
        )
        replacement = substr(alphabet, dice.below(length(alphabet), index) + 1, lit(1))
        return coalesce(replacement, char)

    return _match_case(_map_characters(text, replace), text)


def _scramble_hex(text: Column, dice: SeededRandom) -> Column:
    def replace(char: Column, index: Column) -> Column:
        replacement = dice.choice(list(string.hexdigits[:16]), index)
        return when(char.rlike(r"\p{XDigit}"), replacement).otherwise(char)

    return _map_characters(text, replace)


def _random_digits(count: Column, dice: SeededRandom) -> Column:
    indices = sequence(lit(1), count)
    return array_join(
        transform(indices, lambda i: dice.below(10, i).cast("string")), ""
    )


def _match_case(surrogate: Column, mention: Column) -> Column:
    """Uppercase the surrogate at each position where the mention is uppercase."""

    def copy_case(new: Column, old: Column) -> Column:
        return when(old.rlike(r"\p{Lu}"), upper(new)).otherwise(new)

    return array_join(zip_with(split(surrogate, ""), split(mention, ""), copy_case), "")


def _alphanumerics(mention: Column) -> Column:
    return regexp_replace(mention, "[^0-9A-Z]", "")


def _match_format(surrogate: Column, mention: Column) -> Column:
    """Replace the mention's trailing alphanumerics with the surrogate, preserving separators."""
    old = _alphanumerics(mention)
    new = concat(left(old, length(old) - length(surrogate)), surrogate)
    return interleave(split(mention, "[0-9A-Z]"), split(new, ""))


def _generate_email(address: Column, dice: SeededRandom) -> Column:
    """Generate an email address, preserving only the top-level domain."""
    tld = substring_index(address, ".", -1)
    prefix = left(address, length(address) - length(tld))
    return concat(_scramble(concat(repeat(lit("a"), dice.growth()), prefix), dice), tld)


def _national_number(mention: Column) -> Column:
    return right(
        _alphanumerics(regexp_replace(mention, r"^\+\d{1,3}(?=\D)", "")), lit(10)
    )


def _generate_phone(number: Column, dice: SeededRandom) -> Column:
    first_digit = when(number.startswith("0"), 0).otherwise(dice.below(8, 0) + 2)
    return concat(first_digit, _random_digits(length(number) - 1 + dice.growth(), dice))


def _luhn_remainder(number: Column) -> Column:
    def apply_weight(digit: Column, index: Column) -> Column:
        doubled = translate(digit, string.digits, "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).try_cast("int")

    weighted_digits = transform(split(reverse(number), ""), apply_weight)
    return aggregate(weighted_digits, lit(0), lambda acc, digit: acc + digit) % 10


def _generate_card(number: Column, dice: SeededRandom) -> Column:
    """Generate a Luhn-valid card number, preserving the first digit (the card network)."""
    body = concat(left(number, lit(1)), _random_digits(length(number) - 2, dice))
    return concat(body, (10 - _luhn_remainder(concat(body, lit("0")))) % 10)


def _iban_remainder(iban: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder, conv(char, 36, 10)).try_cast("int") % 97

    rotated = concat(substr(iban, lit(5)), left(iban, lit(4)))
    return aggregate(split(rotated, ""), lit(0), update_remainder)


def _generate_iban(iban: Column, dice: SeededRandom) -> Column:
    """Generate an IBAN with the same country code and valid check digits."""
    country = left(iban, lit(2))
    account = _scramble(substr(iban, lit(5)), dice)
    check_digits = 98 - _iban_remainder(concat(country, lit("00"), account))
    return format_string("%s%02d%s", country, check_digits, account)


def _generate_ssn(number: Column, dice: SeededRandom) -> Column:
    area, group, serial = (dice.below(limit, limit) + 1 for limit in (665, 99, 9999))
    return format_string("%03d%02d%04d", area, group, serial)


def _generate_ipv4(address: Column, dice: SeededRandom) -> Column:
    """Generate an IPv4 address, preserving each octet's digit count unless collisions persist."""

    def replace(octet: Column, index: Column) -> Column:
        return (
            when(dice.growth() > 0, dice.below(254, index) + 1)
            .when(length(octet) == 1, dice.below(9, index) + 1)
            .when(length(octet) == 2, dice.below(90, index) + 10)
            .otherwise(dice.below(155, index) + 100)
        ).cast("string")

    return array_join(transform(split(address, r"\."), replace), ".")


def _normalize_secret(secret: Column) -> Column:
    return when(secret.rlike(r"\A[0-9A-F-]+\z"), lower(secret)).otherwise(secret)


def _generate_secret(secret: Column, dice: SeededRandom) -> Column:
    prefix = regexp_extract(secret, f"^(?:{KEY_PREFIXES})", 0)
    body = concat(substr(secret, length(prefix) + 1), repeat(lit("0"), dice.growth()))
    is_hex = body.rlike(r"\A[0-9a-f-]+\z") & body.rlike("[a-f]")
    scrambled = when(is_hex, _scramble_hex(body, dice)).otherwise(_scramble(body, dice))
    return concat(prefix, scrambled)


def _format_secret(surrogate: Column, mention: Column) -> Column:
    return when(_normalize_secret(mention) == mention, surrogate).otherwise(
        upper(surrogate)
    )


def _generate_syllable_name(script: Script, kind: str, dice: SeededRandom) -> Column:
    """Generate a name from random syllables and a typical suffix. Later attempts add syllables."""
    syllables = [
        consonant + vowel for consonant in script.consonants for vowel in script.vowels
    ]
    indices = sequence(lit(1), greatest(ceil(dice.attempt / 12), lit(1)))
    stem = array_join(transform(indices, partial(dice.choice, syllables)), "")
    return concat(
        stem, dice.choice(script.endings.get(kind, script.endings[FAMILY]).split(), 0)
    )


def _generate_name(kind: str, name: Column, dice: SeededRandom) -> Column:
    """Pick a common name of the same kind and script, or use syllables if collisions persist."""
    surrogates = {}
    for script_name, script in SCRIPTS.items():
        common = dice.choice(script.common.get(kind, script.common[FAMILY]).split(), 0)
        use_common = dice.attempt < COMMON_NAME_ATTEMPTS
        surrogates[script_name] = when(use_common, common).otherwise(
            _generate_syllable_name(script, kind, dice)
        )
    by_script = (
        when(name.rlike(rf"^\p{{Is{key}}}"), expr) for key, expr in surrogates.items()
    )
    return coalesce(*by_script, _scramble(name, dice))


def _generate_street(address: Column, dice: SeededRandom) -> Column:
    """Generate an address, preserving the house number's length and letter and the street type."""
    number = regexp_extract(address, r"^\d+", 0)
    house_number = concat(
        dice.below(9, -1) + 1,
        substr(_random_digits(length(number), dice), lit(2)),
        regexp_extract(address, r"^\d+(\S*)", 1),
    )
    name = initcap(_generate_syllable_name(SCRIPTS["Latin"], FAMILY, dice))
    return concat_ws(" ", house_number, name, substring_index(address, " ", -1))


def _format_name(surrogate: Column, mention: Column) -> Column:
    return when(mention.rlike(r"\p{Ll}"), initcap(surrogate)).otherwise(
        upper(surrogate)
    )


# If several patterns match the same mention, the first determines its kind.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}_])[\p{L}\p{N}_][\p{L}\p{N}_.%+-]{0,255}+@"
    r"(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    "ipv4": IPV4_PATTERN,
    "ipv6": rf"{START}{HEXTET_PATTERN}:(?:(?:{HEXTET_PATTERN}:){{6}}|(?:{HEXTET_PATTERN}:){{1,5}}:(?:{HEXTET_PATTERN}:){{0,4}})"
    rf"{HEXTET_PATTERN}{END}",
    "iban": rf"{START}[A-Z]{{2}}\d\d(?: ?[0-9A-Z]{{4}}){{2,7}}(?: ?[0-9A-Z]{{1,3}})?{END}",
    "card": rf"{START}(?<!\d\.)(?={CARD_PREFIXES})\d{{4}}(?:\d{{9,15}}|(?:[ -]\d{{4}}){{3}}"
    rf"|[ -]\d{{6}}[ -]\d{{4,5}}){END}",
    "ssn": rf"{START}\d{{3}}-\d\d-\d{{4}}{END}",
    "phone": rf"{START}(?:(?:\+\d{{1,3}}[ .-]?)?(?:\(\d{{3}}\) ?|\d{{3}}[.-])\d{{3}}[ .-]\d{{4}}"
    rf"|\+[1-9](?:[ .-]?\(\d{{1,4}}\)|(?! {IPV4_PATTERN})[ .-]?\d){{7,14}}(?<=\d)){END}",
    "secret": rf"{START}(?=A[KS]IA|[\w-]{{0,64}}\d)(?:{KEY_PREFIXES})[0-9A-Za-z-]{{16,}}+",
    "street": rf"{START}[1-9]\d{{0,4}}+[A-Z]?(?: {NAME_WORD_PATTERN}){{1,3}}? (?:{STREET_TYPES}){WORD_END}",
}

# Secrets detectable only by their label. The mention includes the label, which is left unchanged.
SECRET_LABEL_PATTERN = rf"""(?i:{SECRET_KEYWORDS})["']? ?[:=] ?["']?"""
LABELLED_SECRET_PATTERN = (
    rf"{START}{SECRET_LABEL_PATTERN}(?=[\w+/-]{{0,64}}\d)[\w+/-]{{8,}}+"
)

ENTITY_HANDLERS = {
    "email": EntityHandler(lower, _generate_email, _match_case),
    "ipv4": EntityHandler(lower, _generate_ipv4),
    "ipv6": EntityHandler(lower, _scramble_hex, _match_case),
    "iban": EntityHandler(
        _alphanumerics, _generate_iban, _match_format, lambda x: _iban_remainder(x) == 1
    ),
    "card": EntityHandler(
        _alphanumerics, _generate_card, _match_format, lambda x: _luhn_remainder(x) == 0
    ),
    "ssn": EntityHandler(_alphanumerics, _generate_ssn, _match_format),
    "phone": EntityHandler(_national_number, _generate_phone, _match_format),
    "secret": EntityHandler(_normalize_secret, _generate_secret, _format_secret),
    "street": EntityHandler(lambda mention: mention, _generate_street),
    **{
        kind: EntityHandler(lower, partial(_generate_name, kind), _format_name)
        for kind in NAME_KINDS
    },
}
