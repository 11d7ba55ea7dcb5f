"""Reference data and patterns for detecting person names and generating realistic surrogates."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    exists,
    lit,
    lower,
    regexp_extract_all,
    struct,
    when,
)

from basketlens.llm.columns import nested_literal

FEMALE = "female_name"
MALE = "male_name"
FAMILY = "surname"
FEMALE_FAMILY = "female_surname"
NAME_KINDS = (FEMALE, MALE, FAMILY, FEMALE_FAMILY)


class Script(NamedTuple):
    """Space-separated names and suffixes by name kind, plus letters for synthetic syllables."""

    common: dict[str, str]
    endings: dict[str, str]
    consonants: str
    vowels: str


# Common given names, surnames and typical suffixes, keyed by Unicode script name.
SCRIPTS = {
    "Latin": Script(
        common={
            FEMALE: "alice amelia ana anna barbara camille carmen charlotte chloé claire elena "
            "elizabeth emily emma fatima hannah ingrid isabel jane jennifer jessica julia laura "
            "linda lucía maria maría marie mary olivia patricia priya sarah sofia sophie susan",
            MALE: "ahmed andrew antonio carlos charles daniel david diego edward françois george "
            "hans henry james javier jean john josé joseph juan jürgen klaus luis matthew michael "
            "miguel omar pablo paul peter pierre rahul richard robert thomas william",
            FAMILY: "baker becker bernard brown clark davis dubois fischer garcia hoffmann johnson "
            "lopez martin miller moreau novak rossi sanchez schmidt smith taylor weber wilson",
        },
        endings={
            FEMALE: "lina nette rissa",
            MALE: "bert mund rick",
            FAMILY: "berg field son ton",
        },
        consonants="bdfghklmnprstvz",
        vowels="aeiou",
    ),
    "Cyrillic": Script(
        common={
            FEMALE: "анна дарья екатерина елена ирина мария наталья ольга светлана татьяна",
            MALE: "александр алексей андрей владимир дмитрий иван михаил николай павел сергей",
            FAMILY: "волков козлов лебедев морозов новиков попов смирнов соколов",
            FEMALE_FAMILY: "волкова козлова лебедева морозова новикова попова смирнова соколова",
        },
        endings={
            FEMALE: "лина рина слава",
            MALE: "дим мир слав",
            FAMILY: "лев нов рин",
            FEMALE_FAMILY: "лева нова рина",
        },
        consonants="бвгдзклмнпрст",
        vowels="аеиоу",
    ),
    "Greek": Script(
        common={
            FEMALE: "άννα βασιλική γεωργία δήμητρα ελένη κατερίνα μαρία σοφία",
            MALE: "βασίλης γιάννης γιώργος δημήτρης κώστας νίκος πέτρος χρήστος",
            FAMILY: "βλάχος νικολαΐδης παπαδάκης παπαδόπουλος",
            FEMALE_FAMILY: "βλάχου νικολαΐδη παπαδάκη παπαδοπούλου",
        },
        endings={
            FEMALE: "λίνα ρίνη",
            MALE: "νίκος τέλης",
            FAMILY: "δάκης λίδης",
            FEMALE_FAMILY: "δάκη λίδου",
        },
        consonants="βγδζθκλμνπρστ",
        vowels="αειο",
    ),
}

# Honorifics that precede a name.
FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Madame|Mme|Mlle|Señora|Sra|Госпожа|Κυρία"
MALE_TITLES = "Mr|Sir|Herr|Monsieur|Señor|Sr|Господин|Κύριος"
TITLES = f"{FEMALE_TITLES}|{MALE_TITLES}|Dr|Prof"

# Stop words that are capitalised in headlines and must not match as a surname after a given name.
FUNCTION_WORDS = (
    "And|At|By|For|From|Has|In|Is|Of|On|The|To|Was|With|Das|Der|Die|Und|Et|La|Les|El"
)

FEMININE_SURNAME_PATTERN = r"(?:ова|ева|ёва|ина|ая|ου|η)\z"

WORD_START = r"(?<![\p{L}\p{N}])"
WORD_END = r"(?![\p{L}\p{N}])"
NAME_WORD_PATTERN = (
    rf"(?!(?:{TITLES}|{FUNCTION_WORDS}){WORD_END})(?:\p{{Lu}}['’])?\p{{Lu}}\p{{Ll}}{{1,30}}+"
    rf"(?:-?\p{{Lu}}\p{{Ll}}{{1,30}}+)?{WORD_END}"
)


def common_names(kind: str) -> list[str]:
    """Return the lowercase common names of the given kind across all scripts."""
    return [
        name
        for script in SCRIPTS.values()
        for name in script.common.get(kind, "").split()
    ]


def full_name_pattern() -> str:
    """Build a regex for a title plus 1-3 capitalised words, or a known given name plus 1-2."""
    given_names = "|".join(
        name.capitalize() for name in common_names(FEMALE) + common_names(MALE)
    )
    titled_name = rf"(?:{TITLES})\.?(?: {NAME_WORD_PATTERN}){{1,3}}"
    lookahead = r"(?=\p{Lu}\p{Ll}{1,15}+\.? \p{Lu})"
    return rf"{lookahead}{WORD_START}(?:{titled_name}|(?:{given_names})(?: {NAME_WORD_PATTERN}){{1,2}})"


def extract_name_words(full_names: Column) -> Column:
    """Extract the distinct words from an array of full names, excluding titles."""
    joined = array_join(full_names, "\n")
    return array_distinct(
        regexp_extract_all(joined, lit(WORD_START + NAME_WORD_PATTERN), 0)
    )


def extract_titled_given_names(full_names: Column) -> Column:
    """Extract given names between a title and a surname, as one array per title gender."""
    joined = array_join(full_names, "\n")
    return struct(
        *(
            regexp_extract_all(joined, lit(rf"(?m)^(?:{titles})\.? (\S+) "), 1).alias(
                kind
            )
            for kind, titles in {FEMALE: FEMALE_TITLES, MALE: MALE_TITLES}.items()
        )
    )


def classify_name(word: Column, titled_names: Column) -> Column:
    """Classify a word as a female or male given name (by lookup or title), else as a surname."""
    lower_word = lower(word)

    def is_common_name(kind: str) -> Column:
        return array_contains(
            nested_literal(common_names(kind), "array<string>"), lower_word
        )

    def follows_title(kind: str) -> Column:
        return exists(titled_names[kind], lambda name: lower(name) == lower_word)

    return (
        when(is_common_name(FEMALE), FEMALE)
        .when(is_common_name(MALE), MALE)
        .when(follows_title(FEMALE), FEMALE)
        .when(follows_title(MALE), MALE)
        .when(lower_word.rlike(FEMININE_SURNAME_PATTERN), FEMALE_FAMILY)
        .otherwise(FAMILY)
    )
