"""Name normalization functions that map spelling variants of a name to the same matching key."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    lower,
    regexp_replace,
    sort_array,
    split,
    translate,
    trim,
)

#: Maps Latin letters with diacritics to their base letters. Covers decomposable letters and those with a stroke.
_BASE_LETTERS = {
    letter: parts[0]
    for letter in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])
    if letter.islower() and len(parts := unicodedata.normalize("NFD", letter)) > 1
} | {"đ": "d", "ħ": "h", "ı": "i", "ł": "l", "ø": "o"}


def normalize_company_name(company: Column | str) -> Column:
    """Lowercase a company name and remove spaces, dots and double quotes. Accents are preserved."""
    return translate(lower(company), ' ."', "")


def strip_accents(text: Column | str) -> Column:
    """Lowercase text and remove diacritics from Latin letters: ``Zoë Ørsted`` becomes ``zoe orsted``."""
    accented, unaccented = zip(*_BASE_LETTERS.items())
    return translate(
        regexp_replace(lower(text), r"[\u0300-\u036F]", ""),
        "".join(accented),
        "".join(unaccented),
    )


def normalize_person_name(name: Column | str) -> Column:
    """Normalize a person's name to lowercase tokens with the given name first.

    Accents, dots and quoted nicknames are removed: ``Vos, J.`` becomes ``j vos``.
    """
    without_nickname = regexp_replace(strip_accents(name), r'(?<=\s)"[^"]*"', "")
    given_name_first = regexp_replace(without_nickname, r"\A([^,]+),([^,]+)\z", "$2 $1")
    return trim(regexp_replace(given_name_first, r'(?U)[\s.,"]+', " "))


def sort_name_tokens(normalized_name: Column | str) -> Column:
    """Sort the tokens of a normalized name so that ``smit bert`` and ``bert smit`` match."""
    return array_join(sort_array(split(normalized_name, " ")), " ")


def abbreviate_given_name(normalized_name: Column | str) -> Column:
    """Abbreviate the given name in a normalized name to its initial: ``jan de vos`` becomes ``j de vos``."""
    return regexp_replace(normalized_name, r"\A(\S)\S* ", "$1 ")
