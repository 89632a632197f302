"""Normalization and tokenization of place names and free text."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    translate,
    trim,
    when,
)

# ASCII transliterations for letters that have no accent to strip.
ASCII_TRANSLITERATIONS = {
    "ß": "ss",
    "æ": "ae",
    "œ": "oe",
    "ø": "o",
    "ł": "l",
    "ẞ": "SS",
    "Æ": "AE",
    "Œ": "OE",
    "Ø": "O",
    "Ł": "L",
}

# Latin-1 through Letterlike Symbols, which covers all characters that decompose to a Latin letter.
_LATIN_CODE_POINTS = range(0xC0, 0x2150)


def unaccent(text: Column) -> Column:
    """Strip precomposed and combining accents from Latin letters, preserving case."""
    single_char_map = {
        char: repl
        for char, repl in _build_ascii_folding_map().items()
        if len(repl) == 1
    }
    multi_char_map = {
        char: repl for char, repl in _build_ascii_folding_map().items() if len(repl) > 1
    }
    expanded = text
    for char, repl in multi_char_map.items():
        expanded = replace(expanded, lit(char), lit(repl))
    folded = when(text.rlike(f"[{''.join(multi_char_map)}]"), expanded).otherwise(text)
    folded = translate(
        folded, "".join(single_char_map), "".join(single_char_map.values())
    )
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, text).otherwise(regexp_replace(folded, r"\p{M}+", ""))


def normalize_text(text: Column) -> Column:
    """Normalize text to lowercase ASCII alphanumeric tokens separated by single spaces."""
    return trim(regexp_replace(lower(unaccent(text)), "[^a-z0-9]+", " "))


def words(text: Column) -> Column:
    """Tokenize text into normalized words, in order. Returns an empty array if there are none."""
    return regexp_extract_all(lower(unaccent(text)), lit("[a-z0-9]+"), 0)


@cache
def _build_ascii_folding_map() -> dict[str, str]:
    """Map non-ASCII Latin letters to the ASCII form of their NFD base letter."""
    folding_map = {}
    for char in map(chr, _LATIN_CODE_POINTS):
        base = unicodedata.normalize("NFD", char)[0]
        repl = ASCII_TRANSLITERATIONS.get(base, base)
        if repl.isascii() and repl.isalpha():
            folding_map[char] = repl
    return folding_map
