"""Rule-based quality filtering: a table of thresholds, compiled into one projection.

The projection is made of built-in functions, so it needs neither Python nor a shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    rtrim,
    shiftleft,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from cartloom.llm.frames import WORD_PATTERN, let, text_or_empty, with_struct_fields

# The commonest function words of English, French, German and Spanish.
STOP_WORDS = tuple("""
    a and are as at be by for from have in is it not of on that the this to was with
    au avec dans de des du en est et la le les par pas pour que qui sur un une
    als auf das dem den der die ein eine für im ist mit nicht sich und von zu
    al con del el es las lo los no para por se su una y
    """.split())

_SYMBOLS = "#*$%&|<>"
_REPEAT_WINDOW = 8
_POSITION_MASK = (1 << 32) - 1


@dataclass(frozen=True)
class QualityRule:
    """A text fails if its ``measure``, for each ``per`` if given, is outside the inclusive bounds.

    The rule passes texts of fewer than ``from_words``, and those whose ``per`` is zero.
    """

    name: str
    measure: str
    per: str | None = None
    least: float | None = None
    most: float | None = None
    from_words: int = 0

    def is_broken(self) -> Column:
        value = try_divide(self.measure, self.per) if self.per else col(self.measure)
        outside = (value < lit(self.least)) | (value > lit(self.most))
        return coalesce(outside, lit(False)) & (col("n_words") >= self.from_words)


BASE_RULES = (
    QualityRule("too_short", "n_words", least=20),
    QualityRule("repeated_phrases", "n_repeat_words", per="n_words", most=0.3),
)
DEFAULT_RULES = (
    *BASE_RULES,
    QualityRule("odd_word_length", "word_chars", per="n_words", least=2, most=15),
    QualityRule("many_symbols", "n_symbols", per="n_words", most=0.25),
    QualityRule("many_exclamations", "n_exclamations", per="n_words", most=0.5),
    QualityRule("mostly_capitals", "n_capitals", per="word_chars", most=0.5),
    QualityRule(
        "few_stop_words", "n_stop_words", per="n_words", least=0.03, from_words=50
    ),
    QualityRule("stuttering", "n_stutters", per="n_words", most=0.4),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", most=0.6),
    QualityRule("mostly_bullets", "n_bullet_lines", per="n_lines", most=0.9),
    QualityRule("cut_off_lines", "n_ellipsis_lines", per="n_lines", most=0.5),
)


def apply_quality_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add the measures below, the names of the ``failed_rules``, and ``kept`` if there are none.

    Each row is judged alone, so repeated rows agree. A null or blank text measures 0 throughout.

    - ``n_words``, ``word_chars``: runs of anything but ASCII white space, and their code points
    - ``n_symbols``, ``n_exclamations``, ``n_capitals``: characters of ``#*$%&|<>``, ``!`` and A-Z
    - ``n_stop_words``: words that are ``stop_words``, as given or capitalized
    - ``n_stutters``: words that equal the word before them
    - ``n_repeat_words``: words in any run of eight that the text has twice or more
    - ``n_lines``: lines with a word; of those, ``n_dup_lines`` equal an earlier one,
      ``n_bullet_lines`` start with a bullet and ``n_ellipsis_lines`` end in an ellipsis
    """
    parts = _split_text(text_or_empty())
    spellings = [*stop_words, *(word.capitalize() for word in stop_words)]

    def measures(words: Column, lines: Column, marks: Column) -> dict[str, Column]:
        def n_lines_like(pattern: str) -> Column:
            return size(F.filter(lines, lambda line: line.rlike(pattern)))

        def is_cut_off(line: Column) -> Column:
            return let(
                rtrim(line, lit(" \t\r")), lambda s: s.endswith("...") | s.endswith("…")
            )

        return {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(marks, lit(f"[{_SYMBOLS}]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_exclamations": regexp_count(marks, lit("!")),
            "n_capitals": regexp_count(marks, lit("[A-Z]")),
            "n_stop_words": size(F.filter(words, lambda word: word.isin(spellings))),
            "n_stutters": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
            "n_lines": size(lines),
            "n_bullet_lines": n_lines_like(r"\A\s*[-*•‣◦]\s"),
            "n_ellipsis_lines": size(F.filter(lines, is_cut_off)),
        }

    def record(split: Column) -> Column:
        values = measures(*(split[name] for name in parts))
        return struct(
            *(value.cast("bigint").alias(name) for name, value in values.items())
        )

    split = struct(*(part.alias(name) for name, part in parts.items()))
    measured = with_struct_fields(documents, let(split, record), measures(**parts))

    verdicts = array(*(when(rule.is_broken(), rule.name) for rule in rules))
    failed = array_compact(verdicts.cast("array<string>"))
    return measured.withColumns({"failed_rules": failed, "kept": size(failed) == 0})


def _split_text(text: Column) -> dict[str, Column]:
    """All that the measures look at: words, lines with a word, and the characters that count."""
    marks = regexp_extract_all(text, lit(f"[{_SYMBOLS}!{ascii_uppercase}]+"), 0)
    return {
        "words": regexp_extract_all(text, lit(WORD_PATTERN), 0),
        "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        "marks": concat_ws("", marks),
    }


def _count_repeated_words(words: Column) -> Column:
    """Hashes rule out nearly all windows; those whose hash recurs are compared word for word."""

    def spelled_out(start: Column) -> Column:
        window = concat_ws(" ", F.slice(words, start + 1, _REPEAT_WINDOW))
        return struct(window.alias("words"), start.alias("start"))

    suspects = transform(
        let(_hash_windows(words), _find_candidate_repeat_positions), spelled_out
    )
    repeats = _filter_repeated_items(suspects, lambda window: window["words"])
    n_covered = let(sort_array(repeats["start"]), _count_covered_words)
    return when(size(words) > _REPEAT_WINDOW, n_covered).otherwise(0)


def _hash_windows(words: Column, width: int = _REPEAT_WINDOW) -> Column:
    """A hash of each run of ``width`` words, a power of two, from the hashes of its halves."""
    if width == 1:
        return transform(words, lambda word: xxhash64(word))
    half = width // 2

    def joined(hashes: Column) -> Column:
        halves = (
            F.slice(hashes, first, size(hashes) - half) for first in (1, half + 1)
        )
        return zip_with(
            *halves, lambda left, right: shiftleft(left, half).bitwiseXOR(right)
        )

    return let(_hash_windows(words, half), joined)


def _find_candidate_repeat_positions(hashes: Column) -> Column:
    """A hash's upper half and its place make one number, which sorts much faster than a struct."""
    packed = transform(
        hashes, lambda hashed, place: hashed.bitwiseAND(~_POSITION_MASK) + place
    )
    recurring = _filter_repeated_items(
        packed, lambda number: number.bitwiseAND(~_POSITION_MASK)
    )
    places = transform(
        recurring, lambda number: number.bitwiseAND(_POSITION_MASK).cast("int")
    )
    return when(size(array_distinct(hashes)) < size(hashes), places).otherwise(array())


def _filter_repeated_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """The ``items`` that share their ``key``, by which they must sort, with another."""

    def with_equal_neighbour(ordered: Column) -> Column:
        def has_one(item: Column, index: Column) -> Column:
            before, after = (key(get(ordered, index + step)) for step in (-1, 1))
            return (key(item) == before) | (key(item) == after)

        return F.filter(ordered, has_one)

    return let(sort_array(items), with_equal_neighbour)


def _count_covered_words(starts: Column) -> Column:
    def n_new_words(start: Column, index: Column) -> Column:
        return F.least(start - get(starts, index - 1), lit(_REPEAT_WINDOW))

    return aggregate(transform(starts, n_new_words), lit(0), lambda total, n: total + n)
