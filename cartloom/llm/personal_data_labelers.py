"""Candidate span extraction and labeling functions for personal data (PII) detection."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

# Spans of these kinds that pass validation count as personal data regardless of labeler votes.
BASE_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@(?:([A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+))?")
# The lookbehinds allow only one match attempt per run of characters, which keeps the search linear.
_NUMERIC_PATTERNS = {
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
    "local_phone": re.compile(
        r"(?<![\w+.-])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}\b"
    ),
    "national_id": re.compile(r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])"),
    "iban": re.compile(
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
    ),
    "secret": re.compile(
        r"(?<![\w-])(?=[A-Za-z_-]*+\d)(?=[\d_-]*+[A-Za-z])[\w-]{12,}", re.ASCII
    ),
    "address": re.compile(r"\b\d{1,5}(?: [A-Z][a-z]+){2,4}\b"),
}
_CAPITAL = "[A-ZÀ-ÖØ-Þ]"
_SMALL = "[a-zß-öø-ÿ]"
_NAME = re.compile(rf"{_CAPITAL}(?<!\w.){_SMALL}++(?: {_CAPITAL}{_SMALL}++){{1,2}}\b")
_SPELLED_EMAIL = re.compile(
    r"(?<![\w.-])[\w.-]++ ?[\[(]at[\])] ?[\w-]+(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]+)+"
)
_DIGIT = re.compile("[0-9]")
_LETTERS = re.compile(r"[^\W\d_]+")
_CONTEXT_CHARACTERS, _CONTEXT_WORDS = 40, 3

# Gazetteers: common given names, family names, street types and words in non-person entity names.
_GIVEN_NAMES = frozenset(
    "alice ana anna carlos carmen daniel david elena emma hans james jane jean john jose josé juan "
    "julia laura linda luis maria maría marie mary michael paul peter pierre robert sarah sophie "
    "thomas william".split()
)
_FAMILY_NAMES = frozenset(
    "bernard brown davis dubois fischer garcia garcía johnson jones lopez lópez martin martinez "
    "miller müller rodriguez schmidt schneider silva smith taylor weber williams wilson".split()
)
_STREET_TYPES = frozenset(
    "ave avenue boulevard drive lane rd road square st street way".split()
)
_NON_PERSONAL_WORDS = frozenset(
    "city commons company foundation general inc institute licence license new public software "
    "states united university version".split()
)
# Card number prefixes of major issuers and API key prefixes of widely used services.
_KNOWN_PREFIXES = {
    "card": ("34", "37", "4", "51", "52", "53", "54", "55", "6011"),
    "secret": ("AIza", "AKIA", "ghp_", "glpat-", "sk-", "sk_live_", "xox"),
}
_EMAIL_SUFFIXES = (".com", ".de", ".edu", ".es", ".fr", ".gov", ".net", ".org", ".uk")

# Context cues: words that closely precede each kind of personal data, or common false positives.
_EMAIL_CUES = frozenset("contact email mail mailto write".split())
_PHONE_CUES = frozenset("call fax mobile phone tel telefon téléphone teléfono".split())
_CUES_BY_KIND = {
    "email": _EMAIL_CUES,
    "spelled_email": _EMAIL_CUES,
    "ip": frozenset("address client host ip login".split()),
    "card": frozenset("amex card carte credit karte mastercard tarjeta visa".split()),
    "phone": _PHONE_CUES,
    "local_phone": _PHONE_CUES,
    "national_id": frozenset("security social ssn taxpayer".split()),
    "iban": frozenset("account bank iban transfer".split()),
    "secret": frozenset("apikey bearer key passwd password pwd secret token".split()),
    "address": frozenset("address deliver live lives ship".split()),
    "name": frozenset(
        "dear dr frau herr madame monsieur mr mrs ms name señor señora".split()
    ),
}
_NON_PERSONAL_CUES = frozenset(
    "build checksum commit invoice isbn order release sku version".split()
)


class Candidate(NamedTuple):
    """A candidate span: its code point offsets, text and lowercase context words on either side."""

    kind: str
    start: int
    end: int
    text: str
    before: list[str]
    after: list[str]

    def words(self) -> list[str]:
        return _LETTERS.findall(self.text.lower())

    def is_base(self) -> bool:
        return self.kind in BASE_KINDS and self.passes_checks()

    def passes_checks(self) -> bool:
        return _vote_on_format(self) >= 0 and _vote_on_checksum(self) >= 0

    def votes(self) -> list[int]:
        """Return each labeler's vote: 1 for personal data, -1 against, or 0 to abstain."""
        return [int(labeler(self)) for labeler in LABELERS.values()]


def find_candidates(text: str) -> Iterator[Candidate]:
    """Yield the leftmost non-overlapping matches of each kind."""
    for kind, start, end in _iter_matches(text):
        before = _LETTERS.findall(
            text[max(start - _CONTEXT_CHARACTERS, 0) : start].lower()
        )
        after = _LETTERS.findall(text[end : end + _CONTEXT_CHARACTERS].lower())
        yield Candidate(
            kind, start, end, text[start:end], before[-_CONTEXT_WORDS:], after[:1]
        )


def _iter_matches(text: str) -> Iterator[tuple[str, int, int]]:
    # Anchoring on each "@" finds the same matches as a full email regex, but in linear time.
    min_start = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        min_start = domain.start() + 1
        if domain[1] and start < domain.start():
            min_start = domain.end()
            yield "email", start, domain.end()

    line_end = 0
    while digit := _DIGIT.search(text, line_end):
        line_start = text.rfind("\n", line_end, digit.start()) + 1
        line_end = text.find("\n", digit.start()) % (len(text) + 1)
        for kind, pattern in _NUMERIC_PATTERNS.items():
            yield from (
                (kind, *match.span())
                for match in pattern.finditer(text, line_start, line_end)
            )

    if "[at]" in text or "(at)" in text:
        yield from (
            ("spelled_email", *match.span()) for match in _SPELLED_EMAIL.finditer(text)
        )
    for name in _NAME.finditer(text):
        first_word = name[0].partition(" ")[0]
        title_length = (
            len(first_word) + 1 if first_word.lower() in _CUES_BY_KIND["name"] else 0
        )
        yield "name", name.start() + title_length, name.end()


def _vote(is_personal: bool) -> int:
    return 1 if is_personal else -1


def _vote_on_format(span: Candidate) -> int:
    match span.kind:
        case "email" | "spelled_email" | "local_phone":
            return 1
        case "ip":
            octets = [octet.lstrip("0").zfill(3) for octet in span.text.split(".")]
            return _vote(all(len(octet) == 3 and octet <= "255" for octet in octets))
        case "card":
            return 0 if 12 <= len(_DIGIT.findall(span.text)) <= 19 else -1
        case "phone":
            return _vote(9 <= len(_DIGIT.findall(span.text)) <= 15)
        case "national_id":
            return _vote(not re.search(r"^(000|666|9)|-00-|0000$", span.text))
    return 0


def _vote_on_checksum(span: Candidate) -> int:
    if span.kind == "card" and _vote_on_format(span) >= 0:
        digits = [int(digit) for digit in reversed(_DIGIT.findall(span.text))]
        doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
        return _vote((sum(digits[::2]) + sum(doubled)) % 10 == 0)
    if span.kind == "iban":
        iban = span.text.replace(" ", "")
        return _vote(
            int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
        )
    return 0


def _has_known_prefix(span: Candidate) -> bool:
    if span.kind == "name":
        return not _GIVEN_NAMES.isdisjoint(span.words()[:2])
    prefixes = _KNOWN_PREFIXES.get(span.kind, ())
    return span.text.startswith(prefixes) and _vote_on_format(span) >= 0


def _has_known_suffix(span: Candidate) -> bool:
    if span.kind in ("name", "address"):
        return span.words()[-1] in (
            _FAMILY_NAMES if span.kind == "name" else _STREET_TYPES
        )
    return span.kind == "email" and span.text.lower().endswith(_EMAIL_SUFFIXES)


def _vote_on_non_personal_word(span: Candidate) -> int:
    return -(
        span.kind in ("name", "address")
        and not _NON_PERSONAL_WORDS.isdisjoint(span.words())
    )


def _has_personal_cue(span: Candidate) -> bool:
    return not _CUES_BY_KIND[span.kind].isdisjoint(
        span.before[-2 if span.kind == "name" else 0 :]
    )


def _vote_on_non_personal_cue(span: Candidate) -> int:
    return -(not _NON_PERSONAL_CUES.isdisjoint(span.before[-2:]))


LABELERS = {
    "regex_form": _vote_on_format,
    "regex_checksum": _vote_on_checksum,
    "gazetteer_start": _has_known_prefix,
    "gazetteer_ending": _has_known_suffix,
    "gazetteer_thing": _vote_on_non_personal_word,
    "context_personal": _has_personal_cue,
    "context_harmless": _vote_on_non_personal_cue,
}
