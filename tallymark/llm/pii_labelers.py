"""PII candidate span extraction and labelling functions for weak supervision.

A labeler votes 1 (PII), -1 (not PII) or 0 (abstain). Labelers may be noisy; ``pii`` estimates the
reliability of each.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

from tallymark.llm.spans import Span, coverage_mask

RULE_KINDS = ("email", "ip", "card", "phone")
EMAIL_LOCAL_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
NUMBER_RULES = {
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

_CAPITALIZED_WORD = "[A-ZÀ-Þ][a-zß-ÿ]+"
# Permissive patterns for PII that no rule covers, in syntax compatible with both re and RE2.
SHAPES = {
    "national_id": r"[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}",
    "local_phone": r"\(?[0-9]{2,5}\)?[ ./-][0-9]{3,4}[ .-]?[0-9]{3,4}",
    "bank_account": r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?",
    "birth_date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}",
    "address": rf"[0-9]{{1,5}}(?: {_CAPITALIZED_WORD}){{2,4}}",
    "name": f"{_CAPITALIZED_WORD} {_CAPITALIZED_WORD}",
}
CANDIDATE_PATTERNS = {
    kind: re.compile(rf"(?<!\w)(?=({shape})(?!\w))") for kind, shape in SHAPES.items()
}
KINDS = (*RULE_KINDS, *SHAPES)
PREFILTER_PATTERN = f"[0-9@]|{SHAPES['name']}"
# Every shape except "name" has a digit within its first three characters.
DIGIT_RUN = re.compile("[0-9]+")
CAPITAL_PAIR = re.compile(rf"{_CAPITALIZED_WORD}(?= [A-ZÀ-Þ])")

STRICT_FORMATS = {
    "national_id": re.compile(r"(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}"),
    "local_phone": re.compile(
        r"\([2-9]\d{2}\) \d{3}-\d{4}|[2-9]\d{2}([.-])\d{3}\1\d{4}"
    ),
}
TOKEN = re.compile(r"[^\W_]+")
CONTEXT_CHARACTERS = 48
CONTEXT_WORDS = 3

# Gazetteers: frequent English, German, French and Spanish entries of each kind.
GIVEN_NAMES = frozenset(
    """james john robert michael william david richard thomas daniel paul mark peter mary patricia
    jennifer linda elizabeth susan sarah emma anna laura jane alice hans klaus jürgen stefan ursula
    sabine jean pierre michel françois marie sophie camille josé juan carlos luis maría maria
    carmen lucía""".split()
)
LAST_WORDS = {
    "name": frozenset(
        """smith johnson williams brown jones miller davis wilson taylor moore doe müller schmidt
        schneider fischer weber meyer wagner martin bernard dubois durand moreau garcía garcia
        rodríguez gonzález fernández lópez martínez""".split()
    ),
    "address": frozenset(
        "street st road rd avenue ave lane drive boulevard blvd court way place square".split()
    ),
}
NON_PII_WORDS = frozenset(
    """the this that of and in dear hello contact call mr mrs ms dr herr frau inc ltd gmbh company
    university institute foundation license public general version software chapter section new
    north south east west united city noreply info support sales""".split()
)
# Context keywords that indicate each kind of PII, followed by those that indicate non-PII.
CUES = {
    "email": {"email", "mail", "contact", "write", "courriel", "correo"},
    "ip": {"ip", "client", "visitor", "login"},
    "card": {"card", "visa", "mastercard", "kreditkarte", "carte", "tarjeta"},
    "phone": {
        "phone",
        "call",
        "tel",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    },
    "national_id": {"ssn", "security", "passport", "taxpayer", "ausweis", "dni"},
    "bank_account": {"iban", "account", "konto", "compte", "cuenta"},
    "birth_date": {
        "born",
        "birth",
        "birthday",
        "dob",
        "geboren",
        "naissance",
        "nacimiento",
    },
    "address": {"address", "lives", "ship", "deliver", "adresse", "dirección"},
    "name": {
        "mr",
        "mrs",
        "ms",
        "dr",
        "dear",
        "name",
        "signed",
        "herr",
        "frau",
        "madame",
        "señor",
    },
}
CUES["local_phone"] = CUES["phone"]
NON_PII_CUES = frozenset(
    "version release released build order invoice isbn sku part serial published licensed".split()
)


class Candidate(NamedTuple):
    """A span with its text and the lowercase tokens inside, before and after it."""

    span: Span
    value: str
    words: list[str]
    before: list[str]
    after: list[str]


def candidates(text: str) -> Iterator[Candidate]:
    """Yield a candidate for each rule match and each shape match that overlaps no rule match."""
    rule_spans = list(find_rule_spans(text))
    covered = coverage_mask(text, rule_spans)
    shape_spans = [
        span
        for span in _find_shape_spans(text)
        if not any(covered[span.start : span.end])
    ]
    for span in (*rule_spans, *shape_spans):
        value = text[span.start : span.end]
        before = TOKEN.findall(
            text[max(0, span.start - CONTEXT_CHARACTERS) : span.start].lower()
        )
        after = TOKEN.findall(text[span.end : span.end + CONTEXT_CHARACTERS].lower())
        words = TOKEN.findall(value.lower())
        yield Candidate(
            span, value, words, before[-CONTEXT_WORDS:], after[:CONTEXT_WORDS]
        )


def find_rule_spans(text: str) -> Iterator[Span]:
    """Yield each rule's leftmost non-overlapping matches that pass validation, in linear time."""
    min_start = 0
    for domain_match in EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain_match.start()].rstrip(EMAIL_LOCAL_CHARACTERS)
        )
        if start < domain_match.start():
            yield Span("email", start, domain_match.end())
        min_start = (
            domain_match.end() if start < domain_match.start() else domain_match.start()
        )
    for kind, pattern in NUMBER_RULES.items():
        for match in pattern.finditer(text):
            if _is_valid_match(kind, match[0]):
                yield Span(kind, *match.span())


def _is_valid_match(kind: str, value: str) -> bool:
    if kind == "ip":
        octets = [octet.lstrip("0").zfill(3) for octet in value.split(".")]
        return all(len(octet) == 3 and octet <= "255" for octet in octets)
    digits = [int(character) for character in value if character.isdigit()]
    if kind == "phone":
        return 9 <= len(digits) <= 15
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _find_shape_spans(text: str) -> Iterator[Span]:
    """Match shapes only at possible start offsets, which is much faster than a scan per shape."""
    name_starts = [match.start() for match in CAPITAL_PAIR.finditer(text)]
    numeric_starts = sorted(
        {
            max(0, match.start() - offset)
            for match in DIGIT_RUN.finditer(text)
            for offset in range(3)
        }
    )
    for kind, pattern in CANDIDATE_PATTERNS.items():
        last_end = None
        for start in name_starts if kind == "name" else numeric_starts:
            if (match := pattern.match(text, start)) and match.end(1) != last_end:
                last_end = match.end(1)
                yield Span(kind, start, last_end)


def strict_format(candidate: Candidate) -> int:
    pattern = STRICT_FORMATS.get(candidate.span.kind)
    is_rule_match = candidate.span.kind in RULE_KINDS
    return int(is_rule_match or bool(pattern and pattern.fullmatch(candidate.value)))


def check_digits(candidate: Candidate) -> int:
    if candidate.span.kind != "bank_account":
        return int(candidate.span.kind == "card")
    iban = candidate.value.replace(" ", "")
    numeric_iban = int(
        "".join(str(int(character, 36)) for character in iban[4:] + iban[:4])
    )
    return 1 if numeric_iban % 97 == 1 else -1


def filler_pattern(candidate: Candidate) -> int:
    is_repeated_word = len(candidate.words) > 1 and len(set(candidate.words)) == 1
    return -int(is_repeated_word or len(set("".join(candidate.words))) == 1)


def given_name_gazetteer(candidate: Candidate) -> int:
    return int(bool(GIVEN_NAMES.intersection(candidate.words[:1])))


def last_word_gazetteer(candidate: Candidate) -> int:
    gazetteer = LAST_WORDS.get(candidate.span.kind, frozenset())
    return int(bool(gazetteer.intersection(candidate.words[-1:])))


def public_word_gazetteer(candidate: Candidate) -> int:
    return -int(bool(NON_PII_WORDS.intersection(candidate.words)))


def personal_context(candidate: Candidate) -> int:
    context_words = (
        candidate.before[-1:] if candidate.span.kind == "name" else candidate.before
    )
    return int(bool(CUES[candidate.span.kind].intersection(context_words)))


def impersonal_context(candidate: Candidate) -> int:
    return -int(bool(NON_PII_CUES.intersection(candidate.before)))


LABELERS = (
    strict_format,
    check_digits,
    filler_pattern,
    given_name_gazetteer,
    last_word_gazetteer,
    public_word_gazetteer,
    personal_context,
    impersonal_context,
)
