"""Detect leaked credentials and distinguish them from placeholders by estimated guessing cost.

Matches of the three fixed rules are always reported. Any other value in a credential context, such
as after ``pwd:`` or inside a URL, is scored by ``guess_cost``. Its dictionary is built from the
most frequent words in the corpus, so ordinary text in any of the corpus's languages scores low.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymark.llm.batches import blocks, sanitize_text
from tallymark.llm.guess_cost import MAX_WORD, MIN_PATTERN, find_min_cost_segmentation
from tallymark.llm.spans import Span, coverage_mask, with_spans

RULE_KINDS = ("assign", "access", "hex")
KINDS = (*RULE_KINDS, "credential", "weak_credential")

ASSIGNMENT = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
MIN_ASSIGNED_LENGTH = 8
KEY_FORMATS = {
    "access": re.compile("AKIA[A-Z0-9]{12,}"),
    "hex": re.compile("[0-9a-f]{32,}"),
}

# Contexts in which credentials appear, in syntax compatible with both re and RE2. Whichever group
# matches captures the value.
CONTEXT_PATTERN = "(?i:{})".format(
    "|".join(
        (
            r"(?:(?:pass(?:word|wd|phrase|code|wort)|(?:\b|_)pass|pwd|kennwort|mot de passe"
            r"|contraseña|secret|token|credentials?|(?:api|access|private|secret|auth)[ _-]?key)"
            r"""["']? *(?::=|=>|[:=]) *|pass(?:word|phrase) is:? |--password |\bbearer )"""
            r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']*[^\s"'.,;]))""",
            r"://[^\s/:@]+:([^\s/@]+)@",
        )
    )
)
CONTEXT_REGEX = re.compile(CONTEXT_PATTERN, re.ASCII)
# Placeholder values: variables, template fields, masks and function calls.
PLACEHOLDER_REGEX = re.compile(
    r"\$\{.*|\$[A-Z_]+|\{.*\}|\{\{.*|<.*>|\[.*\]\W*|%\w+%|[\w.]+[(\[](?:.*[)\]])?"
)
PREFILTER_PATTERN = "|".join(
    (
        CONTEXT_PATTERN,
        "(?i:passw|secret|token|api_?key)",
        *(key.pattern for key in KEY_FORMATS.values()),
    )
)

# Common password and placeholder words that an attacker would try first.
COMMON_PASSWORD_WORDS = """
    password secret admin test example changeme your here token key api none null true false
    default required hidden redacted welcome letmein login master dragon monkey iloveyou sunshine
    princess football baseball shadow hunter summer winter spring autumn hello root guest user
""".split()
HUMAN_CHOSEN_PATTERNS = {"date", "keyboard_walk", "disguised_word"}
WORD_COUNT_BYTES = 16 << 20


def rank_words(
    docs: DataFrame, max_words: int = 50_000, min_count: int = 3
) -> dict[str, int]:
    """Rank common password words first, then the ``max_words`` most frequent corpus words.

    Values in credential contexts are not counted, so a frequently leaked password does not end up
    in the dictionary. Ties are broken alphabetically.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"], WORD_COUNT_BYTES):
                scrubbed_texts = pc.replace_substring_regex(
                    batch["text"][block], CONTEXT_PATTERN, " "
                )
                tokens, counts = (
                    pc.ascii_split_whitespace(scrubbed_texts)
                    .flatten()
                    .value_counts()
                    .flatten()
                )
                words = pc.utf8_lower(pc.ascii_trim(tokens, string.punctuation))
                yield pa.record_batch({"word": words, "n": counts}).filter(
                    pc.utf8_is_alpha(words)
                )

    top_words_df = (
        docs.select(sanitize_text().alias("text"))
        .mapInArrow(count_words, "word string, n long")
        .filter(F.length("word").between(MIN_PATTERN, MAX_WORD))
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") >= min_count)
        .orderBy(F.desc("n"), "word")
        .limit(max_words)
    )
    words = dict.fromkeys(
        [*COMMON_PASSWORD_WORDS, *top_words_df.toArrow()["word"].to_pylist()]
    )
    return {word: rank for rank, word in enumerate(words, 1)}


def scan_secrets(
    docs: DataFrame, ranks: Mapping[str, int], min_bits: float = 40.0
) -> DataFrame:
    """Scan each full text for secrets and add the detected ``spans`` and the ``redacted`` text.

    The rules detect ``assign`` spans (key and value together), ``access`` keys and long ``hex``
    strings. A value they do not cover is a ``credential`` if its guessing cost is at least
    ``min_bits``, or otherwise a ``weak_credential`` if it contains a typical human-chosen pattern:
    a date, keyboard walk or leetspeak. A span's ``score`` is its value's guessing cost in bits;
    standalone keys have no score. ``ranks`` comes from ``rank_words``, which bounds its size.

    Rows are scanned independently, so duplicate rows get identical results and other columns may
    be null. A null or empty text has no spans and is left unchanged. Empty input gives empty
    output, and existing columns with the output names are overwritten.
    """
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(ranks)
    return with_spans(
        docs,
        lambda text: find_secrets(text, broadcast_ranks.value, min_bits),
        KINDS,
        PREFILTER_PATTERN,
    )


def find_secrets(text: str, ranks: Mapping[str, int], min_bits: float) -> list[Span]:
    def estimate_guess_cost(value: str) -> tuple[float, set[str]]:
        segments = find_min_cost_segmentation(value, ranks)
        return sum(segment.bits for segment in segments), {
            segment.pattern for segment in segments
        }

    spans = [
        Span("assign", *match.span(), estimate_guess_cost(match[1])[0])
        for match in ASSIGNMENT.finditer(text)
        if len(match[1]) >= MIN_ASSIGNED_LENGTH
    ]
    for kind, pattern in KEY_FORMATS.items():
        spans += [Span(kind, *match.span()) for match in pattern.finditer(text)]

    covered = coverage_mask(text, spans)
    for match in CONTEXT_REGEX.finditer(text):
        start, end = match.span(match.lastindex)
        if all(covered[start:end]) or PLACEHOLDER_REGEX.fullmatch(text, start, end):
            continue
        bits, patterns = estimate_guess_cost(text[start:end])
        if bits >= min_bits:
            spans.append(Span("credential", start, end, bits))
        elif patterns & HUMAN_CHOSEN_PATTERNS:
            spans.append(Span("weak_credential", start, end, bits))
    return spans
