"""Password strength estimation by minimum-cost segmentation into guessable patterns.

An attacker tries words, dates, repeats and keyboard walks before brute force (Wheeler, "zxcvbn:
Low-Budget Password Strength Estimation", 2016). Guess counts multiply across segments, so their
logarithms, in bits, add up, and finding the minimum-cost segmentation is a shortest-path problem.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Mapping
from itertools import chain, groupby
from math import log2
from typing import NamedTuple

MIN_PATTERN = 3
MAX_WORD = 20
MAX_PERIOD = 16
MAX_WALK = 26
# Per-match penalty for guessing which pattern type comes next.
PATTERN_BITS = 2.0

LEET_TRANSLATION = str.maketrans(
    string.ascii_uppercase + "@4310$57", string.ascii_lowercase + "aaeiosst"
)
LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# The rows of the English, German and French keyboards, and the alphabet as a single row.
KEYBOARD_LAYOUTS = (
    ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./"),
    ("1234567890ß", "qwertzuiopü+", "asdfghjklöä#", "yxcvbnm,.-"),
    ("1234567890", "azertyuiop", "qsdfghjklm", "wxcvbn,;:!"),
    (string.digits + string.ascii_lowercase,),
)
KEY_POSITIONS = [
    {
        key: (row, column)
        for row, keys in enumerate(layout)
        for column, key in enumerate(keys)
    }
    for layout in KEYBOARD_LAYOUTS
]
NEIGHBOUR_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}

_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19|20)[0-9]{2}"
_DATE_SEPARATOR = "[-./_]?"
# Date formats, each with the number of values that it covers.
DATE_FORMATS = [
    (re.compile(pattern), guesses)
    for pattern, guesses in (
        (_YEAR, 200),
        (f"{_YEAR}{_DATE_SEPARATOR}{_MONTH}{_DATE_SEPARATOR}{_DAY}", 200 * 366),
        (
            f"(?:{_DAY}{_DATE_SEPARATOR}{_MONTH}|{_MONTH}{_DATE_SEPARATOR}{_DAY}){_DATE_SEPARATOR}{_YEAR}",
            2 * 200 * 366,
        ),
        (
            f"(?:{_DAY}{_DATE_SEPARATOR}{_MONTH}|{_MONTH}{_DATE_SEPARATOR}{_DAY}){_DATE_SEPARATOR}[0-9]{{2}}",
            2 * 100 * 366,
        ),
    )
]


class Segment(NamedTuple):
    pattern: str
    start: int
    end: int
    bits: float


def find_min_cost_segmentation(value: str, ranks: Mapping[str, int]) -> list[Segment]:
    """Segment ``value`` using the fewest total bits. ``ranks`` maps words to 1-based ranks."""
    cost = [0.0] + [float("inf")] * len(value)
    backpointers: list[Segment | None] = [None] * (len(value) + 1)
    for segment in iter_candidate_segments(value, ranks):
        if cost[segment.start] + segment.bits < cost[segment.end]:
            cost[segment.end], backpointers[segment.end] = (
                cost[segment.start] + segment.bits,
                segment,
            )

    path, position = [], len(value)
    while position:
        path.append(backpointers[position])
        position = path[-1].start
    segments = []
    for pattern, run in groupby(reversed(path), lambda segment: segment.pattern):
        run = list(run)
        if pattern == "brute_force":
            run = [
                Segment(
                    pattern, run[0].start, run[-1].end, sum(part.bits for part in run)
                )
            ]
        segments += run
    return segments


def iter_candidate_segments(value: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    """Yield all candidate segments by start position. Their count is linear in ``len(value)``."""
    lowercase = value.translate(LOWER_CASE)
    normalized = value.translate(LEET_TRANSLATION)
    bits_per_char = log2(_alphabet_size(value))
    repeat_ends = [0] * (MAX_PERIOD + 1)
    for start in range(len(value)):
        yield Segment("brute_force", start, start + 1, bits_per_char)
        for pattern, end, bits in chain(
            _words(value, lowercase, normalized, start, ranks),
            _match_dates(value, start),
            _match_repeats(value, start, repeat_ends),
            _match_keyboard_walks(lowercase, start),
        ):
            yield Segment(pattern, start, end, bits + PATTERN_BITS)


def _alphabet_size(value: str) -> int:
    chars = set(value)
    alphabets = (string.ascii_lowercase, string.ascii_uppercase, string.digits)
    size = sum(len(alphabet) for alphabet in alphabets if chars.intersection(alphabet))
    return max(
        1, size + (len(string.punctuation) if chars.difference(*alphabets) else 0)
    )


def _words(
    value: str, lowercase: str, normalized: str, start: int, ranks: Mapping[str, int]
) -> Iterator[tuple[str, int, float]]:
    """Match dictionary words, scored by rank plus capitalization and leetspeak penalties."""
    for end in range(start + MIN_PATTERN, min(len(value), start + MAX_WORD) + 1):
        rank = ranks.get(normalized[start:end])
        if rank:
            token = value[start:end]
            case_bits = 1 if token.isupper() else sum(map(str.isupper, token))
            leet_bits = sum(
                a != b for a, b in zip(lowercase[start:end], normalized[start:end])
            )
            yield "disguised_word" if leet_bits else "word", end, log2(
                rank
            ) + case_bits + leet_bits


def _match_dates(value: str, start: int) -> Iterator[tuple[str, int, float]]:
    for pattern, guesses in DATE_FORMATS:
        if match := pattern.match(value, start):
            yield "date", match.end(), log2(guesses)


def _match_repeats(
    value: str, start: int, run_ends: list[int]
) -> Iterator[tuple[str, int, float]]:
    """Match repeats of the text just before ``start``, caching ``run_ends`` for each period."""
    for period in range(1, min(start, MAX_PERIOD) + 1):
        end = max(run_ends[period], start)
        while end < len(value) and value[end] == value[end - period]:
            end += 1
        run_ends[period] = end
        if num_repeats := (end - start) // period:
            yield "repeat", start + num_repeats * period, log2(
                period * (num_repeats + 1)
            )


def _match_keyboard_walks(
    lowercase: str, start: int
) -> Iterator[tuple[str, int, float]]:
    """Match keyboard walks, scored by starting key, length and one direction per straight run."""
    for positions in KEY_POSITIONS:
        prev_pos = positions.get(lowercase[start])
        direction = None
        num_runs = 0
        for length, key in enumerate(lowercase[start + 1 : start + MAX_WALK], 2):
            pos = positions.get(key)
            offset = prev_pos and pos and (pos[0] - prev_pos[0], pos[1] - prev_pos[1])
            if offset not in NEIGHBOUR_OFFSETS:
                break
            prev_pos, direction, num_runs = (
                pos,
                offset,
                num_runs + (offset != direction),
            )
            if length >= MIN_PATTERN:
                guesses = (
                    len(positions) * (length - 2) * len(NEIGHBOUR_OFFSETS) ** num_runs
                )
                yield "keyboard_walk", start + length, log2(guesses)
