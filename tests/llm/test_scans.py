"""Test PII and secret detection. All names, numbers and credentials here are synthetic."""

from __future__ import annotations

import functools
import hashlib
import random
import re

import numpy as np
import pytest

from tallymark.llm import pii, queries, secret_scan
from tallymark.llm.guess_cost import find_min_cost_segmentation, iter_candidate_segments
from tests.llm.corpus import (
    with_conflicting_columns,
    documents,
    generate_prose,
    write_corpus,
)
from tests.support import collect_by_key, values

RANKS = {word: rank for rank, word in enumerate(secret_scan.COMMON_PASSWORD_WORDS, 1)}


def _digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


def _is_card(match: re.Match) -> bool:
    luhn_digits = "".join(
        str(int(digit) << n % 2) for n, digit in enumerate(_digits(match)[::-1])
    )
    return 12 <= len(_digits(match)) <= 19 and sum(map(int, luhn_digits)) % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", _is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 9 <= len(_digits(match)) <= 15),
}
REFERENCE_SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 32),
}
PII_PARTS = [*"@.-_+( )aé😀\n٣", "b.c", "@d.e", "+1"]
PII_PARTS += ["0", ".25", ".256", "1.2.3", "0042", "4242 4242"]
SECRET_PARTS = [*"=: \"'xé😀\n", "ToKen", "toKen=", "api_key=", "passwd:"]
SECRET_PARTS += ["AKIA", "Z9Z9Z9", "0af" * 5]


@pytest.mark.parametrize(
    ("query", "rules", "parts"),
    [
        (queries.personal_data_spans, REFERENCE_PII_RULES, PII_PARTS),
        (queries.secret_spans, REFERENCE_SECRET_RULES, SECRET_PARTS),
    ],
)
def test_rule_spans_match_reference_regexes(spark, tmp_path, query, rules, parts):
    rng = random.Random(1)
    texts = [
        None,
        "",
        *("".join(rng.choices(parts, k=rng.randint(1, 90))) for _ in range(3000)),
    ]
    report = query(spark, write_corpus(tmp_path, enumerate(texts)))
    rows = {row.doc_id: row for row in report.collect()}
    for doc_id, text in enumerate(texts):
        spans = sorted(
            (match.start(), order, kind, match.end())
            for order, (kind, (pattern, is_valid)) in enumerate(rules.items())
            for match in filter(is_valid, re.finditer(pattern, text or ""))
        )
        expected, row = [
            f"{kind}:{start}:{end}" for start, _, kind, end in spans
        ], rows[doc_id]
        assert [
            span for span in row.spans.split(",") if span.split(":")[0] in rules
        ] == expected
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == [span[2] for span in spans].count(kind)
            for kind in rules
        )
    assert all(sum(row[f"n_{kind}"] for row in rows.values()) > 3 for kind in rules)


def test_reliabilities_are_estimated_from_unlabeled_votes():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.97, 0.85, 0.7, 0.6])
    true_labels = rng.choice([-1, 1], (40_000, 1))
    votes = np.where(rng.random((40_000, 4)) < reliabilities, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    estimates = pii.estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert estimates == pytest.approx(reliabilities, abs=0.02)


def test_span_classifier_detects_pii_without_false_positives(spark):
    expected = {
        "Dear Mary Smith, hello.": "Dear [NAME], hello.",
        "We met Mr Orlo Miller there.": "We met Mr [NAME] there.",
        "Her SSN is 219-09-9999.": "Her SSN is [NATIONAL_ID].",
        "Please call (202) 555-0143 now.": "Please call [LOCAL_PHONE] now.",
        "He was born 1984-03-09 at sea.": "He was born [BIRTH_DATE] at sea.",
        "Ship to 12 Maple Street today.": "Ship to [ADDRESS] today.",
        "My IBAN is GB82WEST12345698765432.": "My IBAN is [BANK_ACCOUNT].",
        "Mail kim@example.org from 10.0.0.1.": "Mail [EMAIL] from [IP].",
    }
    negatives = [
        "The General Public License applies.",
        "It was released 2021-05-04 as order 202-555-0143.",
        "Anna Anna Anna Anna",
        "Grey Mountain lies beyond Lake Vero.",
    ]
    expected |= {text: text for text in negatives}
    docs = documents(spark, enumerate(expected))
    assert (
        collect_by_key(pii.find_pii(docs, pii.fit_pii_model(docs)), "text", "redacted")
        == expected
    )


def test_span_classifier_learns_context_not_covered_by_labeling_functions(spark):
    surnames = "Smith", "Weber", "Doe"
    known_names = [
        f"{first} {last}"
        for first in ("Mary", "John", "Emma", "Hans")
        for last in surnames
    ]
    texts = [
        f"we admitted patient {name} into ward nine"
        for name in [*known_names, "Orlo Quenby"]
    ]
    docs = documents(
        spark, enumerate([*texts, "they climbed over Grey Mountain last spring"])
    )
    redacted = values(pii.find_pii(docs, pii.fit_pii_model(docs)), "redacted")
    assert "[NAME]" in redacted[-2] and "[NAME]" not in redacted[-1]


@pytest.mark.parametrize(
    ("value", "patterns"),
    [
        ("Dragon1987", ["word", "date"]),
        ("p@ssw0rd", ["disguised_word"]),
        ("monkeymonkeymonkey", ["word", "repeat"]),
        ("asdfghjk24.12.1999", ["keyboard_walk", "date"]),
        ("hunterX7#q", ["word", "brute_force"]),
    ],
)
def test_passwords_are_segmented_by_pattern(value, patterns):
    assert [
        segment.pattern for segment in find_min_cost_segmentation(value, RANKS)
    ] == patterns


def test_segmentation_has_minimum_cost():
    rng = random.Random(2)
    for _ in range(200):
        value = "".join(
            rng.choices(["key", "user", "1999", "qwer", "12", "aa", "Z", "!"], k=5)
        )
        segments = list(iter_candidate_segments(value, RANKS))

        @functools.cache
        def min_cost_from(start: int) -> float:
            costs = (
                seg.bits + min_cost_from(seg.end)
                for seg in segments
                if seg.start == start
            )
            return min(costs, default=0.0)

        actual = find_min_cost_segmentation(value, RANKS)
        assert "".join(value[seg.start : seg.end] for seg in actual) == value
        assert sum(seg.bits for seg in actual) == pytest.approx(min_cost_from(0))


def test_guess_cost_distinguishes_credentials_from_placeholders_and_prose(spark):
    expected = {
        "pwd: x7#Lq9!vTz2": "pwd: [CREDENTIAL]",
        "Open ftp://kim:Vk3$9qLw7e@example.org now": "Open ftp://kim:[CREDENTIAL]@example.org now",
        "The password is qwerty1999.": "The password is [WEAK_CREDENTIAL].",
        "db_pass = 'Zr8 kk2 Pq0w!'": "db_pass = '[CREDENTIAL]'",
        f"é token={'0af9' * 9} end": "é [ASSIGN] end",
    }
    negatives = [
        "pwd: changeme",
        "pwd: ****************",
        "pwd=${DB_PASSWORD_FOR_TESTS}",
    ]
    negatives += [
        "The password is unvergesslich.",
        "Unvergesslich, unvergesslich, unvergesslich!",
    ]
    expected |= {text: text for text in negatives}
    docs = documents(spark, enumerate(expected))
    scanned = secret_scan.scan_secrets(docs, secret_scan.rank_words(docs))
    assert collect_by_key(scanned, "text", "redacted") == expected


def test_word_ranks_exclude_frequently_leaked_passwords(spark):
    ranks = secret_scan.rank_words(
        documents(spark, [(1, "Remember pwd: vqzhxkwjfm")] * 9)
    )
    assert "remember" in ranks and "vqzhxkwjfm" not in ranks


SCANS = {
    "kim@example.org": lambda docs: pii.find_pii(docs, pii.fit_pii_model(docs)),
    "secret=Xk29vLq7": lambda docs: secret_scan.scan_secrets(
        docs, secret_scan.rank_words(docs)
    ),
}


@pytest.mark.parametrize("leak", SCANS)
def test_handles_edge_case_rows(spark, leak):
    filler = " ".join(
        [
            generate_prose(random.Random(3), 350_000),
            "x" * 200_000,
            "7g" * 30_000,
            "q@" * 9000,
        ]
    )
    rows = [
        (1, None),
        (2, ""),
        (None, leak),
        (3, leak),
        (3, leak),
        (4, f"{filler} {leak}"),
    ]
    scanned = SCANS[leak](with_conflicting_columns(documents(spark, rows))).collect()
    assert [[span.start for span in row.spans] for row in scanned] == [
        *([], [], [0], [0], [0], [len(filler) + 1])
    ]
    assert [row.redacted for row in scanned[:2]] == [None, ""]
    assert leak not in scanned[-1].redacted and scanned[-1].score == "mine"
    assert SCANS[leak](documents(spark, [])).isEmpty()
