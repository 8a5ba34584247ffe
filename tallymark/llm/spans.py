"""Helpers for detecting and redacting text spans."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymark.llm.batches import map_texts
from tallymark.llm.frames import with_struct_fields

FINDINGS_SCHEMA = "spans array<struct<kind string, start int, end int, score double>>, redacted string"
ARROW_SPAN = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "score": pa.float64()}
)
ARROW_FINDINGS = pa.struct({"spans": pa.list_(ARROW_SPAN), "redacted": pa.string()})


class Span(NamedTuple):
    """A text span with 0-based code point offsets and an exclusive end."""

    kind: str
    start: int
    end: int
    score: float | None = None


def prefilter_texts(texts: pa.Array, pattern: str) -> list[str | None]:
    """Return the texts, with None in place of those containing no match for the RE2 ``pattern``."""
    matches = pc.match_substring_regex(texts, pattern).to_pylist()
    return [
        text.as_py() if is_match else None for text, is_match in zip(texts, matches)
    ]


def coverage_mask(text: str, spans: Iterable[Span]) -> bytearray:
    """Return a mask with 1 for each character covered by a span."""
    mask = bytearray(len(text))
    for span in spans:
        mask[span.start : span.end] = b"\1" * (span.end - span.start)
    return mask


def redact(text: str, spans: Iterable[Span]) -> str:
    """Replace spans, presorted by start, with ``[KIND]``. Overlaps share the first placeholder."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def with_spans(
    docs: DataFrame,
    find_spans: Callable[[str], Iterable[Span]],
    kinds: Sequence[str],
    prefilter_pattern: str,
) -> DataFrame:
    """Add the ``spans`` from ``find_spans``, sorted by start then kind, and the ``redacted`` text.

    ``prefilter_pattern`` must match every text that has a span. It is evaluated on whole blocks at
    once, so only matching texts are processed in Python.
    """

    def scan_text(text: str | None) -> tuple[list[Span], str | None]:
        detected = find_spans(text) if text else ()
        spans = sorted(
            detected, key=lambda span: (span.start, kinds.index(span.kind), span.end)
        )
        return spans, redact(text, spans) if spans else None

    def scan_block(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scan_text(text) for text in prefilter_texts(texts, prefilter_pattern)],
            ARROW_FINDINGS,
        )

    scanned = with_struct_fields(
        docs, map_texts(scan_block, FINDINGS_SCHEMA), "spans", "redacted"
    )
    return scanned.withColumn("redacted", F.coalesce("redacted", "text"))
