"""Find and replace spans of text. Offsets are in code points, and end offsets are exclusive."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex


class Span(NamedTuple):
    kind: str
    start: int
    end: int


SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
SPAN_FIELDS = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]


class Detector(NamedTuple):
    """A rule that detects leftmost non-overlapping ``pattern`` matches, validated by ``accepts``.

    ``hint`` is a simple prefilter regex, valid in both Java and RE2, that must match every text
    containing a valid match. It rules out most texts before they are scanned in Python.
    """

    kind: str
    pattern: str
    hint: str
    accepts: Callable[[regex.Match], bool] = bool


def detect_spans(texts: pa.Array, detectors: Sequence[Detector]) -> list[list[Span]]:
    """Return the spans detected in each text, sorted by start offset, then by detector order."""
    spans_by_row = [[] for _ in range(len(texts))]
    for kind, pattern, hint, accepts in detectors:
        find_matches = regex.compile(pattern, regex.ASCII).finditer
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, hint)
        ).to_pylist():
            valid_matches = filter(accepts, find_matches(texts[row].as_py()))
            spans_by_row[row] += (Span(kind, *match.span()) for match in valid_matches)
    return [sorted(spans, key=lambda span: span.start) for spans in spans_by_row]


def replace(text: str, edits: Iterable[tuple[int, int, str]]) -> str:
    """Apply ``(start, end, replacement)`` edits.

    Overlapping ranges are merged and use the replacement of the edit that starts first.
    """
    parts, cursor = [], 0
    for start, end, replacement in sorted(edits, key=lambda edit: edit[0]):
        if start >= cursor:
            parts += text[cursor:start], replacement
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
