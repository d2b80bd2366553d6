"""Vectorised word tokenisation. A word is a run of letters from a single script."""

import sys
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallybook.llm.rows import lengths_to_offsets, find_run_starts

# Unicode ranges per script. Letters outside these ranges are all assigned to OTHER_SCRIPT.
SCRIPT_RANGES = {
    "Latin": [(0x41, 0x2FF), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Thai": [(0xE00, 0xE7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
NO_LETTER = 0
OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
SCRIPT_COUNT = OTHER_SCRIPT + 1
_MARK = 255
# No code point beyond this limit has a lowercase mapping or is a combining mark used in words.
_CASED_CODE_POINTS = 0x20000


class Words(NamedTuple):
    """The words in a batch of texts, in order, with their vocabulary."""

    first: (
        np.ndarray
    )  # index of each text's first word, followed by the total word count
    start: np.ndarray  # offset of each word within its text, in code points
    end: np.ndarray
    term: np.ndarray  # vocabulary index of each word
    letters: np.ndarray  # lowercased code points of all terms, concatenated
    term_offsets: (
        np.ndarray
    )  # offset of each term in ``letters``, followed by the total length
    term_script: np.ndarray

    def vocabulary(self) -> list[str]:
        """Return the terms as strings. Spellings that differ only in case produce duplicates."""
        lines = np.insert(self.letters, self.term_offsets[1:], ord("\n"))
        return lines.tobytes().decode("utf-32-le").split("\n")[:-1]


class WordSplitter:
    """A tokeniser that caches its code point lookup tables, which take milliseconds to build."""

    def __init__(self) -> None:
        self._lower = np.arange(sys.maxunicode + 1, dtype="<u4")
        self._script = np.full(len(self._lower), OTHER_SCRIPT, np.uint8)
        for script_id, ranges in enumerate(SCRIPT_RANGES.values(), 1):
            for low, high in ranges:
                self._script[low : high + 1] = script_id
        characters = self._lower.view("<U1")
        self._script[~np.char.isalpha(characters)] = NO_LETTER
        for code_point in np.flatnonzero(
            self._script[:_CASED_CODE_POINTS] == NO_LETTER
        ).tolist():
            if unicodedata.category(chr(code_point)) in ("Mn", "Mc"):
                self._script[code_point] = _MARK
        for code_point in np.flatnonzero(
            np.char.isupper(characters[:_CASED_CODE_POINTS])
        ).tolist():
            self._lower[code_point] = ord(chr(code_point).lower()[0])

    def split(self, texts: list[str]) -> Words:
        """Split ``texts`` into words. Combining marks inherit the preceding character's script."""
        code_points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), "<u4")
        script_ids = self._script.take(code_points)
        if (is_mark := script_ids == _MARK).any():
            script_ids = script_ids[
                np.maximum.accumulate(
                    np.where(is_mark, -1, np.arange(len(code_points)))
                )
            ]
        run_starts = find_run_starts(script_ids)
        word_runs = np.flatnonzero(script_ids[run_starts])
        start = run_starts[word_runs]
        end = run_starts[word_runs + 1]

        buffers = [
            lengths_to_offsets(end - start) * 4,
            code_points[script_ids != NO_LETTER],
        ]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(start), [None, *map(pa.py_buffer, buffers)]
        ).dictionary_encode()
        _, offsets, data = encoded.dictionary.buffers()
        term_offsets = (
            np.frombuffer(offsets, np.int64, len(encoded.dictionary) + 1) // 4
        )
        letters = np.frombuffer(data or b"", "<u4", term_offsets[-1])

        text_offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        first_word_indices = np.searchsorted(start, text_offsets)
        base_offsets = np.repeat(text_offsets[:-1], np.diff(first_word_indices))
        return Words(
            first_word_indices,
            start - base_offsets,
            end - base_offsets,
            encoded.indices.to_numpy(),
            self._lower.take(letters),
            term_offsets,
            self._script[letters[term_offsets[:-1]]],
        )
