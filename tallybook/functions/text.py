"""Column helpers for character sets, line endings and whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UTF_8 = "utf-8"
WINDOWS_1251 = "windows-1251"

# Spark only decodes the standard charsets, so Windows-1251 is decoded as Latin-1, which preserves
# every byte, and the non-ASCII characters are then translated.
_HIGH_BYTES = bytes(range(0x80, 0x100))
_LATIN_1_CHARS = _HIGH_BYTES.decode("latin-1")
_WINDOWS_1251_CHARS = _HIGH_BYTES.decode(WINDOWS_1251, errors="replace")

# The lookbehind keeps matching linear on long runs of internal whitespace.
_OUTER_WHITESPACE_PATTERN = r"(?U)^\s++|(?<!\s)\s++\z"


def is_utf8(content: Column) -> Column:
    """Check whether raw bytes are valid UTF-8."""
    return F.is_valid_utf8(content.cast("string"))


def detect_charset(all_utf8: Column) -> Column:
    """Return a file's charset: UTF-8 if the whole file is valid UTF-8, otherwise Windows-1251."""
    return F.when(all_utf8, UTF_8).otherwise(WINDOWS_1251)


def decode(content: Column, charset: Column) -> Column:
    """Decode raw bytes to a string."""
    transcoded = F.translate(
        F.decode(content, "ISO-8859-1"), _LATIN_1_CHARS, _WINDOWS_1251_CHARS
    )
    return F.when(charset == UTF_8, content.cast("string")).otherwise(transcoded)


def decode_text(content: Column, charset: Column) -> Column:
    """Decode a whole file, terminating every line, including the last, with a single LF."""
    text = F.replace(decode(content, charset), F.lit("\r\n"), F.lit("\n"))
    is_terminated = (F.length(content) == 0) | F.endswith(content, F.lit(b"\n"))
    return F.concat(text, F.when(is_terminated, "").otherwise("\n"))


def split_text_lines(text: Column) -> Column:
    """Split the output of :func:`decode_text` into lines, without line endings."""
    return F.split(F.left(text, F.length(text) - 1), "\n")


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes spaces."""
    return F.regexp_replace(text, _OUTER_WHITESPACE_PATTERN, "")


def extract_after_label(line: Column, label: str) -> Column:
    """Return the text after the prefix ``label``, or null if the line doesn't start with it."""
    return F.when(line.startswith(label), F.substr(line, F.lit(len(label) + 1)))
