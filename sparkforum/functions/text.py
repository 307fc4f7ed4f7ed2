"""Text expressions: blank tests, lengths, line splitting and tokenisers."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def is_blank(c: Column) -> Column:
    """Null, empty, or only white space (space, tab, line breaks)."""
    return c.isNull() | ~c.rlike(r"\S")


def code_points(c: Column) -> Column:
    """Length in Unicode code points: an emoji is 1, a decomposed accent 2."""
    return F.char_length(c)


def ascii_lower(c: Column) -> Column:
    """Lower-case the ASCII letters A-Z only, leaving every other character."""
    return F.translate(c, _UPPER, _LOWER)


def text_lines(c: Column) -> Column:
    """Split text at line feeds, dropping one carriage return ending a piece.

    A trailing line feed yields a final empty line, as a line reader would
    when the text is written out and read back line by line.
    """
    return F.transform(F.split(c, "\n", -1), lambda x: F.regexp_replace(x, "\r\\z", ""))


def whitespace_tokens(c: Column) -> Column:
    """Pieces between runs of white space; punctuation stays attached."""
    return F.filter(F.split(c, r"\s+"), lambda x: x != "")


def ascii_words(c: Column) -> Column:
    """Words made of ASCII letters: every other non-space character is deleted
    first, then the text is split at runs of white space."""
    return whitespace_tokens(F.regexp_replace(c, r"[^A-Za-z\s]", ""))


def full_match(c: Column, pattern: str) -> Column:
    """True when the Java regular expression matches the entire value.

    ``rlike`` alone searches, and ``$`` also matches before a final line
    terminator, so the pattern is wrapped in absolute anchors.
    """
    return c.rlike(f"\\A(?:{pattern})\\z")


def whole_json(line: Column) -> Column:
    """The line as a variant if all of it is one JSON value, else null.

    The parser stops after the first value and ignores what follows. Inside an
    array with a mark behind it, anything that follows moves or hides the mark.
    The mark is a hash of the line, so no line can hold its own. An object that
    repeats a key is not accepted.
    """
    mark = F.hex(F.xxhash64(line))
    parts = F.try_parse_json(F.concat(F.lit("["), line, F.lit(',"'), mark, F.lit('"]')))
    ends = (F.try_variant_get(parts, "$[1]", "string") == mark) & F.try_variant_get(parts, "$[2]", "variant").isNull()
    return F.when(ends, F.try_variant_get(parts, "$[0]", "variant"))
