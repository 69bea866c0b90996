"""Column expressions for collected video lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vidlens.config import FIELD_SEP_REGEX

# A counter field: an optionally signed run of ASCII digits.
COUNTER_PATTERN = r"^[+-]?[0-9]+$"
# A line that is empty or holds only white space (Unicode-aware).
BLANK_PATTERN = r"(?U)^[\s\x1C-\x1F]*$"

# Marks a line break inside a written field; texts without breaks or this character stay as they are.
BREAK_MARK = "\x1b"
BREAK_CODES = (("\x1b", "e"), ("\n", "n"), ("\r", "r"))


def one_line(value: Column) -> Column:
    """A text as part of one line: its line breaks become marked letters."""
    for char, code in BREAK_CODES:
        value = F.replace(value, F.lit(char), F.lit(BREAK_MARK + code))
    return value


def from_one_line(value: Column) -> Column:
    """The text that :func:`one_line` was given."""
    for char, code in reversed(BREAK_CODES):
        value = F.replace(value, F.lit(BREAK_MARK + code), F.lit(char))
    return value


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def channel_from_file_name(file_name: Column) -> Column:
    """The channel of a collected file: its base name up to the first dot."""
    return F.substring_index(file_name, ".", 1)


def split_fields(line: Column) -> Column:
    """Split a line on space-pipe-space into at most five parts; the last keeps later separators."""
    return F.split(line, FIELD_SEP_REGEX, 5)


def counter_value(part: Column) -> Column:
    """A counter field as a long, or null when it is not a valid in-range integer."""
    trimmed = F.trim(part)
    return F.when(trimmed.rlike(COUNTER_PATTERN), trimmed.try_cast("bigint"))


def is_blank(line: Column) -> Column:
    """True for an empty or white-space-only line."""
    return line.rlike(BLANK_PATTERN)
