"""The three ways a pipeline turns a log line into (time, host, message).

* ``regex_fields``   - scenario 1: groups of one regular expression.
* ``trimmed_fields`` - scenario 2: the same after removing outer spaces.
* ``split_fields``   - scenario 3: split on single spaces, the standing-SQL way.

All three return plain string columns and never drop a row; the parsed time is
text and is only checked by ``header_time``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time, host and the rest of the line.  Java's \s is exactly space, tab, LF, VT,
# FF and CR, and '.' stops at any line terminator, so a line break cuts the text.
LINE_PATTERN = r"^(\S+)(?:\s+(\S+)(?:\s+(.+))?)?"

# A header time that other systems can trust: ISO date and time with an offset.
ISO_HEADER_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}$"
ISO_HEADER_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"

# Characters the split parser strips from both ends of the message.
SPLIT_TRIM_CHARS = " \t\r\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def regex_fields(line: Column | str) -> tuple[Column, Column, Column]:
    """First token, second token and the rest of the first line.

    A missing part is the empty string; a null line gives three nulls.  Leading
    white space makes all three parts empty, as the pattern is anchored.
    """
    line = _col(line)
    return tuple(F.regexp_extract(line, LINE_PATTERN, i) for i in (1, 2, 3))


def trimmed_fields(line: Column | str) -> tuple[Column, Column, Column]:
    """``regex_fields`` after removing leading and trailing spaces (U+0020 only)."""
    return regex_fields(F.trim(_col(line)))


def split_fields(line: Column | str) -> tuple[Column, Column, Column]:
    """Split on each single space, as a SQL ``SPLIT(value, ' ')`` stream does.

    The time is piece 1 and the host piece 2 (null when absent; two spaces give
    an empty host).  The message is the line from character
    ``len(piece1) + len(piece2) + 2`` on, stripped of spaces, tabs, CR and LF;
    it is null when there is no second piece.  Tabs do not separate fields and
    line breaks stay inside the message.
    """
    line = _col(line)
    # Only the first two pieces are used; a limit of 3 keeps the rest of the
    # line in one piece instead of splitting long messages word by word.
    pieces = F.split(line, " ", 3)
    first = F.try_element_at(pieces, F.lit(1))
    second = F.try_element_at(pieces, F.lit(2))
    start = F.length(first) + F.length(second) + F.lit(2)
    message = F.when(second.isNotNull(),
                     F.btrim(F.substring(line, start, F.lit(2 ** 31 - 1)), F.lit(SPLIT_TRIM_CHARS)))
    return first, second, message


def header_time(token: Column | str) -> Column:
    """The instant written in a header token, or null when it is not a real
    calendar time in exactly ``yyyy-MM-ddTHH:mm:ss`` followed by ``+hh:mm`` or
    ``-hh:mm``."""
    token = _col(token)
    return F.when(token.rlike(ISO_HEADER_PATTERN),
                  F.try_to_timestamp(token, F.lit(ISO_HEADER_FORMAT)))
