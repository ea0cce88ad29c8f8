"""Column expressions shared by the jobs.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation and need no Python at run time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings that mean "no value" in the upstream text files.
MISSING_SPELLINGS = ["", "NULL", "null"]

# Origin of the day index used by the peak and chart jobs.
DAY_ORIGIN = "2020-01-01"

# A hashtag as typed in a tweet: '#' followed by one or more characters other
# than space, tab, newline, carriage return, form feed and vertical tab.
HASHTAG_PATTERN = r"(#[^ \t\n\r\f\x0B]+)"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_missing(c: str | Column) -> Column:
    """The value, or null when it is one of the missing-value spellings."""
    c = col_of(c)
    return F.when(~c.isin(*MISSING_SPELLINGS), c)


def day_index(date: str | Column, origin: str = DAY_ORIGIN) -> Column:
    """Calendar days from ``origin`` to ``date``; negative before it."""
    return F.datediff(col_of(date), F.lit(origin).cast("date"))


def hashtags_in_text(text: str | Column) -> Column:
    """Every hashtag written in a text, in order, with '#', case and punctuation kept."""
    return F.regexp_extract_all(col_of(text), F.lit(HASHTAG_PATTERN), 1)


def lower_hashtags(entities: str | Column = "entities") -> Column:
    """The lower-cased text of each hashtag entity; an empty list when there are none."""
    tags = col_of(entities)["hashtags"]
    lowered = F.transform(tags, lambda h: F.lower(h["text"]))
    return F.when(tags.isNull(), F.array().cast("array<string>")).otherwise(lowered)


def utc_date_of_millis(millis: str | Column) -> Column:
    """The UTC calendar date of a millisecond epoch, independent of the session zone."""
    return F.date_from_unix_date(F.floor(col_of(millis) / F.lit(86_400_000)).cast("int"))


def decode_utf8(binary: str | Column) -> Column:
    """Bytes decoded as UTF-8 text, invalid sequences replaced by U+FFFD."""
    return F.make_valid_utf8(col_of(binary).cast("string"))


def percent(part: str | Column, whole: str | Column, scale: int = 2) -> Column:
    """``part / whole * 100`` rounded half to even; null for a zero or null whole."""
    return F.bround(F.try_divide(col_of(part), col_of(whole)) * F.lit(100), scale)
