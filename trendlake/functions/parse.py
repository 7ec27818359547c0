"""Parsing of the raw text values of the trending feed.

The feed is dirty: counters carry decimals, words and padding, dates use odd
separators, flags are spelled many ways.  Every parser here is total: a value
it cannot read becomes NULL instead of failing the job, with ANSI mode left on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A counter or id: optional spaces, an optional minus sign, digits, and an
#: optional fractional part that is dropped.
INTEGER_TEXT = r"^ *(-?[0-9]+)(\.[0-9]+)? *\z"

#: Spellings of a true flag and of a false flag, compared trimmed and lower-cased.
TRUE_WORDS = ["t", "true", "y", "yes", "1"]
FALSE_WORDS = ["f", "false", "n", "no", "0"]

#: Trending date text: year, day and month as two digits each, at positions
#: 1-2, 4-5 and 7-8, with any separator; anything after position 8 is ignored.
TRENDING_DATE_TEXT = r"^(?s)[0-9]{2}.[0-9]{2}.[0-9]{2}"

#: The only accepted publish time form, e.g. 2024-01-07T23:30:00.000Z.
PUBLISH_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"
PUBLISH_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSX"

#: Tag text that stands for "no tags".
NO_TAGS = "[none]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_integer(c: Column | str, type_name: str = "bigint") -> Column:
    """Integer part of a counter text; junk, empty, NULL or out of range give NULL.

    ``'12.7'`` is 12, ``' 24'`` is 24, ``'-1'`` is -1; ``'n/a'``, ``'1e3'`` and
    ``'1,234'`` are NULL.
    """
    digits = F.regexp_extract(_col(c), INTEGER_TEXT, 1)
    return F.when(digits != "", digits.try_cast(type_name))


def parse_flag(c: Column | str) -> Column:
    """Boolean of a yes/no text, ignoring case and surrounding white space."""
    word = F.lower(F.regexp_replace(_col(c), r"^\s+|\s+\z", ""))
    return F.when(word.isin(TRUE_WORDS), F.lit(True)).when(word.isin(FALSE_WORDS), F.lit(False))


def parse_trending_date(c: Column | str) -> Column:
    """Date of a ``yy.dd.MM`` text in the 2000s; NULL unless it names a real day."""
    c = _col(c)
    iso = F.concat(F.lit("20"), F.substring(c, 1, 2), F.lit("-"), F.substring(c, 7, 2),
                   F.lit("-"), F.substring(c, 4, 2))
    return F.when(c.rlike(TRENDING_DATE_TEXT), F.try_to_date(iso, "yyyy-MM-dd"))


def parse_publish_time(c: Column | str) -> Column:
    """UTC instant of a ``yyyy-MM-ddTHH:mm:ss.SSSZ`` text; any other form gives NULL.

    The literal ``Z`` is read as UTC, so the session time zone does not matter.
    """
    c = _col(c)
    return F.when(c.rlike(PUBLISH_TIME_TEXT), F.try_to_timestamp(c, F.lit(PUBLISH_TIME_PATTERN)))


def clean_text(c: Column | str, null_as_empty: bool = False) -> Column:
    """Text without leading and trailing U+0020 spaces; other white space stays."""
    trimmed = F.trim(_col(c))
    return F.coalesce(trimmed, F.lit("")) if null_as_empty else trimmed


def text_length(c: Column | str) -> Column:
    """Length in Unicode code points."""
    return F.length(_col(c))


def parse_tags(c: Column | str, strip_quotes: bool = False) -> Column:
    """Array of the pipe-separated tags; ``[none]`` is empty and NULL stays NULL.

    Items are kept as they are, quotes and empty items included, unless
    ``strip_quotes`` removes the double quotes around each item.
    """
    c = _col(c)
    items = F.split(c, r"\|", -1)
    if strip_quotes:
        items = F.transform(items, lambda t: F.regexp_replace(t, r'^"|"$', ""))
    return F.when(c == NO_TAGS, F.array().cast("array<string>")).when(c.isNotNull(), items)


def tag_count(tags: Column | str, null_value: int | None = None) -> Column:
    """Number of tags; NULL tags give ``null_value`` (NULL by default)."""
    tags = _col(tags)
    counted = F.when(tags.isNotNull(), F.size(tags))
    if null_value is not None:
        counted = F.coalesce(counted, F.lit(null_value))
    return counted.cast("int")
