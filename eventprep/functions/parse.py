"""Strict, error-free parsing of text into timestamps and numbers.

Both parsers return NULL for text they cannot read and never raise, whatever
the session's ANSI mode, time-parser policy or time zone.  Timestamps are read
by matching the text against the pattern with a regular expression and then
building the instant with ``try_make_timestamp_ltz`` in an explicit zone, so a
pattern such as ``MM/dd/yyyy H:mm`` accepts exactly two-digit months and days
and rejects impossible dates and times.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventprep.functions.text import ColumnOrName, _col, trim_spaces

# Pattern letters understood by parse_timestamp: letter run -> (field, regex).
_PATTERN_FIELDS = {
    "yyyy": ("year", r"(\d{4})"),
    "MM": ("month", r"(\d{2})"),
    "M": ("month", r"(\d{1,2})"),
    "dd": ("day", r"(\d{2})"),
    "d": ("day", r"(\d{1,2})"),
    "HH": ("hour", r"(\d{2})"),
    "H": ("hour", r"(\d{1,2})"),
    "mm": ("minute", r"(\d{2})"),
    "ss": ("second", r"(\d{2})"),
}

# Plain decimal text: optional sign, digits with an optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def pattern_regex(pattern: str) -> tuple[str, list[str]]:
    """Translate a date-time pattern into an anchored regex and its fields, in order.

    Adjacent fields (``yyyyMMdd``) are refused: fields must be separated by
    non-digit literals.
    """
    regex, fields = [], []
    previous_was_field = False
    for run in re.finditer(r"([A-Za-z])\1*|[^A-Za-z]+", pattern):
        token = run.group(0)
        if token[0].isalpha():
            if previous_was_field:
                raise ValueError(f"fields must be separated by literals in {pattern!r}")
            previous_was_field = True
            if token not in _PATTERN_FIELDS:
                raise ValueError(f"unsupported pattern letters {token!r} in {pattern!r}")
            field, rx = _PATTERN_FIELDS[token]
            if field in fields:
                raise ValueError(f"field {field} appears twice in {pattern!r}")
            fields.append(field)
            regex.append(rx)
        else:
            previous_was_field = False
            regex.append(re.escape(token))
    missing = {"year", "month", "day"} - set(fields)
    if missing:
        raise ValueError(f"pattern {pattern!r} lacks {sorted(missing)}")
    return "^" + "".join(regex) + r"\z", fields


def parse_timestamp(c: ColumnOrName, pattern: str, tz: str = "UTC") -> Column:
    """Read text as a timestamp in zone ``tz``; NULL when it does not fit ``pattern`` exactly.

    Leading and trailing spaces are removed first.  One regular-expression
    match validates the shape; the digit runs are then taken apart with a
    single split (the pattern's fields are digit runs between non-digit
    literals), so each value is scanned twice, not once per field.
    """
    regex, fields = pattern_regex(pattern)
    text = trim_spaces(_col(c))
    # Gate the text, not the result: the split then stays one shared
    # subexpression instead of being re-evaluated inside a conditional branch.
    fitting = F.when(text.rlike(regex), text)
    digits = F.split(fitting, r"[^0-9]+")
    first = 0 if pattern[:1].isalpha() else 1
    part = {f: F.get(digits, first + i).cast("int") for i, f in enumerate(fields)}
    zero = F.lit(0)
    ts = F.try_make_timestamp_ltz(
        part["year"],
        part["month"],
        part["day"],
        part.get("hour", zero),
        part.get("minute", zero),
        part.get("second", zero),
        F.lit(tz),
    )
    return ts


def parse_decimal(c: ColumnOrName, to: str = "double") -> Column:
    """Read plain decimal text (``12``, ``12.5``, ``-3``) as a number, ignoring outer white space.

    Anything else -- thousands separators, ``N/A``, empty text, exponents,
    ``NaN`` -- gives NULL.
    """
    text = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(to))


def parse_as(c: ColumnOrName, kind: str, pattern: str | None = None, tz: str = "UTC") -> Column:
    """Parse text as ``kind``: ``timestamp`` (with ``pattern``), a numeric type, or any Spark type."""
    if kind == "timestamp" and pattern:
        return parse_timestamp(c, pattern, tz)
    if kind in ("double", "float", "decimal") or kind.startswith("decimal("):
        return parse_decimal(c, kind)
    return _col(c).try_cast(kind)
