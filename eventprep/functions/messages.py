"""Message forms: how a record travels as one text value.

Plain form: fields joined by a separator, NULL fields left out and nothing
quoted.  It is compact and what existing producers write, but a NULL shifts
later fields left and a separator inside a value shifts them right.

Lossless form: each field written as a JSON string (or the bare word ``null``
for NULL) and the fields joined by commas, e.g. ``"42","a,b",null,""``.  It is
one line of comma-separated text that decodes back to exactly the same row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventprep.functions.text import ColumnOrName, _col


def _split_regex(sep: str, regex: bool) -> str:
    return sep if regex else re.escape(sep)


def pack_plain(columns: list[str] | tuple[str, ...], sep: str = ",") -> Column:
    """Join the fields with ``sep``, skipping NULLs; all NULL gives the empty string."""
    return F.concat_ws(sep, *[F.col(c).cast("string") for c in columns])


def split_plain(value: ColumnOrName, sep: str = ",", regex: bool = False) -> Column:
    """Split message text at every separator, keeping empty and trailing pieces."""
    return F.split(_col(value).cast("string"), _split_regex(sep, regex), -1)


def unpack_plain(
    value: ColumnOrName, names: list[str] | tuple[str, ...], sep: str = ",", regex: bool = False
) -> list[Column]:
    """Name the pieces by position; missing pieces are NULL, extra pieces are dropped."""
    parts = split_plain(value, sep, regex)
    return [F.get(parts, i).alias(n) for i, n in enumerate(names)]


def field_count(value: ColumnOrName, sep: str = ",", regex: bool = False) -> Column:
    """Number of pieces the plain form splits into; NULL for a NULL value."""
    v = _col(value)
    return F.when(v.isNotNull(), F.size(split_plain(v, sep, regex)))


def pack_lossless(columns: list[str] | tuple[str, ...]) -> Column:
    """Encode the fields as one comma-separated line of JSON strings (``null`` for NULL)."""
    as_json = F.to_json(F.array(*[F.col(c).cast("string") for c in columns]))
    # Drop the enclosing brackets of the JSON array.
    return as_json.substr(F.lit(2), F.length(as_json) - F.lit(2))


def unpack_lossless(value: ColumnOrName, names: list[str] | tuple[str, ...]) -> list[Column]:
    """Decode :func:`pack_lossless` text back into named string columns."""
    fields = F.from_json(F.concat(F.lit("["), _col(value), F.lit("]")), "array<string>")
    return [F.get(fields, i).alias(n) for i, n in enumerate(names)]
