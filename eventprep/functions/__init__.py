"""Column expressions built only from Spark SQL functions (no Python UDFs)."""

from eventprep.functions.keys import null_key_condition, null_key_reason
from eventprep.functions.messages import (
    field_count,
    pack_lossless,
    pack_plain,
    unpack_lossless,
    unpack_plain,
)
from eventprep.functions.parse import parse_decimal, parse_timestamp
from eventprep.functions.text import trim_spaces, utc_date, utc_hour

__all__ = [
    "field_count",
    "null_key_condition",
    "null_key_reason",
    "pack_lossless",
    "pack_plain",
    "parse_decimal",
    "parse_timestamp",
    "trim_spaces",
    "unpack_lossless",
    "unpack_plain",
    "utc_date",
    "utc_hour",
]
