"""Strict validation of individual CSV lines.

Spark's CSV reader silently repairs malformed quoting. Uploads must be rejected with a reason
instead, so each line is matched in full. Possessive quantifiers keep matching linear and avoid
stack overflows regardless of line length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

# Field patterns. A field either has no quotes or is fully quoted, with inner quotes doubled.
ANY = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
NON_EMPTY = r'(?:"(?:[^"]++|"")++"|[^",]++)'
WHOLE_NUMBER = r'(?:[0-9]++|"[0-9]++")'
DECIMAL_NUMBER = r'(?:[0-9]++(?:\.[0-9]++)?|"[0-9]++(?:\.[0-9]++)?")'


def has_fields(line: Column, field_patterns: Sequence[str]) -> Column:
    """Check whether a line matches exactly the given sequence of field patterns."""
    return line.rlike(rf"\A{','.join(field_patterns)}\z")


def is_well_quoted(line: Column) -> Column:
    """Check whether a line has valid quoting, regardless of its field count."""
    return line.rlike(rf"\A{ANY}(?:,{ANY})*+\z")


def split_fields(line: Column) -> Column:
    """Split a correctly quoted line into fields, preserving their quotes."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(rf"\G({ANY}),"), 1)
    return when(line.contains('"'), quoted_fields).otherwise(split(line, ","))


def field_text(field: Column) -> Column:
    """Return a field's unquoted, unescaped value, or null if it is empty."""
    unquoted = substring(field, 2, length(field) - 2)
    unescaped = when(field.startswith('"'), replace(unquoted, lit('""'), lit('"')))
    return when(~field.isin("", '""'), unescaped.otherwise(field))
