"""Parse release years and genres from the catalogue's text fields."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    left,
    length,
    lit,
    regexp_extract,
    right,
    rtrim,
    split,
    substring,
    transform,
    translate,
    trim,
    when,
)

NO_GENRE = "(none)"

_YEAR_LENGTH = len("(1999)")


def split_year(title: Column) -> tuple[Column, Column]:
    """Name and year of a title such as 'Night Train (1999)'.

    Trailing spaces are allowed. A title without such an ending stays whole and has no year.
    """
    trimmed = rtrim(title)
    suffix = right(trimmed, lit(_YEAR_LENGTH))
    has_year = suffix.rlike(r"\([0-9]{4}\)")
    name = rtrim(left(trimmed, length(trimmed) - _YEAR_LENGTH))
    year = substring(suffix, 2, 4).try_cast("int")
    return when(has_year, name).otherwise(title), when(has_year, year)


def split_year_by_position(title: Column) -> tuple[Column, Column]:
    """Split a title into name and year at fixed offsets, assuming a suffix like ' (1999)'.

    This corrupts titles in other formats. It exists to find rows that a legacy load misparsed.
    """
    name = left(title, length(title) - (_YEAR_LENGTH + 1))
    digits = regexp_extract(right(title, lit(5)), r"(?s)\A([0-9]{4}).", 1)
    return name, digits.try_cast("int")


def parse_genres(genres: Column) -> Column:
    """Parse a '|'-delimited list into distinct, trimmed names with ASCII letters lowercased."""
    lowercased = translate(genres, string.ascii_uppercase, string.ascii_lowercase)
    names = transform(split(lowercased, r"\|"), lambda name: trim(name))
    return array_except(names, lit(["", NO_GENRE]))
