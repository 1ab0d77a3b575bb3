"""Parse and validate CSV uploads, given as one row per line: ``file_name``, ``line_no``, ``raw_line``.

Lines are validated independently, so there is no shuffle and a malformed line cannot corrupt the
next. A valid line costs one regex match; the rejection reason is computed only for invalid lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    lit,
    replace,
    split,
    when,
)

from reelrank.functions.csv_lines import (
    ANY,
    DECIMAL_NUMBER,
    NON_EMPTY,
    WHOLE_NUMBER,
    field_text,
    has_fields,
    is_well_quoted,
    split_fields,
)
from reelrank.functions.ratings import RATING_FIELDS, is_complete, is_valid_rating

LINE_KEY = ["file_name", "line_no"]

# Expected fields for each upload type, in column order.
_RATING_FIELD_PATTERNS = (WHOLE_NUMBER, WHOLE_NUMBER, DECIMAL_NUMBER, WHOLE_NUMBER)
_CATALOGUE_FIELD_PATTERNS = (NON_EMPTY, ANY, ANY)
_CATALOGUE_FIELDS = {
    "movies": ["id", "title", "genres"],
    "links": ["id", "imdbid", "tmdbid"],
}


def get_accepted_ratings(lines: DataFrame) -> DataFrame:
    """Return valid lines of the ratings files as typed ratings with file name and line number."""
    return (
        _parse_rating_lines(lines)
        .filter(is_valid_rating())
        .select(*LINE_KEY, *RATING_FIELDS)
    )


def get_rejected_ratings(lines: DataFrame) -> DataFrame:
    """Return invalid lines of the ratings files unchanged, with a rejection ``reason``."""
    reason = (
        _rejection_reason([NON_EMPTY] * 4)
        .when(~is_complete(), "not_a_number")
        .otherwise("out_of_range")
    )
    invalid_lines = _parse_rating_lines(lines).filter(~is_valid_rating())
    return invalid_lines.select(*LINE_KEY, "raw_line", reason.alias("reason"))


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the rejected lines of the ratings, movies and links uploads."""
    rejected_catalogue_lines = (
        _get_data_lines(lines, *_CATALOGUE_FIELDS)
        .filter(~has_fields(col("raw_line"), _CATALOGUE_FIELD_PATTERNS))
        .select(
            *LINE_KEY,
            "raw_line",
            _rejection_reason(_CATALOGUE_FIELD_PATTERNS).alias("reason"),
        )
    )
    return get_rejected_ratings(lines).unionByName(rejected_catalogue_lines)


def parse_catalogue_records(lines: DataFrame, kind: str) -> DataFrame:
    """Parse valid 'movies' or 'links' lines into distinct records with string columns."""
    line = col("raw_line")
    columns = (
        field_text(get("fields", position)).alias(name)
        for position, name in enumerate(_CATALOGUE_FIELDS[kind])
    )
    valid_lines = _get_data_lines(lines, kind).filter(
        has_fields(line, _CATALOGUE_FIELD_PATTERNS)
    )
    return (
        valid_lines.withColumn("fields", _evaluate_once(split_fields(line)))
        .select(*columns)
        .distinct()
    )


def build_uploaded_catalogue(lines: DataFrame) -> DataFrame:
    """Join uploaded movies to uploaded links, keeping all conflicting records for an id."""
    return parse_catalogue_records(lines, "movies").join(
        parse_catalogue_records(lines, "links"), "id"
    )


def build_file_ledger(lines: DataFrame, accepted_ratings: DataFrame) -> DataFrame:
    """Count accepted and rejected ``lines`` and sum the accepted ratings per ratings file."""
    rating_lines = lines.filter(_matches_file_kind("ratings")).selectExpr(
        "file_name", "line_no != 1 AS is_record"
    )
    return (
        rating_lines.unionByName(
            accepted_ratings.select("file_name", "rating"), allowMissingColumns=True
        )
        .groupBy("file_name")
        .agg(
            count("rating").alias("accepted"),
            (count_if("is_record") - count("rating")).alias("rejected"),
            coalesce(F.sum("rating"), lit(0.0)).alias("rating_sum"),
        )
    )


def _matches_file_kind(*kinds: str) -> Column:
    return expr(" OR ".join(f"endswith(file_name, '/{kind}.csv')" for kind in kinds))


def _get_data_lines(lines: DataFrame, *kinds: str) -> DataFrame:
    """Return the non-header lines of all files named ``<kind>.csv``."""
    return lines.filter(_matches_file_kind(*kinds)).filter("line_no != 1")


def _parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse ratings lines into four typed columns; malformed lines and overflows yield nulls."""
    line = col("raw_line")
    numeric_fields = when(
        has_fields(line, _RATING_FIELD_PATTERNS), split(replace(line, lit('"')), ",")
    )
    typed_columns = {
        name: get("numbers", position).try_cast(
            "double" if name == "rating" else "bigint"
        )
        for position, name in enumerate(RATING_FIELDS)
    }
    return (
        _get_data_lines(lines, "ratings")
        .withColumn("numbers", _evaluate_once(numeric_fields))
        .withColumns(typed_columns)
    )


def _rejection_reason(field_patterns: Sequence[str]) -> Column:
    """Return the first check a line fails, given ``NON_EMPTY`` and ``ANY`` field patterns."""
    line = col("raw_line")
    return (
        when(line == "", "empty")
        .when(~is_well_quoted(line), "quoting")
        .when(~has_fields(line, [ANY] * len(field_patterns)), "field_count")
        .when(~has_fields(line, field_patterns), "missing")
    )


def _evaluate_once(expression: Column) -> Column:
    """Evaluate an expression once per row, however often a downstream filter references it.

    Predicate pushdown would inline the expression into the filter, but cannot cross a generator.
    """
    return explode(array(expression))
