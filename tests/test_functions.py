"""Tests for column expressions using literal inputs."""

from math import inf, nan

from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, struct, transform

from reelrank.functions import csv_lines, ratings, titles
from reelrank.functions.aggregates import average_rating, exact_sum, latest_submission
from reelrank.functions.posters import MovieSite, poster_or_unknown
from reelrank.functions.times import utc_day
from reelrank.functions.vectors import dot, norm
from tests.support import collect_sorted_rows

VALUE = "value"


def assert_maps(spark, data_type, expression, cases):
    """Check the expression against (input, expected) pairs, with inputs in column ``value``."""
    df = spark.createDataFrame(
        [(value,) for value, _ in cases], f"{VALUE} {data_type}"
    ).coalesce(1)
    assert [row[0] for row in df.select(expression).collect()] == [
        expected for _, expected in cases
    ]


def test_scores_are_rounded_half_even_and_clamped_to_rating_scale(spark):
    cases = [
        (2.25, 2.2),
        (2.35, 2.4),
        (3.45, 3.4),
        (0.25, 0.5),
        (6.25, 5.0),
        (-2.2, 0.5),
    ]
    cases += [(inf, 5.0), (-inf, 0.5), (nan, None), (None, None)]
    assert_maps(spark, "double", ratings.shown_rating(col(VALUE)), cases)


def test_single_precision_scores_are_widened_before_rounding(spark):
    assert_maps(
        spark, "float", ratings.shown_rating(col(VALUE)), [(2.35, 2.3), (2.25, 2.2)]
    )


def test_round_to_one_decimal_matches_bround(spark):
    values_df = spark.range(-2_000, 12_000).selectExpr(
        "stack(2, id / 2000, sin(id) * 6) AS value"
    )
    assert values_df.filter(
        ratings.round_to_one_decimal(col(VALUE)) != bround(VALUE, 1)
    ).isEmpty()


def test_average_rating_is_exact_on_rounding_ties(spark):
    ratings_by_movie = {
        1: [4.0, 4.5],
        2: [2.5] * 7 + [2.0] * 3,
        3: [0.5, 0.6],
        4: [2.2500001],
    }
    rows = [
        (movie_id, rating)
        for movie_id, values in ratings_by_movie.items()
        for rating in values
    ]
    ratings_df = spark.createDataFrame(rows, "movie_id int, rating double")
    averages_df = ratings_df.groupBy("movie_id").agg(average_rating())
    assert collect_sorted_rows(averages_df) == [(1, 4.2), (2, 2.4), (3, 0.6), (4, 2.3)]


def test_optimised_aggregates_match_builtin_equivalents(spark):
    ratings_df = spark.range(30_000).selectExpr(
        "id div 5 AS pair",
        "if(hash(id, 1) > 0, 2.75D + 2.25D * sin(id), (1 + pmod(hash(id), 10)) / 2) AS rating",
        "array(-1, 0, 7, 7, 1L << 51, (1L << 51) + 1, xxhash64(id))[pmod(hash(id, 2), 7)] rated_at",
    )
    decimal_sum = F.sum(col("rating").cast("decimal(18,15)"))
    comparison_df = ratings_df.groupBy("pair").agg(
        (latest_submission() == F.max(struct("rated_at", "rating"))).alias("latest"),
        (F.abs(exact_sum(col("rating")) - decimal_sum) < 1e-14).alias("sum"),
    )
    assert collect_sorted_rows(comparison_df.drop("pair").distinct()) == [(True, True)]


def test_year_is_split_by_regex(spark):
    cases = [
        ("Night Train (1999)", ("Night Train", 1999)),
        ("Night Train  (1999)  ", ("Night Train", 1999)),
        ("(1999)", ("", 1999)),
        ("Twice (1990) (1991)", ("Twice (1990)", 1991)),
        ("No Year Title", ("No Year Title", None)),
        ("Serial (2006-2007) ", ("Serial (2006-2007) ", None)),
        ("End (1999)\n", ("End (1999)\n", None)),
        (None, (None, None)),
    ]
    assert_maps(spark, "string", struct(*titles.split_year(col(VALUE))), cases)


def test_year_is_split_by_position(spark):
    cases = [
        ("Night Train (1999)", ("Night Train", 1999)),
        ("Night Train (1999) ", ("Night Train ", None)),
        ("No Year Title", ("No Yea", None)),
        ("(1999)", ("", 1999)),
        ("1999", ("", None)),
        (None, (None, None)),
    ]
    assert_maps(
        spark, "string", struct(*titles.split_year_by_position(col(VALUE))), cases
    )


def test_genre_names_are_normalised_and_deduplicated(spark):
    cases = [("Drama| drama |ÉPOS", ["drama", "Épos"]), ("(None)||", []), (None, None)]
    assert_maps(spark, "string", titles.parse_genres(col(VALUE)), cases)


def test_quoting_is_validated_strictly_on_lines_of_any_length(spark):
    cases = [
        ("a,,c", True),
        ('"a,""b""",c', True),
        ('a"b', False),
        ('"a"b', False),
        ('"a', False),
    ]
    cases += [('"' + 'x""' * 200_000 + '"', True), ('"a",' * 200_000 + '"', False)]
    assert_maps(spark, "string", csv_lines.is_well_quoted(col(VALUE)), cases)


def test_fields_are_unquoted_with_content_preserved(spark):
    parsed_fields = transform(csv_lines.split_fields(col(VALUE)), csv_lines.field_text)
    cases = [
        (" a ,,007", [" a ", None, "007"]),
        ('"a,""b""","",\\', ['a,"b"', None, "\\"]),
    ]
    assert_maps(spark, "string", parsed_fields, cases)


def test_whole_number_fields_accept_only_ascii_digits(spark):
    cases = [(text, True) for text in ("007", '"7"')]
    cases += [
        (text, False) for text in ("-1", "+1", " 1", "1\n", "1.0", "١", "", '"7', "1,2")
    ]
    is_number = csv_lines.has_fields(col(VALUE), [csv_lines.WHOLE_NUMBER])
    assert_maps(spark, "string", is_number, cases)


def test_epoch_seconds_are_converted_to_utc_dates(spark):
    cases = [
        (0, "1970-01-01"),
        (86_399, "1970-01-01"),
        (86_400, "1970-01-02"),
        (-1, "1969-12-31"),
    ]
    assert_maps(spark, "bigint", utc_day(col(VALUE)).cast("string"), cases)


def test_dot_product_and_norm(spark):
    dot_and_norm = struct(dot(VALUE, VALUE, 2), norm(col(VALUE)))
    assert_maps(
        spark,
        "array<float>",
        dot_and_norm,
        [([3.0, -4.0], (25.0, 5.0)), (None, (None, None))],
    )


def test_site_config_determines_page_url_and_poster(spark):
    site = MovieSite("https://films.example/p", r"img-\d+")
    rows = [("007", "img-x img-12 img-3"), ("8", None)]
    pages_df = spark.createDataFrame(rows, "imdbid string, html string")
    assert collect_sorted_rows(
        pages_df.select(site.page_url(), poster_or_unknown(site.first_poster()))
    ) == [
        ("https://films.example/p007/", "img-12"),
        ("https://films.example/p8/", "Unknown"),
    ]
