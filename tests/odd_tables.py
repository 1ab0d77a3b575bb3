"""Small input tables of edge cases. All data, including the malformed text, is synthetic."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from functools import cache
from math import inf, nan
from random import Random

import pyarrow as pa

START = datetime(2024, 1, 1, tzinfo=UTC)
EPOCH = int(START.timestamp())
RANK, ITERATIONS, PENALTY = 3, 4, 0.1

# Includes IDs that collide in 32 bits, the int64 bounds, and IDs shared by users and movies.
USERS = [*range(56), -7, 2**32 + 1, 2**63 - 1, -(2**63)]
MOVIES = [*range(36), -3, 2**32 + 2, 2**63 - 1, -(2**63)]
EDGE_CASE_IDS = [
    "007",
    "7 ",
    " 7",
    "+7",
    "7.0",
    "tmp-7",
    "",
    "٧",
    "99999999999999999999",
]
TITLES = [
    *(
        "Night Train (1999)",
        "Padded  (2001)  ",
        "No Year",
        "(1999)",
        "",
        " ",
        "abc",
        None,
    ),
    *(
        "Range (2006-2007)",
        "Twice (1990) (1991)",
        "Arabic (١٩٩٩)",
        "Tab\t(1999)",
        "End (1999)\n",
    ),
    *(
        'Say "hi", 🎬 (1984)',
        "back\\slash\\",
        '\\"',
        "two\nlines",
        "crlf\r\nend\r",
        "#hash",
        '"',
    ),
    *(
        "\ufeffmark",
        "nul\0",
        "null",
        "\\N",
        "\U0001f3ac",
        "～",
        "long " * 3000 + "(1970)",
    ),
]
GENRES = [
    "Drama",
    "drama| Drama |Comedy",
    "(none)",
    "",
    "|",
    "ÉPOS|Sci-Fi",
    "Comedy|(NONE)",
    None,
]

_POSTER_URL_PREFIX = "https://img.media.example/images/M"
_PAGES = [
    *(
        None,
        "",
        "<h1>503</h1>",
        _POSTER_URL_PREFIX,
        "https://imgXmedia.example/images/M/fake.jpg",
    ),
    *(
        f'<img src="{_POSTER_URL_PREFIX}/a.jpg">',
        f"z <img src='{_POSTER_URL_PREFIX}/0.jpg'>",
        f"{_POSTER_URL_PREFIX}/b.jpg?w=1",
    ),
    f"{_POSTER_URL_PREFIX}/é.jpg {_POSTER_URL_PREFIX}/c@,_.jpg {_POSTER_URL_PREFIX}/c@,_.jpg {_POSTER_URL_PREFIX.upper()}/D.JPG",
    "filler " * 40_000 + f"{_POSTER_URL_PREFIX}/last.jpg",
]
_RATING_LINES = [
    *("1,2,3.5,100", "1,2,3.5,100", '"1","2","4","5"', "007,0,5.000,0", "1,2,0.5,3"),
    *(
        "",
        " ",
        "1,2,3",
        "1,2,3,4,5",
        "1,2,3,5,4",
        ",2,3,4",
        '1,"",3,4',
        "1,2,3,",
        ",,,",
    ),
    *('1,"2,3,4', '1,2"2,3,4', '"1"1,2,3,4', '1,2,"3,5",4', '"1""",2,3,4', '"'),
    *(
        "-1,2,3,4",
        "+1,2,3,4",
        "1,2,3.,4",
        "1,2,.5,4",
        "1,2,3e0,4",
        "1,2,NaN,4",
        "1,2,3,4 ",
    ),
    *(
        "1,2,3,4\r",
        "١,2,3,4",
        f"{2**63},2,3,4",
        f"{2**63 - 1},2,3,4",
        f"{'0' * 40}1,2,3,4",
    ),
    *("1,2,0,4", "1,2,5.01,4", f"1,2,{'9' * 400},4", "userId,movieId,rating,timestamp"),
]
_CATALOGUE_LINES = [
    *(
        "1,Plain,Drama",
        "1,Plain,Drama",
        "1,Other,",
        '2,"A, B ""C""",""',
        '"3",\\,"\\"',
        "03,x,y",
    ),
    *(
        " 4,é,🎬",
        ",no,id",
        '"",no,id',
        "5,short",
        "5,a,b,c",
        '6,"open,x',
        '6,a"b,x',
        "",
    ),
    '7,"' + 'quote "" and, comma ' * 5_000 + '",long',
]

_LONG = pa.int64()
_TEXT = pa.string()
_DOUBLE = pa.float64()
_TIME = pa.timestamp("us", "UTC")
_INT, _FLOATS = pa.int32(), pa.list_(pa.float32())
_RATING_COLUMNS = {
    "user_id": _LONG,
    "movie_id": _LONG,
    "rating": _DOUBLE,
    "rated_at": _LONG,
}
_MOVIE_COLUMNS = {"id": _TEXT, "title": _TEXT, "genres": _TEXT}
_MOVIE_DETAIL_COLUMNS = {
    "released": _INT,
    "poster_link": _TEXT,
    "avg_rating": _DOUBLE,
    "num_of_ratings": _INT,
}


@cache
def odd_tables() -> dict[str, pa.Table]:
    """Return all edge-case input tables by name, generated from a fixed seed."""
    rng = Random(7)
    export = _generate_export(rng)
    return {
        "ratings": _table(export, **_RATING_COLUMNS),
        "rating_feed": _table(
            _generate_feed(rng, export), **_RATING_COLUMNS, received_at=_TIME
        ),
        "movies": _table(_generate_movies(rng), **_MOVIE_COLUMNS),
        "links": _table(_generate_links(rng), id=_TEXT, imdbid=_TEXT, tmdbid=_TEXT),
        "title_pages": _table(
            _generate_pages(rng), url=_TEXT, html=_TEXT, fetched_at=_TIME
        ),
        "upload_lines": _table(
            _generate_uploads(rng), file_name=_TEXT, line_no=_LONG, raw_line=_TEXT
        ),
        "refresh_requests": _table(
            _generate_requests(rng),
            request_id=_LONG,
            user_ref=_TEXT,
            requested_at=_TIME,
        ),
        "stored_movies": _table(
            _generate_stored_movies(rng), **_MOVIE_COLUMNS, **_MOVIE_DETAIL_COLUMNS
        ),
        "stored_predictions": _table(
            _generate_prediction_lists(rng),
            id=_TEXT,
            movie_ids=pa.list_(_LONG),
            predicted_ratings=_FLOATS,
        ),
        "user_factors": _table(
            _generate_vectors(rng, USERS), user_id=_LONG, features=_FLOATS
        ),
        "movie_factors": _table(
            _generate_vectors(rng, MOVIES), movie_id=_LONG, features=_FLOATS
        ),
        "model_params": _table(
            [(RANK, ITERATIONS, PENALTY)],
            factor_rank=_INT,
            max_iter=_INT,
            reg_param=_DOUBLE,
        ),
    }


def _table(rows: list[tuple], **column_types: pa.DataType) -> pa.Table:
    return pa.table(list(zip(*rows)), pa.schema(column_types))


def _with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    """Add duplicates and shuffle, skewing the result so the first row is about a third of it."""
    rows = [*rows, *rng.sample(rows, len(rows) // 10), *[rows[0]] * (len(rows) // 2)]
    return rng.sample(rows, len(rows))


def _random_rating(rng: Random) -> float:
    return rng.choice([*(half_stars / 2 for half_stars in range(1, 11)), 2.25, 4.75])


def _generate_export(rng: Random) -> list[tuple]:
    """Generate skewed ratings: users 0 and 5 rate most movies, and all users rate movie 0."""
    pairs = [
        (user, movie)
        for user in USERS
        for movie in MOVIES
        if movie == 0
        or rng.random() < (0.9 if user in (0, 5) else 0.6 if movie < 9 else 0.1)
    ]
    timestamps = [
        EPOCH - days * 86_400 - second for days in (0, 1, 31, 400) for second in (0, 1)
    ]
    rows = [
        (*pair, _random_rating(rng), rng.choice(timestamps))
        for pair in [*pairs, *pairs[::3]]
    ]
    rows += [
        (1, 1, invalid, EPOCH + 9)
        for invalid in (None, nan, inf, -inf, 0.0, -1.0, 0.49, 5.01)
    ]
    rows += [
        (None, 1, 3.0, 1),
        (1, None, 3.0, 1),
        (1, 1, 3.0, None),
        (None, None, None, None),
    ]
    rows += [
        (2, 2, _random_rating(rng), ts)
        for ts in (0, -1, EPOCH * 1000, 2**63 - 1, -(2**63))
    ]
    rows += [
        (3, 3, 1.0, 4_102_444_799),
        (3, 3, 2.0, 4_102_444_800),
        (4, 20, 3.3, EPOCH),
    ]
    constant_ratings = [(user, 500, 3.5, EPOCH) for user in USERS[:30]]
    disconnected_ratings = [
        (900, 900, 4.0, 5),
        (901, 900, 4.5, 5),
        (902, 901, 1.0, 5),
        (902, 0, nan, 5),
    ]
    return _with_duplicates(rng, [*rows, *constant_ratings, *disconnected_ratings])


def _random_timestamp(rng: Random) -> datetime:
    """Return a timestamp within a microsecond of a ten-minute mark to test exact boundaries."""
    day = rng.choice([0, 0, 1, 3])
    minutes = 10 * rng.randrange(-3, 12)
    return START + timedelta(
        days=day, minutes=minutes, microseconds=rng.choice([-1, 0, 0, 1])
    )


def _generate_feed(rng: Random, export: list[tuple]) -> list[tuple]:
    rows = []
    for _ in range(300):
        user = rng.choice([1, rng.choice([*USERS, 700]), rng.choice(USERS)])
        received_at = _random_timestamp(rng)
        delay = rng.choice([0, 0, 5, 3_600, 86_400, 86_401, -1])
        rated_at = int(received_at.timestamp()) - delay
        rows.append(
            (
                user,
                rng.choice([*MOVIES, 700]),
                _random_rating(rng),
                rated_at,
                received_at,
            )
        )
    redelivered = [
        (*row[:4], row[4] + timedelta(hours=rng.choice([1, 23]))) for row in rows[:60]
    ]
    replayed = [
        (*row, _random_timestamp(rng)) for row in export if row[0] in (1, 2, None)
    ]
    return _with_duplicates(
        rng, [*rows, *redelivered, *replayed, (900, 1, None, 1, START)]
    )


def _random_movie_id(rng: Random) -> str | None:
    return rng.choice(
        [*map(str, range(20, 50)), *map(str, MOVIES), *EDGE_CASE_IDS, "900", None]
    )


def _generate_movies(rng: Random) -> list[tuple]:
    rows = [(_random_movie_id(rng), title, rng.choice(GENRES)) for title in TITLES * 4]
    return _with_duplicates(rng, rows)


def _generate_links(rng: Random) -> list[tuple]:
    imdb_ids = [*(f"{i:03}" for i in range(40)), "7", "", None]
    rows = [
        (_random_movie_id(rng), rng.choice(imdb_ids), rng.choice(["1", "", None]))
        for _ in range(120)
    ]
    return _with_duplicates(rng, rows)


def _generate_pages(rng: Random) -> list[tuple]:
    urls = [f"https://titles.example/title/tt{i:03}/" for i in range(35)]
    urls += [urls[1].rstrip("/"), urls[2].upper(), "https://titles.example/title/tt/"]
    timestamps = [
        START,
        START,
        START + timedelta(microseconds=1),
        datetime(1960, 1, 1, tzinfo=UTC),
    ]
    rows = [(rng.choice(urls), html, rng.choice(timestamps)) for html in _PAGES * 10]
    return _with_duplicates(rng, rows)


def _generate_uploads(rng: Random) -> list[tuple]:
    files = {
        "a/ratings.csv": ["\ufeffuserId,movieId,rating,timestamp", *_RATING_LINES],
        "b/ratings.csv": ["9,9,4.0,9", "8,8,4.0,8"],
        "header-only/ratings.csv": ['broken"header'],
        "a/movies.csv": ["id,title,genres", *_CATALOGUE_LINES],
        "b/links.csv": ["1,2,3", *_CATALOGUE_LINES],
        "a/other_ratings.csv": ["header", "1,2,3,4", ""],
    }
    rows = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    return rng.sample(rows, len(rows))


def _generate_requests(rng: Random) -> list[tuple]:
    user_refs = [
        *["1"] * 20,
        *map(str, USERS[::3]),
        str(USERS[-1]),
        *EDGE_CASE_IDS,
        "12345",
        None,
    ]
    rows = [
        (i, user_refs[i % len(user_refs)], _random_timestamp(rng)) for i in range(150)
    ]
    return _with_duplicates(rng, rows)


def _generate_stored_movies(rng: Random) -> list[tuple]:
    ids = [
        *(str(movie) for movie in MOVIES if movie not in (4, 21, 22)),
        *EDGE_CASE_IDS,
        "500",
        "777",
    ]
    return [
        (
            movie,
            TITLES[i % len(TITLES)],
            rng.choice(GENRES),
            rng.choice([1999, 0, -5, None]),
            rng.choice(
                [None, "Unknown", "unknown", "", f"{_POSTER_URL_PREFIX}/old.jpg"]
            ),
            *rng.choice([(None, None), (2.5, 4)]),
        )
        for i, movie in enumerate(ids)
    ]


def _generate_prediction_lists(rng: Random) -> list[tuple]:
    scores = [
        None,
        nan,
        inf,
        -inf,
        2.25,
        2.35,
        0.45,
        0.44,
        5.04,
        5.06,
        -2.2,
        3.0,
        3.75,
        3e38,
    ]
    rows = [
        (
            user,
            rng.choices([*MOVIES, 777, None], k=rng.randrange(12)),
            rng.choices(scores, k=rng.randrange(12)),
        )
        for user in [*map(str, USERS[8::2]), *EDGE_CASE_IDS, "555"]
    ]
    rated_ids = [*MOVIES, 500, 900, 901]
    null_or_empty_rows = [
        ("0", None, None),
        ("1", [], []),
        ("2", None, [1.0]),
        ("3", [1], None),
    ]
    return [
        *rows,
        *null_or_empty_rows,
        ("4", [1, 1, 1], [nan, 2.0, 3.0]),
        ("6", rated_ids, [3.0] * len(rated_ids)),
    ]


def _generate_vectors(rng: Random, ids: list[int]) -> list[tuple]:
    """Generate factors in steps of 0.25 so scores are exact and often tie. Skip every eighth ID."""
    vectors = [[rng.randrange(-2, 8) / 4 for _ in range(RANK)] for _ in ids]
    vectors[2] = [0.0] * RANK
    vectors[3] = [2 * value for value in vectors[1]]
    vectors[10:24] = [vectors[1]] * 14
    return [row for i, row in enumerate(zip(ids, vectors)) if i % 8 != 5]
