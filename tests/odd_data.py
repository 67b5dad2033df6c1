"""A small edge-case dataset for tests. All data, including the corrupted lines, is synthetic.

The data is skewed: one user has a third of the ratings, half of those are duplicates of one row, and nearly every user rated the same movie.
"""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

_ID = pa.int64()
_TEXT = pa.string()
_VECTOR = pa.list_(pa.float32())
_DELIVERY = {"line_id": _ID, "file_name": _TEXT, "line": _TEXT}
_DUMP = {"line_id": _ID, "line": _TEXT}
SCHEMAS = {
    "movie_ratings": {
        "user_id": _ID,
        "movie_id": _ID,
        "rating": pa.float64(),
        "ts": _ID,
    },
    "movies": {"movie_id": _ID, "title": _TEXT, "genres": _TEXT},
    "movie_tags": {"user_id": _ID, "movie_id": _ID, "tag": _TEXT, "ts": _ID},
    "user_vectors": {"user_id": _ID, "features": _VECTOR},
    "movie_vectors": {"movie_id": _ID, "features": _VECTOR},
    **dict.fromkeys(("rating_lines", "tag_lines", "movie_lines"), _DELIVERY),
    **dict.fromkeys(
        ("user_factor_lines", "movie_factor_lines", "prediction_lines"), _DUMP
    ),
}

MAX_INT64 = 2**63 - 1
USER_IDS = [*range(1, 58), 7_000_000_000_001, MAX_INT64, -5]
MOVIE_IDS = [*range(10, 138), 2**40, MAX_INT64]
HOT_USER, HOT_MOVIE = 1, 10
START_OF_2021_TS = 1_609_459_200
HOT_TIMESTAMP = START_OF_2021_TS + 70_000_000


def write(output_dir, tables):
    """Write every table as Parquet and return the directory path. Tables missing from ``tables`` are written empty."""
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def build_tables():
    rng = np.random.default_rng(7)
    return {
        "movie_ratings": _make_ratings(rng),
        "movies": _make_movies(),
        "movie_tags": _make_tags(rng),
        "user_vectors": _make_vectors(rng, [*USER_IDS[:45], *USER_IDS[-3:], 999]),
        "movie_vectors": _make_vectors(rng, [*MOVIE_IDS[:115], *MOVIE_IDS[-2:], 5]),
        "rating_lines": _make_line_rows("ratings", _make_rating_lines(rng)),
        "tag_lines": _make_line_rows("tags", _TAG_LINES),
        "movie_lines": _make_line_rows("movies", _MOVIE_LINES),
        "user_factor_lines": list(
            enumerate(_make_factor_lines(rng, [*USER_IDS[:20], 999]))
        ),
        "movie_factor_lines": list(
            enumerate(_make_factor_lines(rng, [*MOVIE_IDS[:20], 5]))
        ),
        "prediction_lines": list(enumerate(_make_prediction_lines(rng))),
    }


def _random_choice(rng, values):
    return values[rng.integers(len(values))]


def _make_ratings(rng):
    def make_rating(user):
        timestamp = (
            START_OF_2021_TS
            + _random_choice(rng, [-1, 0, 1])
            + 20_000_000 * int(rng.integers(-3, 4))
        )
        return (
            user,
            _random_choice(rng, MOVIE_IDS),
            int(rng.integers(1, 11)) / 2,
            timestamp,
        )

    rows = [make_rating(user) for user in USER_IDS for _ in range(rng.integers(0, 20))]
    rows += [(user, HOT_MOVIE, 4.0, HOT_TIMESTAMP) for user in USER_IDS[5:]]
    rows += (
        [make_rating(HOT_USER) for _ in range(150)]
        + [(HOT_USER, 11, 3.0, START_OF_2021_TS)] * 150
        + rows[::9]
    )
    rows += [
        (2, 12, 5.0, ts)
        for ts in (-1, 0, 253_402_300_799, 253_402_300_800, MAX_INT64, -MAX_INT64 - 1)
    ]
    rows += [
        (3, 12, rating, 5)
        for rating in (None, 0.0, -1.0, 5.5, 3.25, float("nan"), float("inf"))
    ]
    return rows + [
        (None, 12, 3.0, 5),
        (3, None, 3.0, 5),
        (888, 12, 3.0, None),
        *[(None, None, None, None)] * 2,
    ]


def _make_movies():
    genres = [
        "Drama",
        "Drama|Comedy",
        " Comedy |Comedy||drama",
        None,
        "",
        "(no genres listed)",
        "War|\tWar",
        "|",
    ]
    titles = ["Plain (1999)", None, "", 'Say "Hi", Then (2001)', "  Été \\ 2 "]
    return [
        (movie, titles[movie % 5], genres[movie % 8])
        for movie in [*MOVIE_IDS[:-8], 3, 5]
    ]


def _make_tags(rng):
    texts = [
        "The Heist",
        "heist, COMEDY",
        "it's  on",
        "it’s",
        " slow ",
        "Slow",
        "",
        "  ",
        None,
        "NA",
        "42",
        "ÉTÉ",
    ]
    texts += [
        "café",
        "a b\tc",
        "Тихий фильм",
        "静かな映画 🍿",
        "￮",
        "long " * 3000 + "tail",
    ]
    rows = [
        (1, _random_choice(rng, MOVIE_IDS), _random_choice(rng, texts), 5)
        for _ in range(300)
    ]
    rows += [(1, HOT_MOVIE, "again", 5)] * 450 + [
        (None, HOT_MOVIE, text, None) for text in texts
    ]
    return rows + [(1, None, "x", 5)]


def _make_vectors(rng, ids):
    vectors = rng.normal(0.2, 0.3, (len(ids), 64))
    vectors[2::3] = vectors[2]
    vectors[[1, 6]] = 0
    return list(zip(ids, vectors.tolist()))


def _make_line_rows(file_prefix, lines):
    file_names = [
        f"{file_prefix}_2025-01-0{day}_00{part}.csv"
        for day, part in ((3, 0), (1, 0), (1, 1))
    ] + ["undated.csv"]
    return [
        (3 * i, file_names[i * len(file_names) // len(lines)], line)
        for i, line in enumerate(lines)
    ][::-1]


def _make_rating_lines(rng):
    lines = [
        "userId,movieId,rating,timestamp",
        "userId,movieId,rating,timestamp\r",
        "",
        "\r",
        "   ",
        "\t",
        ",,,",
    ]
    lines += [
        '"4","12","4","9"\r',
        "4,12,4.0,9",
        "004,12,04.00,9",
        "4,12,4.5,9",
        "4,12,4,9\r\r",
        "4,12,4,9\n",
    ]
    lines += [
        f"4,12,{rating},9"
        for rating in (
            "four",
            "NaN",
            "3,5",
            "9.0",
            "4.",
            ".5",
            "0.4",
            "4e0",
            " 4",
            "4d",
            '"4',
        )
    ]
    lines += [
        f"{user},12,4,9"
        for user in (
            "",
            "-4",
            "+4",
            "4.0",
            "٤",
            MAX_INT64,
            MAX_INT64 + 1,
            '4"',
            '"4"4',
            '""4""',
        )
    ]
    lines += [
        "4;12;4;9",
        "4,12,4",
        "4,12,4,9,",
        f"4,12,4,{MAX_INT64}",
        "4,12,4,2025-01-03",
    ]
    lines += [
        f"{user},{HOT_MOVIE},{rating},{HOT_TIMESTAMP}"
        for user, rating in ((9, 4), (8, 1), (7, 5), (7, 2))
    ]
    lines += [
        f"{_random_choice(rng, [*USER_IDS, 500, 501])},{_random_choice(rng, MOVIE_IDS)},3.5,{i * 9_000_000}"
        for i in range(200)
    ]
    return lines + ["500,11,5,86399"] * 120


_TAG_LINES = [
    "userId,movieId,tag,timestamp",
    *(
        f"1,10,{tag},5"
        for tag in (
            "plain",
            " padded ",
            "",
            '""',
            '""""',
            "NA",
            "null",
            "back\\",
            '"back\\"',
            "É🍿",
        )
    ),
    *(
        f"1,10,{tag},5\r"
        for tag in (
            '"a, b"',
            '"say ""hi"", twice"',
            "in\rside",
            '"' + 'long, ""' * 9000 + '"',
        )
    ),
    *(
        f"1,10,{tag},5"
        for tag in (
            '"never closed',
            'stray"quote',
            '"closed" early',
            "un,quoted",
            ' "late"',
        )
    ),
    ",10,x,5",
    "",
]

_MOVIE_LINES = [
    "movieId,title,genres",
    "10,First (2000),Drama",
    '10,"Second, The (2000)",\r',
    '10,"Never closed,Drama',
    "11,,",
    "12,,",
    "40,Plain (1999),Drama",
    "9000,,",
    '9001,"A ""New"" One",War|Drama',
    "n/a,Nameless,Drama",
    "13,Short",
    " ",
]


def _make_factor_lines(rng, ids):
    def make_line(key, *leading_values, length=64):
        values = [
            *leading_values,
            *map(repr, rng.normal(0, 0.3, length - len(leading_values)).tolist()),
        ]
        return f"Row(id={key}, features=[{', '.join(values)}])"

    valid_lines = [make_line(key) for key in ids] + [
        make_line(ids[0], "-3.5e-05", "2", "1E+0"),
        make_line(MAX_INT64),
    ]
    valid_lines += [
        valid_lines[3].replace(f"id={ids[3]},", f"id={key},") for key in (701, 702)
    ]
    invalid_lines = [
        make_line(ids[1], value)
        for value in ("nan", "inf", "1e999", "+1.0", "1.0f", "")
    ]
    invalid_lines += [
        make_line(ids[1], length=63),
        make_line(ids[1], length=65),
        make_line(ids[1], length=0),
        make_line(MAX_INT64 + 1),
        make_line(-1),
    ]
    return (
        valid_lines
        + invalid_lines
        + [
            make_line(ids[1])[:-9],
            make_line(ids[1]) + "\r",
            make_line(ids[1]) + "\n",
            " " + make_line(ids[1]),
            "",
        ]
    )


def _make_prediction_lines(rng):
    def make_line(user, movies):
        return f"Row(userId={user}, movieId={movies})"

    lines = [
        make_line(user, rng.permutation(MOVIE_IDS)[: rng.integers(1, 130)].tolist())
        for user in USER_IDS[:40]
    ]
    lines += [
        make_line(6, [HOT_MOVIE, 11, HOT_MOVIE]),
        make_line(7, []),
        make_line(777, [4, 10]),
        make_line(8, [*range(9000, 14000), 10]),
    ]
    return lines + [
        make_line(9, [MAX_INT64 + 1]),
        make_line(MAX_INT64, [MAX_INT64]),
        make_line(9, [10])[:-1],
        make_line(9, [-1]),
        "",
    ]
