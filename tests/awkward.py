"""Small edge-case input tables with as much skew and dirty data as the schemas allow.

All data is synthetic, including the deliberately malformed lines.
"""

import random
from datetime import UTC, datetime, timedelta

from matinee.schemas import (
    MOVIE_GENRE_SLOTS,
    RATED_MOVIE_SLOTS,
    SAMPLE_FIELDS,
    USER_GENRE_SLOTS,
)

HUGE_ID = 2**61 + 1
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
LINE_SEPARATOR = "\N{LINE SEPARATOR}"
# CLAPPER sorts after WIDE_Z by code point, but before it by UTF-16 code unit.
CLAPPER = "\N{CLAPPER BOARD}"
WIDE_Z = "\N{FULLWIDTH LATIN CAPITAL LETTER Z}"

MOVIES = [
    (1, "Heat (1995)", "Action|Crime|Thriller"),
    (2, f"\t Padded{WIDE_SPACE} (1971){NO_BREAK_SPACE}", "Drama|Drama|"),
    (3, None, None),
    (4, "", ""),
    (5, "Ab", "drama| Comedy|Comedy"),
    (6, "(2001)", f"Sci-Fi|Film-Noir|{CLAPPER}"),
    (7, "Brackets [0042]", f"{WIDE_Z}|IMAX"),
    (8, "Open ended (1988-)", "Thriller|Action"),
    (9, 'Comma, "quote" (\N{ARABIC-INDIC DIGIT ONE}995)', "|"),
    (10, f"Emoji {CLAPPER}1984{CLAPPER}", "Crime|It's `odd`.\\"),
    (11, "1999)", "War"),
    (12, f"Never rated{LINE_SEPARATOR}2005.", "Western"),
    (157, "Probe (1960)", "Comedy|Romance"),
    (158, "Other probe (1961)", "Romance|Comedy"),
    (HUGE_ID, "x" * 5000 + " (2016)", "Horror"),
]
RATED_MOVIES = [*range(1, 12), 157, 158, 404, HUGE_ID]
SAMPLE_GENRES = [
    "Film-Noir",
    "Musical",
    "Drama",
    "drama",
    " Comedy",
    "",
    None,
    'a,"b" \\',
    "Épopée ",
    "War",
]

RATING_LINES = [
    "1,1,4.5,2000000000",
    "1,1,4.5,2000000000",
    '"2","3","4.0","978300019"',
    '2,4,"",',
    "900,1,2.0,100",
    "900,2,1.0,99",
    "900,3,,",
    "007,999999999999999999,123456789012345678.5,0",
    "1,1000000000000000000,4,5",
    "userId,movieId,rating,timestamp",
    *[
        "",
        " ",
        ",,,",
        "1,2,3",
        "1,2,3,4,",
        "1,2,NaN,4",
        "-1,2,3,4",
        "1,2,3.,4",
        "1,2,.5,4",
        "1, 2,3,4",
    ],
    *[
        '1,2,"3,4',
        '1,"2"x,3,4',
        "1,2,1e1,4",
        "1,2,3,\N{ARABIC-INDIC DIGIT ONE}",
        f"1,2,3,4{LINE_SEPARATOR}",
    ],
    "1,2,3,4" * 3000,
]
MOVIE_LINES = [
    '1,"Good, the ""Bad"" (1966)",Western',
    *[
        '"2", spaced ,',
        '3,"",""',
        '4,"""",","',
        f"5,back\\slash{LINE_SEPARATOR},{CLAPPER}",
        "6,0114709,862",
    ],
    *[
        '7,"unclosed,Drama',
        '8,in"side,Drama',
        '9,"a"b,c',
        ",No id,Drama",
        "10,two",
        "11,a,b,c",
        "",
    ],
    '12,"' + 'long "" ' * 20_000 + '",Drama',
    '13,"' + 'long "" ' * 20_000,
]
VECTOR_LINES = [
    f"{prefix} 0 0 0 0 0 0 0 -0.0 1.5E-3"
    for prefix in (
        *[
            "1:1",
            "1:2",
            "77:3.4028235e38",
            "78:1e-60",
            "0079:-2e+2",
            "1:3.5e38",
            "2:-1e999",
            "3:NaN",
        ],
        *["4:+1", "5:.5", "6:1 ", "7:1 2", "x:1", ":1", "-8:1", "1:2:3", "9:1f"],
    )
] + ["", "10:", "11:1 2 3"]


def tables():
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(1)
    start = datetime(2020, 1, 1, tzinfo=UTC)
    texts = [
        None,
        "",
        " ",
        "a  b ",
        "A\tb a",
        f"a{NO_BREAK_SPACE}b",
        "é e\N{COMBINING ACUTE ACCENT}",
        "a\nb " * 900,
    ]
    return {
        "ratings": _make_ratings(rng),
        "movies": MOVIES,
        "links": [
            (1, "0114709", "862"),
            (2, "0000002", None),
            (3, "", "862"),
            (404, None, ""),
            (999, "9", None),
        ],
        "movie_vectors": _make_movie_vectors(rng),
        "file_lines": _make_file_lines(),
        "stream_lines": [
            (start + timedelta(microseconds=999_999 * (i % 4)), text)
            for i, text in enumerate(texts * 3)
        ],
        "documents": list(enumerate(texts * 2)),
        "training_samples": _make_samples(
            rng, 90, [1, 1, 1, 2, 3, 1200], [1, 1, 2, HUGE_ID]
        ),
        "test_samples": _make_samples(
            rng, 30, [1, 2, 1200, 1201, HUGE_ID], [1, 5, HUGE_ID + 1]
        ),
        "movie_weights": [(movie_id, _make_vector(rng)) for movie_id in (1, 2, 1200)],
        "user_weights": [(user_id, _make_vector(rng)) for user_id in (1, HUGE_ID)],
        "genre_weights": [
            (genre, _make_vector(rng)) for genre in ("Film-Noir", "Musical", "Drama")
        ],
        "score_log": _make_score_log(rng),
    }


def _make_ratings(rng):
    def make_rating_row(user_id):
        movie_id = 1 if rng.random() < 0.33 else rng.choice(RATED_MOVIES)
        rating = rng.choice([None, 0.0, 0.5, 2.0, 3.0, 3.25, 3.3, 3.5, 4.0, 5.0, 10.0])
        return (
            user_id,
            movie_id,
            rating,
            rng.choice(
                [None, 0, -5, 978_300_019, 1_112_486_027, rng.randrange(10**10)]
            ),
        )

    rows = [
        make_rating_row(user_id)
        for user_id in [7] * 350 + [HUGE_ID] * 101 + [1, 2, 2, 3, 3, 3]
    ]
    rows += [make_rating_row(rng.randrange(10, 40)) for _ in range(150)]
    rows += [(8, 2, 4.5, 1_000_000_000)] * 260 + [make_rating_row(8) for _ in range(20)]
    rows += [
        (900, 1, 5.0, 100),
        (900, 2, 4.0, 100),
        (900, 3, 4.0, None),
        (901, 500, None, 1),
        (901, 501, 4.0, 2),
    ]
    rows += [(902, 502, rating, 3) for rating in (3.0, 3.25)] + [
        (903, 503, rating, 3) for rating in (3.1, 3.25)
    ]
    rows += [(904, 1, 4.0, 1), (904, 504, 1234.5, 2)]
    rng.shuffle(rows)
    return rows


def _make_vector(rng):
    return [rng.gauss(0, 1) for _ in range(10)]


def _make_movie_vectors(rng):
    duplicate_vector = _make_vector(rng)
    rows = [
        (movie_id, _make_vector(rng))
        for movie_id in (1, 4, 5, 6, HUGE_ID, *range(600, 630))
    ]
    rows += [(movie_id, duplicate_vector) for movie_id in (2, 157, *range(700, 725))]
    rows += [(movie_id, [0.0] * 10) for movie_id in (3, 158)]
    return [
        *rows,
        (8, [-0.0] * 10),
        (9, [value + 0.01 for value in duplicate_vector]),
        (10, [1e-30] * 10),
        (12, [1e30] * 10),
    ]


def _make_file_lines():
    valid_sample = dict.fromkeys(SAMPLE_FIELDS.names, "1")
    overrides = [
        *[
            {},
            dict.fromkeys(valid_sample, ""),
            dict.fromkeys(valid_sample, '""'),
            {"label": "01"},
            {"user_genre5": '" a,""b"'},
        ],
        *[
            {"label": "2"},
            {"release_year": "2147483648"},
            {"ts": "1.0"},
            {"rating": "x"},
            {"user_genre5": "a,b"},
        ],
    ]
    lines_by_feed = {
        "ratings": ["1,2,3,4", *RATING_LINES],
        "movies": ["movieId,title,genres", *MOVIE_LINES],
        "links": ["movieId,imdbId,tmdbId", *MOVIE_LINES],
        "samples": [
            ",".join(valid_sample),
            *[",".join((valid_sample | override).values()) for override in overrides],
        ],
        "vectors": VECTOR_LINES,
    }
    rows = [
        (feed, f"{feed}.txt", *line)
        for feed, lines in lines_by_feed.items()
        for line in enumerate(lines, start=1)
    ]
    return [(line_id, *row) for line_id, row in enumerate(rows, start=1)]


def _make_samples(rng, num_samples, movie_ids, user_ids):
    return [
        {
            "sample_id": sample_id,
            "movie_id": rng.choice(movie_ids),
            "user_id": rng.choice(user_ids),
            "label": rng.randrange(2),
            "rating": rng.choice([None, 0.1 + 0.2, 1e-7]),
            "release_year": rng.choice([None, 1995]),
            "movie_rating_count": rng.choice([None, 0, 3, HUGE_ID]),
            "movie_avg_rating": rng.choice([None, rng.random() * 5]),
            **{
                slot: rng.choice([None, None, *movie_ids]) for slot in RATED_MOVIE_SLOTS
            },
            **{
                slot: rng.choice(SAMPLE_GENRES)
                for slot in MOVIE_GENRE_SLOTS + USER_GENRE_SLOTS
            },
        }
        for sample_id in range(1, num_samples + 1)
    ]


def _make_score_log(rng):
    scores = [
        None,
        0.0,
        0.5,
        1.0,
        1e-12,
        0.00125,
        0.00135,
        0.075,
        1 / 199,
        57 / 199,
        198 / 199,
    ]
    entries = [
        (
            "mixed",
            rng.choice([0, 1, None]),
            rng.choice([rng.random(), rng.choice(scores)]),
        )
        for _ in range(200)
    ]
    entries += [
        ("only likes", 1, 0.4),
        ("Only Likes", 0, 0.4),
        ("no feedback", None, 0.4),
        ("", 1, 1.0),
        ("", 0, 1.0),
    ]
    rows = [(score_id, *entry) for score_id, entry in enumerate(entries, start=1)]
    return rows + rows[:20] + rows[-1:] * 100
