"""Small synthetic raw tables with skewed keys, dirty data and edge cases."""

import math
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

TIMESTAMP = pa.timestamp("us", "UTC")
RATING_FIELDS = {
    "user_id": pa.int64(),
    "movie_id": pa.int64(),
    "rating": pa.float64(),
    "ts": pa.int64(),
}
MOVIE_FIELDS = {"movie_id": pa.int64(), "title": pa.string(), "genres": pa.string()}
LINE_FIELDS = {"file_name": pa.string(), "line_no": pa.int64(), "raw_line": pa.string()}
CHANGE_FIELDS = {
    "change_id": pa.int64(),
    **MOVIE_FIELDS,
    "is_deleted": pa.bool_(),
    "changed_at": TIMESTAMP,
}
TABLE_SCHEMAS = {
    "ratings": RATING_FIELDS,
    "movies": MOVIE_FIELDS,
    "rating_feed": {**RATING_FIELDS, "arrived_at": TIMESTAMP},
    "movie_changes": CHANGE_FIELDS,
    "rating_lines": LINE_FIELDS,
    "movie_lines": LINE_FIELDS,
}

USER_IDS = [*range(-3, 200), 2**40, 2**63 - 1, -(2**63)]
MOVIE_IDS = [7, 2**63 - 1, -1, 0, 2**32 + 7, *range(8, 20)]
ORPHAN_MOVIE_IDS = [100, 101, 102]
TITLES = [
    None,
    "",
    "Velmor, The (1987)",
    'Say "yal", twice (2001)  ',
    "Back\\slash (19999)",
    "Féerie 🎬 (0042)",
    "Velmor, The (1987)",
    "Wide digits (１９８７)",
    "Not last (1990) cut",
]
GENRES = [
    "Heist|Heist|Dance",
    None,
    "",
    "Heist|",
    "(no genres listed)",
    "(no genres listed)|Dance",
    "heist| Heist|Féerie",
    "Dance|Féerie|Heist|🎬|ﬁlm",
    "(No Genres Listed)",
    "Heist",
]
VALID_RATINGS = [step / 2 for step in range(1, 11)] + [2.75, 4.125]
INVALID_RATINGS = [None, math.nan, 0.0, -1.0, 5.5, math.inf]

FEED_START = datetime(2024, 12, 29, tzinfo=UTC)
NEW_YEAR_2020 = 1_577_836_800
SECONDS_PER_DAY = 86_400


def generate_tables(seed=5):
    """Generate rows for every table, keyed by table name."""
    rng = random.Random(seed)
    ratings = _generate_ratings(
        rng, 2_600, NEW_YEAR_2020 - 400 * SECONDS_PER_DAY, 2_200 * SECONDS_PER_DAY
    )
    ratings += [(300 + user, 9, 5.0, NEW_YEAR_2020 + user - 25) for user in range(110)]
    ratings += [
        (300 + user, 10, 4.5, NEW_YEAR_2020 + 30 * SECONDS_PER_DAY)
        for user in range(100)
    ]
    movies = [
        (movie_id, TITLES[index % len(TITLES)], GENRES[index % len(GENRES)])
        for index, movie_id in enumerate([*MOVIE_IDS, 999])
    ]
    recent = _generate_ratings(
        rng,
        1_900,
        int(FEED_START.timestamp()) - 9 * SECONDS_PER_DAY,
        16 * SECONDS_PER_DAY,
    )
    feed = [
        (*row, _random_timestamp(rng, 6 * SECONDS_PER_DAY * 1000))
        for row in recent + rng.sample(ratings, 300)
    ]
    changes = [
        (
            change_id,
            rng.choice([7, 7, 7, 100, 101, 555, *MOVIE_IDS[:9]]),
            rng.choice(TITLES),
            rng.choice(GENRES),
            rng.random() < 0.4,
            _random_timestamp(rng, 40),
        )
        for change_id in range(90)
    ]
    return {
        "ratings": ratings,
        "movies": movies,
        "rating_feed": feed,
        "movie_changes": changes + changes[:10],
        "rating_lines": _generate_rating_lines(rng, ratings),
        "movie_lines": _generate_movie_lines(movies),
    }


def write(output_dir, tables):
    """Write the tables to ``output_dir`` as Parquet. Omitted tables are written empty."""
    for name, columns in TABLE_SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _generate_ratings(rng, n_rows, start_ts, span_seconds):
    def random_rating():
        return rng.choice(INVALID_RATINGS if rng.random() < 0.06 else VALID_RATINGS)

    def random_ts():
        if rng.random() < 0.06:
            return rng.choice([None, 0, -1, -50_000_000_000, 250_000_000_000])
        return start_ts + rng.randrange(0, span_seconds, 900)

    def random_movie_id():
        return rng.choice([None, 7, 7, *MOVIE_IDS, *ORPHAN_MOVIE_IDS])

    rows = [
        (rng.choice([None, *USER_IDS]), random_movie_id(), random_rating(), random_ts())
        for _ in range(n_rows)
    ]
    rows += [(7, 7, random_rating(), random_ts()) for _ in range(n_rows // 3)]
    rows += [(8, 7, 4.0, start_ts + span_seconds)] * (n_rows // 2)
    rows += [(9, movie_id, random_rating(), random_ts()) for movie_id in range(400)]
    rows += [
        (user_id, movie_id, random_rating(), ts)
        for user_id, movie_id, _, ts in rows[:150]
    ]
    rng.shuffle(rows)
    return rows


def _random_timestamp(rng, span_ms):
    return FEED_START + timedelta(milliseconds=rng.randrange(span_ms))


def _generate_rating_lines(rng, ratings):
    def format_field(value):
        text = "" if value is None else str(value).replace("nan", "NaN")
        return f'"{text}"' if rng.random() < 0.1 else text

    header = "userId,movieId,rating,timestamp"
    records = [
        ",".join(map(format_field, row)) for row in ratings if row[2] != math.inf
    ]
    malformed_lines = [
        "",
        "   ",
        "\t",
        header,
        ",,,",
        "1;7;4.0;5",
        '500,7,"4,5",5',
        "501,7,4,5,5",
        "502,7, 45e-1 ,+5",
        " 503,7,4.0,5",
        "#504,7,4.0,5",
        "505,7,4.0,9223372036854775808",
        "506,7,4.0,2020-01-01",
        "507,7,4.0",
        "508,7,4.0,5" + "," * 30_000,
    ]
    return _to_line_rows(
        {
            "large.csv": [header, *records[200:]],
            "_odd/name.csv": [
                "movieId,userId,rating,timestamp",
                *records[:100],
                *malformed_lines,
            ],
            "blank_header.csv": ["", *records[100:200]],
            "header_only.csv": [header],
        }
    )


def _generate_movie_lines(movies):
    def format_field(value):
        return "" if value is None else '"' + str(value).replace('"', '""') + '"'

    records = [",".join(map(format_field, row)) for row in movies]
    malformed_lines = [
        "",
        "m7,No id,Heist",
        ",No id,Heist",
        "7,Twin, The (1999),Heist",
        "8",
        "9,A\\,B,C",
    ]
    header = "movieId,title,genres"
    return _to_line_rows(
        {"a.csv": [header, *records], "b.csv": [header, *records[:3], *malformed_lines]}
    )


def _to_line_rows(files):
    return [
        (file_name, line_no, line)
        for file_name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
