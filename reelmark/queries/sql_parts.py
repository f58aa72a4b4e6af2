"""Shared fragments of the DuckDB reference SQL that defines the queries' expected results."""

IS_COMPLETE = "user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)"
IS_VALID = f"{IS_COMPLETE} AND rating BETWEEN 0.5 AND 5"
RATING_DATE = "DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)"
ARRIVAL_DATE = "DATE '1970-01-01' + CAST(floor(epoch(arrived_at) / 86400) AS INTEGER)"
ROUNDED_MEAN = "floor((200 * sum(rating) + count(rating)) / (2 * count(rating))) / 100"
RANKING_ORDER = "avg_rating DESC, n_votes DESC, movie_id"
RATINGS_WITH_FEED = (
    "(FROM ratings UNION ALL SELECT user_id, movie_id, rating, ts FROM rating_feed)"
)

MOVIE_GENRES = """(
    SELECT DISTINCT movie_id, genre
    FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
    WHERE genre <> '(no genres listed)')"""


def clean_rows_sql(source: str) -> str:
    """Return SQL that selects the clean rows of ``source``."""
    return f"""(
    SELECT user_id, movie_id, rating, ts, {RATING_DATE} AS rating_date,
           CAST(year({RATING_DATE}) AS INTEGER) AS rating_year
    FROM (SELECT * FROM {source} WHERE {IS_COMPLETE}
          QUALIFY row_number() OVER (
              PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, rating DESC) = 1)
    WHERE rating BETWEEN 0.5 AND 5)"""


def catalog_means_sql(source: str, catalog: str = "movies") -> str:
    """Return the SQL equivalent of `compute_catalog_means`."""
    return f"""(
    SELECT movie_id, title, genres, avg_rating, n_votes
    FROM (SELECT movie_id, {ROUNDED_MEAN} AS avg_rating, count(*) AS n_votes
          FROM {clean_rows_sql(source)} GROUP BY movie_id HAVING count(*) >= 50)
    JOIN {catalog} USING (movie_id))"""


def genre_chart_sql(source: str, catalog: str = "movies", once: bool = False) -> str:
    """Return SQL for the top three movies per genre. ``once`` deduplicates each movie's genres."""
    genre_list = "string_split(genres, '|')"
    return f"""(
    SELECT genre,
           CAST(row_number() OVER (PARTITION BY genre ORDER BY {RANKING_ORDER}, title NULLS FIRST)
                AS INTEGER) AS genre_rank,
           movie_id, title, avg_rating, n_votes
    FROM (SELECT *, unnest({f"list_distinct({genre_list})" if once else genre_list}) AS genre
          FROM {catalog_means_sql(source, catalog)})
    WHERE genre <> '(no genres listed)'
    QUALIFY genre_rank <= 3)"""


def parse_bigint_sql(expr: str) -> str:
    """Return SQL that parses a CSV field as a 64-bit integer."""
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS BIGINT) END"


def parse_double_sql(expr: str) -> str:
    """Return SQL that parses a CSV field as a double."""
    pattern = r" *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN) *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS DOUBLE) END"


CLEAN_RATINGS = clean_rows_sql("ratings")

IS_RECORD = "line_no <> 1 AND trim(raw_line, ' ') <> ''"
CSV_FIELDS = """[
    nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
    FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]"""

CSV_RATINGS = f"""(
    SELECT {parse_bigint_sql("f[1]")} AS user_id, {parse_bigint_sql("f[2]")} AS movie_id,
           {parse_double_sql("f[3]")} AS rating, {parse_bigint_sql("f[4]")} AS ts
    FROM (SELECT {CSV_FIELDS} AS f FROM rating_lines WHERE {IS_RECORD}))"""

CSV_MOVIES = f"""(
    SELECT {parse_bigint_sql("f[1]")} AS movie_id, f[2] AS title, f[3] AS genres
    FROM (SELECT {CSV_FIELDS} AS f FROM movie_lines WHERE {IS_RECORD}))"""
